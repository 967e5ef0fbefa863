"""The exactly-once sink for Structured Streaming, and streams that produce to or consume from topics."""
