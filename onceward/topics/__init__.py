"""Delivery targets: broker topics and topics stored as Parquet tables."""
