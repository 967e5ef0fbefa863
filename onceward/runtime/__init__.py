"""Sessions, shared folders and size checks. All use of the JVM gateway is in this package."""
