"""Recovery drills: real deliveries that are interrupted by fault injection and then restarted.

The exactly-once guarantee depends on the file system and cluster configuration as much as on this
library, so run these drills against your own storage and data before relying on it.
"""
