"""Column expressions: routing, JSON payloads, journal bodies and UTC calendar fields."""
