"""Column expressions for timestamps, IP addresses and JSON payloads in the event log."""
