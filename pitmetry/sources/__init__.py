"""Sources and sinks for tables and messages."""
