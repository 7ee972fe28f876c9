"""Column expressions: calendar parts, seasons, site groups, alert classes and formats."""
