"""Column expressions: time parsing, calendar parts and display labels."""
