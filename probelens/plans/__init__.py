"""Jobs: each reads a folder of raw tables and returns (and, where it
publishes a table, writes) its result."""
