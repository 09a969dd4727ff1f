"""Fixed-schema readers for the monitoring tables and table writers."""
