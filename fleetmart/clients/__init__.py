"""Client tables, account grouping, and activity and retention metrics."""
