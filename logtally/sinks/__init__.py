"""Where reports go: the console, single-file CSV reports and day-partitioned tables."""
