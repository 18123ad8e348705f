"""DataFrame operators: ordered scans, windows, joins, lateness, timers, ranking and routing."""
