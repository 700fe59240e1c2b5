"""DataFrame-to-DataFrame operators: quality, joins, metrics, sessions, risk, lake upkeep."""
