"""Business reports: functions that take enriched records and return a result DataFrame."""
