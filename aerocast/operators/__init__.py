"""DataFrame operators keyed by station_id."""
