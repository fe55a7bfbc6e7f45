"""aerocast: station air-quality series analytics and forecasting on Spark.

Every job is a DataFrame-to-DataFrame function keyed by ``station_id`` so the
work spreads over executors; ``aerocast.plans`` wires them to table folders.
"""

__version__ = "0.1.0"
