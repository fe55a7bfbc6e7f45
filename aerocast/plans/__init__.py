"""Jobs over a table folder: each takes (spark, tables_dir) and returns a DataFrame.

The folder holds one Parquet dataset per landed table (``air_hourly.parquet``,
``weather_daily.parquet``, ...). Jobs only compose the operators of
``aerocast.operators`` lazily; Spark plans and runs them.
"""
