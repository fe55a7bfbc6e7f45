"""How the landed tables are cleaned: rows meet before they are sorted, so memory follows partitions, not input splits."""

from aerocast.sources.hourly import clean_hourly
from aerocast.sources.weather import current_weather


def steps(frame) -> list[str]:
    """The plan's sorts and shuffles, from the input on."""
    lines = frame._jdf.queryExecution().executedPlan().toString().splitlines()
    return [step for line in reversed(lines) for step in ("Sort", "Exchange") if f"{step} " in line]


def test_hourly_rows_are_sorted_once_after_the_shuffle(spark, sf0001):
    assert steps(clean_hourly(spark.read.parquet(f"{sf0001}/air_hourly.parquet"))) == ["Exchange", "Sort"]


def test_weather_rows_are_sorted_once_after_the_shuffle(spark, sf0001):
    assert steps(current_weather(spark.read.parquet(f"{sf0001}/weather_daily.parquet"))) == ["Exchange", "Sort"]
