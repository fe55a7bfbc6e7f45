"""Daily PM2.5 of a station estimated from the stations around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
REACH_KM = 25.0
LEAST_KM = 0.1
REGION_DEGREES = 1.0
DAY_BLOCKS = 8


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def with_position(stations: DataFrame) -> DataFrame:
    known = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    return stations.where(known("latitude") & known("longitude")).select("station_id", "latitude", "longitude")


def neighbour_pairs(stations: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """Ordered pairs of stations within reach of each other, with their distance.

    Positions are points in space, sorted into cubes with edges as long as the reach, so
    that partners lie in the same or an adjoining cube; dateline and poles need no care.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cubes = stations.withColumns({c: F.floor(p * EARTH_RADIUS_KM / reach_km) for c, p in zip("xyz", point, strict=True)})
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = cubes
    for c in "xyz":
        around = around.withColumn("step", F.explode(steps)).withColumn(c, F.col(c) + F.col("step")).drop("step")
    others = cubes.select("x", "y", "z", *[F.col(c).alias(f"other_{c}") for c in ("station_id", "latitude", "longitude")])
    km = great_circle_km(*[F.col(c) for c in ("latitude", "longitude", "other_latitude", "other_longitude")])
    return around.join(others, ["x", "y", "z"]).where(F.col("station_id") != F.col("other_station_id")).select(
        "station_id", F.col("other_station_id").alias("other"), km.alias("km")).where(F.col("km") <= reach_km)


def neighbour_estimates(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Each station-day beside the mean of its neighbours, nearer ones weighing more.

    Every station has a list of receivers of its values: its neighbours, and itself without a weight.
    Values and lists are dealt by region, so that most of what a station-day receives is summed before
    it is shuffled; a region's days go to ``DAY_BLOCKS`` tasks, however many stations it has.
    """
    placed = with_position(stations)
    degrees = F.struct(*[F.floor(F.col(c) / REGION_DEGREES).alias(c) for c in ("latitude", "longitude")])
    regions = placed.where("station_id is not null").groupBy("station_id").agg(F.min(degrees).alias("region"))
    weight = 1 / F.pow(F.greatest("km", F.lit(LEAST_KM)), 2)
    pairs = neighbour_pairs(placed).select(F.col("other").alias("station_id"), F.col("station_id").alias("to"), weight.alias("w"))
    itself = regions.select("station_id", F.col("station_id").alias("to"), F.lit(None).cast("double").alias("w"))
    lists = pairs.unionByName(itself).groupBy("station_id").agg(F.collect_list(F.struct("to", "w")).alias("receivers"))

    block = F.coalesce(F.pmod(F.unix_date("date"), F.lit(DAY_BLOCKS)), F.lit(0))
    values = daily.select("station_id", "date", F.col("pm2_5_mean").alias("v"), block.alias("block"), F.lit(True).alias("is_value"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(DAY_BLOCKS - 1))).alias("block")
    dealt = values.unionByName(lists.select("*", every_block), allowMissingColumns=True).join(regions, "station_id").repartition("region", "block")
    receivers = F.first("receivers", ignorenulls=True).over(Window.partitionBy("region", "block", "station_id"))
    sent = dealt.withColumn("receivers", receivers).where("is_value").select("date", "v", F.inline("receivers"))

    own = F.col("w").isNull()
    received = sent.where(own | (F.col("v").isNotNull() & F.col("date").isNotNull())).groupBy(F.col("to").alias("station_id"), "date").agg(
        F.max(F.when(own, F.col("v"))).alias("actual"), (F.sum(F.col("v") * F.col("w")) / F.sum("w")).alias("estimate"),
        F.count("w").alias("n_neighbours"), F.max(own).alias("has_row"))
    return received.where("has_row").select(
        "station_id", "date", "actual", "estimate", "n_neighbours", (F.col("actual") - F.col("estimate")).alias("difference"))
