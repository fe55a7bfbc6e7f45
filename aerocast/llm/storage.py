"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerocast.session import shared_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame once and read it back: no lineage to repeat, and a size that plans can use."""
    folder = shared_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
