"""Quality by compression: held-out accuracy, odd rows, and sizes taken plainly."""

import os

import pytest
import zstandard
from pyspark.sql import functions as F

from aerocast.llm import compression_quality as quality
from aerocast.llm import queries


def test_held_out_accuracy(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    found = queries.document_quality(spark, folder)
    known = found.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    right = known["predicted"] == known["quality"]
    assert right.mean() > 0.95 and right[known["quality"] == 0].mean() > 0.8 and right[known["quality"] == 1].mean() > 0.97


def test_difference_counts_every_piece(spark):
    good, bad = b"plain words that recur " * 20, b"$$$ junk %%% " * 20
    text = "plain words that recur " * 100 + "$$$ junk %%% " * 300
    sizes = []
    for d in (good, bad):
        settings = zstandard.ZstdCompressionParameters.from_level(quality.LEVEL, write_content_size=0, write_dict_id=0)
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), compression_params=settings).compress
        sizes.append(sum(len(compress(text.encode()[i:i + 1000])) for i in range(0, len(text), 1000)))
    row = spark.createDataFrame([(text,)], "text string").select(quality.difference(F.col("text"), good, bad)).first()
    assert row[0] == pytest.approx((sizes[1] - sizes[0]) / sum(sizes))


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a" * 300_000), (3, "b"), (None, "c")], "doc_id long, text string")
    few = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (3, 0), (None, 1), (4, None)], "doc_id long, quality int")
    for labels, expected in ((few, None), (few.where("quality = 1"), 1.0), (few.limit(0), 0.5)):
        model = quality.fit_quality(docs, labels)
        scores = [r[0] for r in docs.select(quality.quality_score(F.col("text"), model)).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
        assert expected is None or scores == pytest.approx([expected] * 5)
