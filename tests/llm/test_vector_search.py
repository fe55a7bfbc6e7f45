import math
import random

from pyspark.sql import functions as F

from aerocast.llm import vector_search
from aerocast.llm.vector_search import top_products

SCHEMA = "vec_id long, embedding array<float>, score string, id int"


def plain_top(rows, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v, *_ in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q, a in whole.items():
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q)[:k]
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(found)


def test_top_products_equal_a_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 37)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 5)
    rng = random.Random(6)
    vectors = []
    for i in range(600):
        v = [rng.gauss(0, 1) * rng.choice([0.1, 1, 9]) for _ in range(24)]
        vectors.append(v if i % 3 or not vectors else list(vectors[rng.randrange(len(vectors))]))  # repeated vectors
    vectors[3:9] = [None, [None] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [], [2.0]]
    vectors[20], vectors[40] = [0.0] * 24, [1e7] * 24
    rows = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA)
    stored = [tuple(r) for r in rows.collect()]
    found = top_products(rows, F.col("vec_id") % 20 == 0, 20).collect()
    assert sorted(tuple(r) for r in found) == plain_top(stored, 20)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0], "", 1), (7, [2.0], "", 1)], SCHEMA)
    assert [tuple(r) for r in top_products(few, F.col("vec_id") % 20 == 0, 20).collect()] == [(0, 1, 7, 64 * 128)]
    assert top_products(few.limit(0), F.col("vec_id") % 20 == 0, 20).count() == 0
