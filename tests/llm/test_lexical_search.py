"""Ranked search against scores of every document for every query."""

import math
import re
from collections import Counter

import numpy as np

from aerocast.llm import lexical_search


def brute_force(docs, queries, k):
    terms = lambda t: re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, total = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    found = []
    for query, text in queries:
        scores = []
        for i, c, n in held:
            m = 25 + 75 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i))
        found += [(query, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def rows_of_words(rng, n, longest):
    words = np.array([f"w{i}" for i in range(60)] + ["Über", "Été", "a_b", "x"])
    share = 1 / np.arange(1, len(words) + 1)
    return [(i, " ".join(rng.choice(words, rng.integers(0, longest), p=share / share.sum()))) for i in range(n)]


def test_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    docs = rows_of_words(rng, 700, 60) + [(1000 + i, "w1 w2 w50") for i in range(40)] + [(2000, None), (2001, ""), (None, "w1")]
    docs += [(2002, "w59 " * 5000)]
    queries = rows_of_words(rng, 30, 12) + [(100, "w50 w50 w2"), (101, None), (102, "unheard"), (None, "w1")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n", "2 as score").repartition(4)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    expected = brute_force(docs, [q for q in queries if q[0] is not None], 10)
    assert sorted(map(tuple, lexical_search.top_documents(frame, asked).collect())) == expected
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)  # many batches: floors from earlier ones apply
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 300)
    try:
        assert sorted(map(tuple, lexical_search.top_documents(frame, asked).collect())) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.top_documents(docs, asked).isEmpty()
    assert lexical_search.top_documents(asked.withColumnRenamed("item_id", "doc_id"), asked.limit(0)).isEmpty()
