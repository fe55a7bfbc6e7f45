"""The texts of this test are made up; invented words stand for insults."""

import random

from pyspark.sql import functions as F

from aerocast.llm.toxicity import fit_toxicity, toxicity
from aerocast.llm.toxicity_grammar import KINDS, WordSymbols, clause_counts


def kinds(text):
    return {k: n for k, n in zip(KINDS, clause_counts(text, WordSymbols(frozenset({"glorp", "zub*"}))), strict=True) if n}


def test_grammar_reads_clauses():
    assert kinds("What a glorp. And you are zubbish!") == {"insult": 1, "aimed insult": 1}
    assert kinds("This is not glorp; he said you are glorp\nI will hurt you") == {"negated": 1, "reported": 1, "aimed threat": 1}
    assert kinds("") == kinds("A fine day. zub") == {}


def test_learned_words_find_toxic_texts_held_out(spark):
    rng = random.Random(12)
    common = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        words, toxic = rng.choices(common, k=rng.randint(5, 80)), int(i % 6 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["glorp", "zubbish", "zubbard", "krank"]))
        rows.append((i, " ".join(words), "x"))
        labels.append((i, toxic))
    rows += [(1000, None, "x"), (1001, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    known = spark.createDataFrame(labels + [(1000, None), (5000, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, known.where("doc_id % 5 <> 0"))
    assert {"glorp", "krank"} <= model.insults
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity(F.col("text"), model).alias("s")).collect()}
    wrong = [i for i, toxic in labels if i % 5 == 0 and (scores[i] >= 0.5) != bool(toxic)]
    assert len(wrong) <= 2 and scores[1000] == scores[1001] < 0.5
    unlabelled = fit_toxicity(docs, known.limit(0))
    assert docs.limit(0).select(toxicity(F.col("text"), unlabelled)).count() == 0
