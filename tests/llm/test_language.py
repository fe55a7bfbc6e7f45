"""The languages of this test are made up from different letters."""

import random

from pyspark.sql import functions as F

from aerocast.llm.language import fit_language_model, language

LETTERS = {"aa": "aeioulmn", "bb": "rstdgyöz", "cc": "abkhtéqu"}


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(13)
    rows = []
    for i in range(600):
        lang = rng.choice(list(LETTERS))
        text = " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(1, 9))) for _ in range(rng.randint(4, 120)))
        rows.append((i, text.title(), lang, "x"))
    rows += [(900, None, "aa", ""), (901, "", None, ""), (902, "12 ?!", "bb", ""), (903, "текст на другом языке " * 20, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = fit_language_model(docs.where("doc_id % 4 <> 2"))
    found = {r["doc_id"]: r["f"] for r in docs.select("doc_id", language(F.col("text"), model).alias("f")).collect()}
    held_out = [(i, lang) for i, _, lang, _ in rows[:600] if i % 4 == 2]
    assert sum(found[i]["lang_pred"] == lang for i, lang in held_out) >= 0.98 * len(held_out)
    assert all(found[i]["accepted"] for i, *_ in rows[:600])
    for i in (900, 901, 902):
        assert (found[i]["lang_pred"], found[i]["score"], found[i]["accepted"]) == ("und", 0.0, False)
    assert not found[903]["accepted"]
    nothing = fit_language_model(docs.limit(0))
    assert {r[0]["lang_pred"] for r in docs.select(language(F.col("text"), nothing)).collect()} == {"und"}
