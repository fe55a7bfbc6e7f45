"""The texts, items and credentials of these tests are made up."""

import random

import pytest

from corpus_pipeline import STAGES, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    rows = [(i, sentence(rng, "aeiouklmn" if i % 2 else "rstdgwzyö", rng.randint(20, 200)), "aa" if i % 2 else "bb") for i in range(120)]
    item = sentence(rng, "aeiouklmn", 30)
    rows += [(200, rows[3][1], "aa"), (201, rows[3][1] + " extra", None), (202, f"{rows[5][1]} {item.upper()} {rows[7][1]}", "aa"),
             (203, sentence(rng, "aeiouklmn", 60) + " password=hunter2000 end", "aa"), (204, None, "aa"), (205, "123 !!", None), (206, "", None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_decides_and_clean_documents_stay(spark, folder):
    found = {r["doc_id"]: r for r in run(spark, folder).collect()}
    assert set(found) == {*range(120), 203}
    assert found[203]["text"].endswith(" [secret] end") and found[203]["n_chars"] == len(found[203]["text"])
    assert all(r["restored"] and r["pieces"] for r in found.values())


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in STAGES:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.count() == 0 and docs.columns[: len(columns)] == columns


def test_a_repeated_row_stays_once(spark, folder):
    docs = spark.createDataFrame([(1, "one text of some words", "a", "", 1)] * 3 + [(2, "other words make up this", "a", "", 1)], COLUMNS)
    assert sorted(r["doc_id"] for r in STAGES[1][1](spark, docs, folder).collect()) == [1, 2]
