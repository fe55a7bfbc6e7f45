"""All credentials in these tests are made up."""

import random
import re

from pyspark.sql import functions as F

from aerocast.llm.secrets import BASE_RULES, RULES, redacted, with_secret_spans
from aerocast.llm.trigram_query import ANY, trigram_query, trigrams

TEXTS = [
    None, "", "nothing here", "password=abc", "é🙂 PassWord = 'hunter22' then api_key:\"Zz9+/=.-_x\"",
    "AKIA" + "A1" * 8, "AKIASHORT AKIAAKIA" + "Z" * 16, "f" * 23 + " " + "0a" * 12 + "Z" + "b" * 30,
    "token: " + "0123456789abcdef" * 3, "secret=" * 4 + "value99", "tokentoken=abcdef,passwd  :  xyzxyz",
    "-----BEGIN RSA PRIVATE KEY-----\n", "ghp_" + "a1B2" * 9, "x" * 50_000 + " token=endofit " + "deadbeef" * 3,
    "ſecret=longenough", "password=abcdef password=abcdef",
]


def plain_spans(text, rules=RULES):
    found = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m.group(rule.group)) >= rule.least:
                found.append((m.start(), order, m.end(), rule.kind))
    return sorted(found)


def test_spans_equal_a_scan_of_every_text(spark):
    rng = random.Random(4)
    bits = ["token", "secret", "=", ":", " ", "'", "AKIA", "0a1b2c3d", "QWERTY12", "api", "_", "key", "é", "\n", "ghp_"]
    texts = TEXTS + ["".join(rng.choices(bits, k=40)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "k", i) for i, t in enumerate(texts)], "doc_id long, text string, kinds string, key int")
    found = with_secret_spans(docs).withColumn("clean", redacted(F.col("text"), F.col("secret_spans"))).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [tuple(s) for s in row["secret_spans"]] == plain_spans(row["text"]), row["text"]
        if row["text"] is not None and not row["secret_spans"]:
            assert row["clean"] == row["text"]
    by_id = {r["doc_id"]: r["clean"] for r in found}
    assert by_id[15] == "[secret] [secret]"
    assert by_id[13].endswith(" [secret] [secret]")
    assert with_secret_spans(docs.limit(0)).count() == 0


def test_rows_without_a_key_are_read_whole(spark):
    docs = spark.createDataFrame([(None, TEXTS[4]), (None, "nothing"), (7, TEXTS[4])], "doc_id long, text string")
    found = sorted(len(r["secret_spans"]) for r in with_secret_spans(docs).collect())
    assert found == [0, len(plain_spans(TEXTS[4])), len(plain_spans(TEXTS[4]))]


def test_queries_hold_only_mandatory_trigrams():
    assert trigram_query(BASE_RULES[1].pattern) == ("and", ("aki", "kia"))
    assert trigram_query(BASE_RULES[2].pattern) == ANY
    assert {"pas", "tok", "ecr"} <= trigrams(trigram_query(BASE_RULES[0].pattern))
    for rule in RULES:
        for text in TEXTS:
            for m in re.finditer(rule.pattern, text or "", re.ASCII):
                assert holds(trigram_query(rule.pattern), m.group().lower())


def holds(query, text):
    if isinstance(query, str):
        return query in text
    return (all if query[0] == "and" else any)(holds(q, text) for q in query[1]) if query != ANY else True
