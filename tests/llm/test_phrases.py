"""Collocations against a count of all phrases as strings."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

import numpy as np

from aerocast.llm import phrases


def brute_force(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, counts in f.items():
        kept = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, a in kept.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if a >= counts[q[i:i + k]]}
        scored = []
        for p, a in kept.items():
            cuts = [(floor(Fraction(1000 * a * n[lang], counts[p[:k]] * counts[p[k:]])), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_equals_brute_force_on_odd_texts(spark):
    rng = np.random.default_rng(3)
    vocabulary = ["New", "york", "café", "of", "the", "ÉTÉ", "x1", "\x00", "\x01a"]
    joints = [" ", "  ", "\t", ", ", ".", "\n", " ", " ", " "]
    rows = [(i, "".join(str(rng.choice(vocabulary)) + str(rng.choice(joints)) for _ in range(rng.integers(0, 40))),
             [None, "en", "und", "fr"][i % 4]) for i in range(300)]
    rows += [(7, "to be or not to be", "en")] * 9 + [(None, "to be or not to be", "en")] * 3 + [(1, None, "en"), (2, "", None)]
    rows += [(900, "new york the of " * 3000, "fr")]  # one long text
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as count", "2 as a").repartition(5)
    got = [tuple(r) for r in phrases.collocations(frame, least=10, top=50).collect()]
    assert sorted(got) == brute_force(rows, 10, 50)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert phrases.collocations(empty).isEmpty()


def test_fingerprints_do_not_depend_on_place(spark):
    near, far = phrases.Words.of([b"a b c"]), phrases.Words.of([b"x. yy  a\tB c d"])
    at, prints = far.phrases(3)
    assert near.phrases(3)[1][0][0] == prints[0][list(at).index(2)]
