import random

import pytest
import xxhash

from aerocast.llm.simhash import near_duplicate_groups, star_links, text_fingerprint, without_near_duplicates

SCHEMA = "doc_id long, text string, print string, component string"


def plain_fingerprint(text):
    table = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = [w for w in (text or "").translate(table).replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Component by the definition: repeated search over all pairs."""
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(500)]
    rows = [None, "", " \t\n", "One", "one", "one two", "x y z " * 30_000]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([5, 40, 300]))
        rows.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):  # near copies: one word changed
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(words)
            rows.append(" ".join(base).title())
    return dict(enumerate(rows, start=3))


def test_groups_equal_a_search_over_all_pairs(spark, texts):
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in texts.items()], SCHEMA)
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    expected = {(k, f"{prints[k]:016x}", c) for k, c in plain_groups(prints).items()}
    found = [tuple(r) for r in near_duplicate_groups(docs).collect()]
    assert len(found) == len(texts)
    assert set(found) == expected
    assert len({c for *_, c in expected}) < len(texts) - 10


def test_links_reach_every_close_pair_through_anchors(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = base + [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for x in base for _ in range(4)]
    from aerocast.llm.components import connected_components
    from aerocast.llm.simhash import close_links

    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = close_links(spark.createDataFrame([(v,) for v in signed], "print long").distinct())
    found = {r["node"] % (1 << 64): r["component"] for r in connected_components(links).collect()}
    label = plain_groups({v: v for v in values})
    groups = {}
    for v, c in label.items():
        groups.setdefault(c, set()).add(v)
    for members in groups.values():
        assert len({found.get(v, v) for v in members}) == 1
    assert len({found[v] for v in values if v in found}) == sum(len(g) > 1 for g in groups.values())


def test_empty_table_gives_no_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_dense_group_makes_one_link_for_each_member():
    import numpy as np

    close = np.array([0] + [1 << b for b in range(60)], np.int64)
    assert len(star_links(close, 3)) == 60
    assert text_fingerprint("A b") == text_fingerprint("a  B\n")


def test_repeated_and_missing_keys_keep_one_text_of_each_group(spark):
    a, b, c = "one two three four five", "red green blue white black", "sun moon star sky cloud"
    rows = [(1, a), (2, a), (2, b), (2, b), (3, b), (4, None), (5, ""), (None, a), (None, c)]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in rows], SCHEMA)
    left = [(r[0], r[1]) for r in without_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, a), (2, b), (4, None), (None, c)], key=str)


def test_unrelated_texts_under_one_key_each_keep_a_row(spark):
    x, y, z = "one two three four five", "red green blue white black", "sun moon star sky cloud"
    rows = [(7, x), (7, y), (9, y), (None, z), (None, z), (None, x)]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in rows], SCHEMA)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(((r[0], r[1]) for r in left.collect()), key=str) == sorted([(7, x), (7, y), (None, z)], key=str)
