import random

from aerocast.llm import decontamination, item_index
from aerocast.llm.decontamination import with_found_items
from aerocast.llm.item_index import MIN_OVERLAP, ItemIndex, shingles, words_of


def made_up(rng, n, common=("the", "of", "and", "in", "to")):
    return [rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh", k=rng.randint(2, 4))) for _ in range(n)]


def corpus():
    rng = random.Random(8)
    items = [(i, " ".join(made_up(rng, rng.randint(6, 60)))) for i in range(150)]
    items += [(900, None), (901, "too short"), (902, ""), (903, items[0][1]), (904, "Is this a question of some length? Yes it is one indeed")]
    texts = {0: None, 1: "", 2: "one", 3: " ".join(made_up(rng, 30_000))}
    expected = {k: set() for k in texts}
    for k in range(4, 120):
        words, held = made_up(rng, rng.randint(0, 400)), set()
        for i in rng.sample(range(150), rng.choice([0, 0, 1, 2])):
            copy = items[i][1].split()
            if len(copy) >= 40 and rng.random() < 0.5:
                copy[-1] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = ["|", *copy, "|"]
            held.add(i)
        texts[k], expected[k] = " ".join(words).title(), held
    return items, texts, expected


def test_planted_items_are_found_and_nothing_else(spark):
    items, texts, planted = corpus()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: {x["item_id"] for x in r["found_items"]}
             for r in with_found_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    plain = {k: {i for i, s in items if len(w := words_of(s)) >= 5
                 and len(shingles(w) & shingles(words_of(t))) >= MIN_OVERLAP * len(shingles(w))} for k, t in texts.items()}
    assert found == plain
    assert sum(planted[k] <= found[k] for k in planted) >= len(planted) - 3  # an item may be split by the next one
    empty = spark.createDataFrame([], "item_id long, text string")
    assert {len(r["found_items"]) for r in with_found_items(docs, empty).collect()} == {0}


def test_index_retrieves_all_items_above_the_bound(monkeypatch):
    monkeypatch.setattr(item_index, "POSTING_BLOCK", 3)
    rng = random.Random(9)
    index = ItemIndex([(i, " ".join(made_up(rng, 12))) for i in range(300)])
    for _ in range(300):
        terms = index.items.keys() & made_up(rng, 60)
        scores = {}
        for x in terms:
            for n, s in zip(index.items[x], index.scores[x], strict=True):
                scores[n] = scores.get(n, 0) + s
        assert index.retrieve(terms) == sorted(n for n, s in scores.items() if s >= 1 - 1e-9)


def test_edited_copies_of_items_with_few_distinct_words_are_found():
    rng = random.Random(10)
    items, copies = [], []
    for i in range(100):  # grids of digits with two words of their own, which the copies lack
        words = rng.choices("0123456789", k=rng.randint(60, 90))
        own = rng.sample(range(len(words)), 2)
        items.append((i, " ".join(f"own{i}x{at}" if at in own else w for at, w in enumerate(words))))
        copies.append(" ".join("changed" if at in own else w for at, w in enumerate(words)))
    index = ItemIndex(items)
    shares = {i: index.overlap(i, shingles(words_of(copy))) for i, copy in enumerate(copies)}
    assert sum(share > 0 for share in shares.values()) > 50
    assert {i: dict(index.matches(copy)).get(i, 0) for i, copy in enumerate(copies)} == shares


def test_short_items_and_several_shards(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_ITEMS", 2)
    items = [(1, "Only four words here"), (2, "seven words that stand in a row"), (3, "one"), (4, None), (5, "?!")]
    docs = [(1, "x only FOUR words, here y"), (2, "four only words here"), (3, "seven words that stand in a row: one"), (4, None)]
    found = with_found_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"]: sorted(x["item_id"] for x in r["found_items"]) for r in found.collect()} == {1: [1], 2: [], 3: [2, 3], 4: []}
