import os
import random
import struct

import pytest
import sentencepiece

from aerocast.llm.unigram import MARK, PieceEncoder, checked_pieces, decode_pieces, encode_pieces
from pyspark.sql import functions as F

TEXTS = ["", " ", "Hello world", "  two  spaces \n\nnew line ", "naïve café 日本語 🙂", "x" * 3000, "a\tb\0c", "the " * 20_000]


def field(number, kind, value):
    """One field of a protocol buffer message."""
    def varint(n):
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])
    head = varint(number << 3 | kind)
    return head + (varint(len(value)) + value if kind == 2 else struct.pack("<f", value) if kind == 5 else varint(value))


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    """A vocabulary with log scores, written for this test in the library's file format."""
    rng = random.Random(2)
    plain = {MARK, *"abcdefghijklmnopqrstuvwxyz", *"é,."}
    while len(plain) < 600:
        plain.add(rng.choice(["", MARK]) + "".join(rng.choice("etaoinshr") for _ in range(rng.randint(1, 5))))
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    pieces += [(p, -rng.uniform(2, 12), 1) for p in sorted(plain)]
    data = b"".join(field(1, 2, field(1, 2, p.encode()) + field(2, 5, s) + field(3, 0, t)) for p, s, t in pieces)
    data += field(2, 2, field(3, 0, 1) + field(35, 0, 1))
    data += field(3, 2, field(1, 2, b"identity") + field(3, 0, 1) + field(4, 0, 0) + field(5, 0, 1))
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(data)
    return str(path)


def test_splits_equal_the_library_on_a_file_with_log_scores(unigram_file):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("etaoinshr tés, xq\n") for _ in range(rng.randint(1, 200))) for _ in range(300)]
    encoder, library = PieceEncoder(unigram_file), sentencepiece.SentencePieceProcessor(model_file=unigram_file)
    total = lambda ids: sum(encoder.unknown_score if i == library.unk_id() else library.get_score(i) for i in ids)
    for ours, theirs in zip(encoder.encode(texts), library.encode(texts), strict=True):
        # splits of equal score may differ: sums over a whole text round differently than sums over a word
        assert sorted(ours.tolist()) == sorted(theirs) or total(ours.tolist()) == pytest.approx(total(theirs), rel=1e-5)
    words = sorted({w for t in texts for w in t.split()})
    assert [x.tolist() for x in encoder.encode(words)] == library.encode(words)


def test_texts_survive_encoding_and_decoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(i, t, i) for i, t in enumerate([None, *TEXTS, "Hello world"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    found = docs.select("doc_id", "text", encode_pieces(F.col("text"), path).alias("p")).withColumn(
        "back", decode_pieces(F.col("p"), path)).orderBy("doc_id").collect()
    assert [r["back"] for r in found] == [t or "" for _, t, _ in rows]
    assert [len(r["p"]) == 0 for r in found] == [not t for _, t, _ in rows]
    checked = docs.select("doc_id", checked_pieces(F.col("text"), path).alias("c")).orderBy("doc_id").collect()
    assert [r["c"]["pieces"] for r in checked] == [r["p"] for r in found] and all(r["c"]["restored"] for r in checked)
    assert docs.limit(0).select(encode_pieces(F.col("text"), path)).count() == 0
