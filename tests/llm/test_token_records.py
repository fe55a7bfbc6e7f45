import os
import random
import zlib

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from aerocast.llm import token_records
from aerocast.session import shared_folder
from aerocast.llm.token_records import framed, read_token_records, unframed, write_token_records

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "don't 'sup ''s a's I'LL .'s", "x" * 3000, "12३ ½ ² x²y \x1c\x1d a\x85b ​ c \t\n  d", "a_b __ _1_",
         "hi<|endoftext|> <|endoftext|>", "été 日本語 🙂🙂👍🏽  \n\n  x ", "\0a\0", "same", "same", "word " * 30_000]


def test_files_hold_what_the_library_gives(spark, monkeypatch):
    rng = random.Random(7)
    texts = TEXTS + ["".join(rng.choices("ab é½'1 \n\t.s", k=rng.randint(0, 300))) for _ in range(200)]
    keys = rng.sample(range(-500, 5000), len(texts))
    docs = spark.createDataFrame([(k, t, 1, b"") for k, t in zip(keys, texts, strict=True)],
                                 "doc_id long, text string, start int, ids binary")
    folder = shared_folder(spark, "records")
    write_token_records(docs, folder, PATH, 2)
    tokenizer, at, expected = Tokenizer.from_file(PATH), 0, {}
    for k, t in sorted(zip(keys, texts, strict=True)):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        expected[k] = (at, ids)
        at += len(ids)
    monkeypatch.setattr(token_records, "SLICE_BYTES", 50_000)
    for seed in (None, 3):
        rows = read_token_records(spark, folder, seed).collect()
        assert {r["key"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows} == expected
        assert len(rows) == len(texts)


def test_empty_table(spark):
    folder = shared_folder(spark, "records")
    write_token_records(spark.createDataFrame([], "doc_id long, text string"), folder, PATH, 2)
    assert read_token_records(spark, folder).count() == 0
    assert not [f for f in fs.FileSystem.from_uri(folder)[0].get_file_info(fs.FileSelector(fs.FileSystem.from_uri(folder)[1]))
                if f.base_name.startswith("shard-")]


def test_damage_is_noticed():
    frame = framed(b"payload")
    assert unframed(frame) == b"payload" and zlib.crc32(b"payload").to_bytes(4, "little") not in frame
    for at in (0, 9, 14, len(frame) - 1):
        with pytest.raises(ValueError):
            unframed(frame[:at] + bytes([frame[at] ^ 1]) + frame[at + 1:])
