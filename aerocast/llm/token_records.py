"""Token ids of documents as length-delimited binary records with an offset index.

A shard file holds records in ascending key order. A record is framed as

    u64 payload bytes | u32 masked checksum of those 8 bytes | payload | u32 masked checksum of the payload

(little-endian), and its payload is the key (i64), the bytes per id (u8) and the ids.
Beside each shard lies an index file of (key, offset, payload bytes, ids), all 64-bit,
so that readers can start anywhere and visit records in any order. The masked checksum
is a rotated and shifted CRC-32: a CRC stored plainly next to data that holds CRCs
itself would be weak.

Tasks write files under names of their own, and only the manifest says which files
count, so a task that runs twice or is lost leaves no double records.

Defined results: a null or empty text gives a record with the end id alone; repeated
keys keep one record per row; an empty table gives a manifest without shards.
"""

from __future__ import annotations

import functools
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_WORDS = 400_000
MANIFEST = "manifest"
INDEX_ROW = np.dtype([("key", "<i8"), ("offset", "<u8"), ("size", "<u8"), ("ids", "<u8")])
SLICE_BYTES = 32 << 20
PAYLOAD_HEAD = "<qB"
MANIFEST_SCHEMA = "shard int, file string, records long, bytes long, ids long"
RECORD_SCHEMA = "key long, start long, ids binary"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


#: How byte-level vocabularies split a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for Latin-1 texts without the characters below, in the faster standard library.
LATIN_WORDS = re.compile(r" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Characters that the two libraries class differently.
UNLIKE = "²³¹¼½¾\x1c\x1d\x1e\x1f"
#: Byte-level vocabularies write visible Latin-1 bytes as themselves and number the others from 256.
HIDDEN_BYTES = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255 and b != 173)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(HIDDEN_BYTES)}


def split_words(text: str) -> list[str]:
    plain = text.isascii()
    if not plain:
        try:
            plain = bool(text.encode("latin-1"))
        except UnicodeEncodeError:
            plain = False
    return (LATIN_WORDS if plain and not any(c in text for c in UNLIKE) else WORDS).findall(text)


class EncodedWords(dict):
    """Packed ids of words, encoded when first met.

    Holds ``MAX_WORDS`` words and as many from before; those still in use move over.
    """

    def __init__(self, tokenizer, kind: str) -> None:
        self._tokenizer, self._kind, self._before = tokenizer, kind, {}
        self._merged = tokenizer.model.tokenize

    def word(self, word: str) -> bytes:
        """One word needs no splitting, so the merges alone give its ids, in about half the time."""
        letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array(self._kind, [token.id for token in self._merged(letters)]).tobytes()

    def whole(self, text: str) -> bytes:
        return array(self._kind, self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self._before = dict(self)
            self.clear()
        ids = self[word] = self._before.get(word) or self.word(word)
        return ids


class ByteLevelEncoder:
    """Ids of whole texts by a byte-level tokenizer file, packed little-endian.

    Words never merge with each other, so a text is the encodings of its words in a row.
    Texts with special strings are encoded in one piece.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._words = EncodedWords(tokenizer, "H" if self.width == 2 else "I")

    def encode(self, text: str) -> bytes:
        if any(x in text for x in self._special):
            return self._words.whole(text)
        return b"".join(map(self._words.__getitem__, split_words(text)))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> ByteLevelEncoder:
    """One encoder for each worker process."""
    return ByteLevelEncoder(path)


def framed(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_checksum(size)), payload, struct.pack("<I", masked_checksum(payload))))


def unframed(frame: bytes) -> bytes:
    """The payload of one record; raises if a length or checksum is wrong."""
    size, size_sum = struct.unpack_from("<QI", frame)
    payload, (payload_sum,) = frame[12:-4], struct.unpack("<I", frame[-4:])
    if size != len(payload) or masked_checksum(frame[:8]) != size_sum or masked_checksum(payload) != payload_sum:
        raise ValueError("a token record is damaged")
    return payload


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                        key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text, each closed by ``end_id``, under a new ``folder``.

    ``folder`` is a path or URI that all executors reach. Rows are dealt by ranges of
    the key, so shard after shard the keys ascend.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        shard = TaskContext.get().partitionId()
        name, rows, offset = f"shard-{shard:06d}-{uuid.uuid4().hex}", [], 0
        out = None
        for batch in batches:
            if out is None:
                system.create_dir(root)
                out = system.open_output_stream(f"{root}/{name}.records")
            width = encoder(tokenizer_path).width
            end = np.array([end_id], f"<u{width}").tobytes()
            for k, text in zip(batch["key"], batch["text"], strict=True):
                ids = encoder(tokenizer_path).encode(text)
                frame = framed(struct.pack(PAYLOAD_HEAD, k, width) + ids + end)
                out.write(frame)
                rows.append((k, offset, len(frame) - 16, len(ids) // width + 1))
                offset += len(frame)
        if out is None:
            return
        out.close()
        index = np.array(rows, INDEX_ROW)
        with system.open_output_stream(f"{root}/{name}.index") as f:
            f.write(index.tobytes())
        yield pd.DataFrame({"shard": [shard], "file": [name], "records": [len(index)], "bytes": [offset],
                            "ids": [int(index["ids"].sum())]})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInPandas(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/{MANIFEST}")


def read_token_records(spark: SparkSession, folder: str, shuffle_seed: int | None = None) -> DataFrame:
    """Every record: its key, the number of ids before it in the corpus, and its ids.

    ``ids`` are unsigned 32-bit little-endian integers in one binary value. With
    ``shuffle_seed`` the records of each slice come in a random order, visited through
    the index.
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    slices = manifest.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0))).withColumn(
        "slices", F.ceil(F.col("bytes") / SLICE_BYTES)
    ).withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        for part in (row for batch in batches for row in batch.itertuples()):
            with system.open_input_file(f"{root}/{part.file}.index") as f:
                index = np.frombuffer(f.read(), INDEX_ROW)
            starts = part.base + np.cumsum(index["ids"]).astype(np.int64) - index["ids"].astype(np.int64)
            chosen = np.arange(*(part.records * np.array([part.slice, part.slice + 1]) // part.slices))
            if shuffle_seed is not None:
                np.random.default_rng([shuffle_seed, part.shard, part.slice]).shuffle(chosen)
            with system.open_input_file(f"{root}/{part.file}.records") as f:
                for at in range(0, len(chosen), 1000):
                    yield records_at(f, index, starts, chosen[at:at + 1000])

    tasks = manifest.agg(F.sum(F.ceil(F.col("bytes") / SLICE_BYTES))).first()[0] or 1
    return slices.repartition(int(tasks), "shard", "slice").mapInPandas(read, RECORD_SCHEMA)


def records_at(file, index: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> pd.DataFrame:
    ids = []
    for row in index[chosen]:
        file.seek(int(row["offset"]))
        payload = unframed(file.read(int(row["size"]) + 16))
        _, width = struct.unpack_from(PAYLOAD_HEAD, payload)
        ids.append(np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(PAYLOAD_HEAD)).astype("<u4").tobytes())
    return pd.DataFrame({"key": index["key"][chosen], "start": starts[chosen], "ids": ids})
