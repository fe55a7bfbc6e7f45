"""Token counts of whole texts without building the tokens.

Texts are split into words by character class with vector operations, and the words'
bytes run through a transducer compiled from the vocabulary (see ``bpe_counter``).
Counting is a narrow projection: no text is shuffled or sent to another executor.

Defined results: a null or empty text, or one of white space alone, has 0 tokens;
special strings inside a text count as one token each; rows with equal texts get equal
counts; other columns of the table, whatever their names, are not touched.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from aerocast.llm.blocks import text_blocks
from aerocast.llm.bpe_counter import WORD_LAST, CountingTransducer

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Code points of Unicode's white space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: The split pattern of the vocabularies that this module counts for.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
APOSTROPHE = ord("'")


@functools.cache
def char_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


class TokenCounter:
    """Counts of a tokenizer file with lower-cased words and marked word ends."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            source = f.read()
        config = json.loads(source)
        patterns = [x.get("pattern", {}).get("Regex") for x in config["pre_tokenizer"].get("pretokenizers", [])]
        if WORD_PATTERN not in patterns:
            raise ValueError("this tokenizer file splits words by another pattern than the counter knows")
        special = [re.escape(t["content"]) for t in config.get("added_tokens", [])]
        self._special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self._transducer = CountingTransducer(source)

    def _prepared(self, text: str) -> tuple[str, int]:
        text, n_special = self._special.subn("\n", text)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower(), n_special

    def count(self, texts: list[str]) -> np.ndarray:
        counts = [self._count_block(block) for block in text_blocks(texts)]
        return np.concatenate(counts) if counts else np.zeros(0, np.int64)

    def _count_block(self, texts: list[str]) -> np.ndarray:
        prepared = [self._prepared(text) for text in texts]
        symbols, ends = word_symbols([text for text, _ in prepared])
        return self._transducer.counts(symbols, ends) + np.array([n for _, n in prepared])


def word_symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all words in a row, the last of each word marked, and where texts end."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kind = char_classes()[codes]
    before = np.concatenate([[SPACE], kind[:-1]])
    first = (kind != before) | (kind == NUMBER)
    ahead = np.concatenate([codes, np.zeros(3, np.uint32)])
    for at in np.flatnonzero((codes == APOSTROPHE) & (before != OTHER)):
        pair = chr(ahead[at + 1]) + chr(ahead[at + 2])
        size = 1 if pair[0] in "stmd" else 2 if pair in ("re", "ve", "ll") else 0
        if size:
            first[at + 1] = False
            first[at + 1 + size] = True
    width = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
    symbols = np.frombuffer(joined.encode(), np.uint8).astype(np.int64)
    ends = np.cumsum(width)
    symbols[ends[np.append(first[1:], True)] - 1] += WORD_LAST
    kept = np.where(kind == SPACE, 0, width)
    text_ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    return symbols[np.repeat(kind != SPACE, width)], np.cumsum(kept)[text_ends]


@functools.lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One compiled counter for each worker process."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text, as the tokenizer file gives them without added tokens."""

    @F.pandas_udf(LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(counter(tokenizer_path).count(batch.fillna("").tolist()))

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds a context of ``limit`` tokens."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(key), F.octet_length(whole).cast("long").alias("n_bytes"),
        token_count(whole, tokenizer_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
