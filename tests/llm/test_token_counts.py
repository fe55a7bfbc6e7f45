import os
import random

from tokenizers import Tokenizer

from aerocast.llm.bpe_counter import CHUNK
from aerocast.llm.token_counts import count_tokens, counter

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["", "   ", "don't 'sup ''s a's's I'LL we'LLx .'s", "the" * 4 * CHUNK, "Σίσυφος ΣΑΣ ΟΔΟΣ", "İstanbul ǅ ﬁ 12३ ½",
         "<|startoftext|>hi<|endoftext|>'s <|endoftext|", "été \x1f a\x85b 日本語 🙂🙂👍🏽", "\0a\0", "same", "same", "word " * 30_000]


def test_counts_equal_the_library(spark):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz'é1. <|", k=rng.randint(0, 3000))) for _ in range(60)]
    texts += ["".join(rng.choices("etaoinsrhl", k=rng.randint(CHUNK, 9 * CHUNK))) for _ in range(20)]  # words over many chunks
    expected = [len(e.ids) for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]
    assert counter(PATH).count(texts).tolist() == expected
    rows = [(i, t, "x") for i, t in enumerate([None, *texts[:20]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = {r["doc_id"]: tuple(r)[1:] for r in count_tokens(docs, PATH, 100).collect()}
    assert found == {i: (len((t or "").encode()), n, n > 100) for (i, t, _), n in zip(rows, [0, *expected], strict=False)}
    assert count_tokens(docs.limit(0), PATH, 100).count() == 0
