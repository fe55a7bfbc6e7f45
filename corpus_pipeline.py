"""From raw documents to token pieces, in five stages.

Each stage reads what the one before it kept, stored as Parquet, and its decisions take
effect on the rows: texts in no known language go, near duplicates go but for one, texts
that hold benchmark items go, credentials are blotted out, and what remains is encoded.

    from corpus_pipeline import run
    pieces = run(spark, "/data/corpus")  # a folder with documents.parquet and benchmark.parquet

The session's ``spark.checkpoint.dir`` must name a folder that all executors share, and
``TOKENIZER_DIR`` the folder of vocabulary files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm import decontamination, language, secrets, simhash, unigram
from aerocast.llm.queries import tokenizer_file
from aerocast.llm.storage import stored
from aerocast.session import checkpoint_dir
from aerocast.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the texts that resemble a language of the labelled ones."""
    model = language.fit_language_model(docs)
    return docs.where(language.language(F.col("text"), model)["accepted"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    checkpoint_dir(spark)
    return simhash.without_near_duplicates(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts that hold a benchmark item."""
    found = decontamination.with_found_items(docs, read_table(spark, sf_dir, "benchmark"), into="_found")
    return found.where(F.size("_found") == 0).drop("_found")


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a placeholder in the place of every credential."""
    found = secrets.with_secret_spans(docs, into="_spans")
    clean = found.withColumn("text", secrets.redacted(F.col("text"), F.col("_spans")))
    return clean.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(
        *docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of every text, and whether decoding them restores it."""
    path = tokenizer_file("piece_bpe_32k.model")
    coded = docs.withColumn("_coded", unigram.checked_pieces(F.col("text"), path))
    return coded.select(*docs.columns, "_coded.pieces", "_coded.restored")


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", no_benchmark_items),
    ("secret removal", no_secrets),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
