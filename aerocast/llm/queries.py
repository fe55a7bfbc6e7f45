"""The operators applied to whole tables of a folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm import (
    compression_quality,
    decontamination,
    language,
    lexical_search,
    phrases,
    secrets,
    simhash,
    token_counts,
    token_records,
    toxicity,
    unigram,
    vector_search,
    web_archive,
)
from aerocast.session import checkpoint_dir, shared_folder
from aerocast.sources.tables import read_table

CONTEXT_TOKENS = 2048
END_OF_TEXT = 2
NEIGHBOURS = 20


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int):
    """Which fold a row belongs to, by its key written as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = read_table(spark, tables_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"), CONTEXT_TOKENS)


def document_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids as binary records, and list what reading them back gives."""
    folder = shared_folder(spark, "token-records")
    docs = read_table(spark, tables_dir, "documents")
    token_records.write_token_records(docs, folder, tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return token_records.read_token_records(spark, folder).select(
        F.col("key").alias("doc_id"), "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of the fit."""
    checkpoint_dir(spark)
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                       toxicity.toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labelled documents is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_language_model(docs.where(fold("doc_id", 4) != 2))
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                       language.language(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    checkpoint_dir(spark)
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: how many of each kind, and where."""
    found = secrets.with_secret_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans, n_base = F.col("secret_spans"), len(secrets.BASE_RULES)
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = secrets.span_list(F.filter(spans, lambda s: s["order"] < n_base))
    return found.select("doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in secrets.BASE_RULES],
                        F.sha2(base.cast("binary"), 256).alias("base_sha256"), secrets.span_list(spans).alias("spans"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archive back, and list its records."""
    folder = shared_folder(spark, "web-archive")
    web_archive.write_archive(read_table(spark, tables_dir, "pages"), folder)
    value = web_archive.header_value
    return web_archive.read_archive(spark, folder).select(
        value("WARC-Record-ID", r"<urn:record:(-?\d+)>").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        value("WARC-Type", r"(\w+)").alias("record_type"),
        value("WARC-Refers-To", r"<urn:record:(-?\d+)>").cast("long").alias("refers_to"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores its text."""
    docs, path = read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    coded = docs.select("doc_id", unigram.checked_pieces(F.col("text"), path).alias("coded"))
    return coded.select("doc_id", F.size("coded.pieces").alias("n_pieces"), "coded.pieces", "coded.restored")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document, with the share of its shingles found."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = decontamination.with_found_items(docs.select("doc_id", "text"), items)
    return found.select("doc_id", F.explode("found_items").alias("f")).select("doc_id", "f.item_id", "f.overlap")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.top_products(vectors, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out of the fit."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = compression_quality.fit_quality(docs, labels.where(fold("doc_id", 4) != 2))
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                       compression_quality.quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of two to five words that hold together best."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.top_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
