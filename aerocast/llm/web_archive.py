"""A content-addressed archive of web records.

Payload bytes are stored once under their SHA-256 digest; the header of every record is
stored apart, byte for byte. Joining both gives back the original records. While storing,
payloads of one digest must also agree in length and in a second hash, and while reading,
every stored payload is hashed again, so a wrong byte stops the job instead of spreading.

Of the records with equal payloads, the one with the smallest key is a response and the
others revisit it. Payloads under ``MIN_SHARED_BYTES`` are all responses.

Defined results: a null payload is empty; a null address leaves its header line out; control and
separator characters of an address are percent-encoded, so they can't end a header line early. Repeated keys
give one record per row. An empty table gives an empty archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SHARED_BYTES = 100
NEW_LINE = "\r\n"
BREAKING = r"[\p{Cc}\p{Zl}\p{Zp}]"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def safe_address(address: Column) -> Column:
    encoded = F.transform(F.split(address, ""), lambda c: F.when(c.rlike(BREAKING), F.url_encode(c)).otherwise(c))
    return F.when(address.rlike(BREAKING), F.concat_ws("", encoded)).otherwise(address)


def record_header(kind: Column, key: Column, address: Column, digest: Column, original: Column, n_bytes: Column) -> Column:
    """The header lines of a record, up to the empty line before its payload."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(NEW_LINE))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lines = [
        F.lit(f"WARC/1.1{NEW_LINE}"), line("WARC-Type", kind), line("WARC-Record-ID", F.concat(F.lit("<urn:record:"), key, F.lit(">"))),
        line("WARC-Date", now), line("WARC-Target-URI", safe_address(address)), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        line("WARC-Profile", F.when(original.isNotNull(), SAME_PAYLOAD)),
        line("WARC-Refers-To", F.concat(F.lit("<urn:record:"), original, F.lit(">"))), line("Content-Length", n_bytes), F.lit(NEW_LINE),
    ]
    return F.concat(*[F.coalesce(x, F.lit("")) for x in lines])


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", address: str = "url", payload: str = "html") -> None:
    """Write ``headers`` and ``payloads`` under a new folder."""
    data = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).alias("key"), F.col(address).alias("address"), data.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))

    second = F.struct(F.octet_length("payload"), F.xxhash64("payload"))
    once = rows.groupBy("digest").agg(F.first("payload").alias("payload"), F.min(second).alias("a"), F.max(second).alias("b"))
    same = F.when(F.col("a") == F.col("b"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("different payloads share the digest "), F.col("digest"))).cast("binary"))
    once.select("digest", same.alias("payload")).write.option("compression", "zstd").parquet(f"{folder}/payloads")

    plain = rows.select("key", "address", "digest", F.octet_length("payload").alias("n_bytes"))
    firsts = plain.groupBy("digest").agg(F.min("key").alias("original"))
    revisit = (F.col("n_bytes") >= MIN_SHARED_BYTES) & (F.col("key") != F.col("original"))
    headers = plain.join(firsts, "digest").select(
        "key", "digest", record_header(
            F.when(revisit, "revisit").otherwise("response"), F.col("key"), F.col("address"), F.col("digest"),
            F.when(revisit, F.col("original")), F.when(revisit, 0).otherwise(F.col("n_bytes"))).alias("header"))
    headers.write.option("compression", "zstd").parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: its header as written and its whole payload, for revisits that of the original."""
    headers = spark.read.parquet(f"{folder}/headers")
    payloads = spark.read.parquet(f"{folder}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
    return headers.join(payloads.select("digest", sound.alias("payload")), "digest").select("header", "payload")


def header_value(name: str, pattern: str) -> Column:
    """A value from a record's header, or null if the line is missing."""
    found = F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    return F.when(found != "", found)


def record_bytes() -> Column:
    """A record as it stands in a plain archive file; revisits have no payload there."""
    own = F.when(header_value("WARC-Type", r"(\w+)") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.encode("header", "UTF-8"), own, F.lit(b"\r\n\r\n"))
