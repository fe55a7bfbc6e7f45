import hashlib
import uuid

from pyspark.sql import functions as F

from aerocast.session import shared_folder
from aerocast.llm.web_archive import header_value, read_archive, record_bytes, write_archive

SCHEMA = "page_id long, url string, html string, digest string"


def test_records_come_back_whole(spark):
    long = "<p>é</p>" * 40_000
    pages = [(5, "http://a/", long, "x"), (3, "http://b/", long, "x"), (9, None, long, "x"), (1, "u\r\nWARC-Type: x", "tiny", ""),
             # an address made up to forge a header line
             (11, "u\u2028WARC-Refers-To: <urn:record:77>\u0085", "tiny", ""),
             (2, "u", "tiny", ""), (4, "u", None, ""), (6, "u", "", None), (7, "u", "y" * 99, ""), (8, "u", "y" * 100, ""), (10, "u", "y" * 100, "")]
    folder = shared_folder(spark, "archive")
    write_archive(spark.createDataFrame(pages, SCHEMA), folder)
    found = read_archive(spark, folder).select(
        header_value("WARC-Record-ID", r"<urn:record:(-?\d+)>").cast("long").alias("id"), "payload",
        header_value("WARC-Type", r"(\w+)").alias("kind"), header_value("WARC-Refers-To", r"<urn:record:(-?\d+)>").alias("to"),
        header_value("WARC-Target-URI", "(.*)").alias("url"), header_value("WARC-Payload-Digest", r"sha256:(\w+)").alias("digest"),
        record_bytes().alias("record")).collect()
    rows = {r["id"]: r for r in found}
    assert len(found) == len(pages)
    for key, url, html, _ in pages:
        row, data = rows[key], (html or "").encode()
        assert bytes(row["payload"]) == data and row["digest"] == hashlib.sha256(data).hexdigest()
        assert row["url"] == (url and url.replace("\r", "%0D").replace("\n", "%0A").replace("\u2028", "%E2%80%A8").replace("\u0085", "%C2%85"))
        head, _, body = bytes(row["record"]).partition(b"\r\n\r\n")
        assert body == (data if row["kind"] == "response" else b"") + b"\r\n\r\n" and head.startswith(b"WARC/1.1\r\n")
        names = [line.split(b":")[0] for line in head.split(b"\r\n")[1:]]
        assert {b"WARC-Type", b"WARC-Record-ID", b"WARC-Date", b"Content-Length"} <= set(names)
        assert (b"WARC-Profile" in names) == (row["kind"] == "revisit") == (row["to"] is not None)
    assert {k: r["to"] for k, r in rows.items() if r["kind"] == "revisit"} == {5: "3", 9: "3", 10: "8"}
    assert spark.read.parquet(f"{folder}/payloads").count() == 5


def test_empty_table(spark):
    folder = shared_folder(spark, f"archive-{uuid.uuid4().hex}")
    write_archive(spark.createDataFrame([], SCHEMA), folder)
    assert read_archive(spark, folder).where(F.lit(True)).count() == 0
