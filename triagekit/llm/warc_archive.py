"""A web archive that stores every distinct payload once.

An archive is a folder of two tables. ``payloads`` holds each distinct payload
under its SHA-256 digest. ``heads`` holds, for every record, its exact WARC and
HTTP header lines and the digest of its payload. Joining them gives back every
record byte for byte, and also the page behind a revisit record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.tables import read
from triagekit.session import new_run_dir

# Payloads below this size are stored as responses even when they repeat.
SMALLEST_REVISIT = 0
CAPTURED = "2026-01-01T00:00:00Z"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_LINE = "\r\n"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32: ten hexadecimal digits make eight base32 digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, smallest_revisit: int = SMALLEST_REVISIT,
                  captured: str = CAPTURED) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` to a new archive at ``path``.

    Of the records with equal payloads of at least ``smallest_revisit`` bytes,
    the one with the smallest ``page_id`` is a response and the others are
    revisits that refer to it. Null html is an empty payload, a null url an
    empty address; line breaks in an address are dropped, as they would end the
    header line. Repeated rows with one id are one response each, and so is every
    page without an id, to which no revisit refers.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                        payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(
        f"{path}/payloads")
    narrow = rows.select("page_id", "url", "digest", F.octet_length("payload").alias("n"), sha1_base32(F.col("payload")).alias("sha1"))
    first = narrow.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisit = (F.col("n") >= smallest_revisit) & F.coalesce(F.col("page_id") != F.col("original"), F.lit(False))
    http = _LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_LINE))
    head = F.concat(
        F.lit("WARC/1.1" + _LINE),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(captured)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", _record_id(F.col("original"))))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.when(revisit, 0).otherwise(F.col("n")) + len(http)).cast("string")),
        F.lit(_LINE + http),
    )
    narrow.join(first, "digest").select("digest", head.alias("head")).write.parquet(f"{path}/heads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: ``head`` (its header lines) and ``payload`` (the page, also for revisits).

    A payload that no longer has its digest stops the read.
    """
    digest, payload = F.col("digest"), F.col("payload")
    checked = F.when(F.sha2(payload, 256) == digest, payload).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), digest)).cast("binary"))
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", checked.alias("payload"))
    return spark.read.parquet(f"{path}/heads").join(payloads, "digest").select("head", "payload")


def record_bytes(records: DataFrame) -> DataFrame:
    """Add ``record``, the bytes that the record has in a WARC file."""
    is_revisit = F.col("head").contains(f"WARC-Type: revisit{_LINE}")
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    return records.withColumn("record", F.concat(F.encode("head", "UTF-8"), body, F.lit((2 * _LINE).encode())))


def describe_records(records: DataFrame) -> DataFrame:
    """One row per record: page id, size and digest of the full payload, type, and the page a revisit refers to."""
    field = lambda pattern: F.regexp_extract("head", rf"\r\n{pattern}\r\n", 1)
    return records.select(
        F.nullif(field("WARC-Record-ID: <urn:page:(.*?)>"), F.lit("")).cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        field("WARC-Type: (.*?)").alias("record_type"),
        F.nullif(field("WARC-Refers-To: <urn:page:(.*?)>"), F.lit("")).cast("long").alias("refers_to"),
    )


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archive back and describe its records."""
    path = new_run_dir(spark, "archive")
    write_archive(read(spark, root, "pages"), path)
    return describe_records(read_archive(spark, path))
