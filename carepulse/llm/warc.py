"""A content-addressed archive of web records.

Payload bytes are stored once under their SHA-256 digest; the exact WARC header of every record is stored apart,
with the digest it refers to. Of records with equal payloads one is the response and the others revisit it. The
original records come back by joining headers to payloads, and every payload is checked against its digest.

An archive is a folder with the Parquet tables ``headers`` and ``payloads``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.corpus import corpus_table
from carepulse.runtime import new_output_dir, shared_dir

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 digest in upper-case base32, the form WARC headers use."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record_id.cast("string"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """One header line; nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_revisit: int = 0, captured: dt.datetime | None = None) -> None:
    """Archive one record for every row of ``pages`` in the new folder ``folder``.

    The payload is the page in UTF-8; a null page is empty. Of equal payloads of at least ``least_revisit`` bytes
    the one with the largest id is the response and the others revisit it. Smaller ones are all responses. Ids
    are unique and not null. White space and control characters in a URL are percent-encoded, and a null URL has no
    header line. An empty table gives an archive without records. ``captured`` is the time at which the pages were fetched,
    in UTC unless it has a zone; by default it is now.
    """
    captured = captured or dt.datetime.now(dt.timezone.utc)
    captured = captured.astimezone(dt.timezone.utc) if captured.tzinfo else captured
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("record_id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    first = rows.groupBy("digest").agg(F.max("record_id").alias("response"))
    described = rows.select("record_id", "digest", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"),
                            F.octet_length("payload").alias("size"), sha1_base32(F.col("payload")).alias("sha1"))
    revisits = (F.col("size") >= least_revisit) & (F.col("record_id") != F.col("response"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _field("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _field("WARC-Record-ID", record_uri(F.col("record_id"))), _field("WARC-Date", F.lit(captured.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _field("WARC-Target-URI", F.col("url")), _field("WARC-Profile", F.when(revisits, IDENTICAL_PAYLOAD)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Refers-To", F.when(revisits, record_uri(F.col("response")))),
        _field("Content-Length", F.when(revisits, 0).otherwise(F.col("size")).cast("string")), F.lit("\r\n"))
    described.join(first, "digest").select("record_id", "digest", header.alias("header")).write.parquet(f"{folder}/headers")
    stored = first.select(F.col("response").alias("record_id"))
    rows.join(stored, "record_id", "left_semi").select("digest", "payload").write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, header, payload) of every record; a revisit has the payload of the record it refers to.

    Fails if stored bytes don't match their digest.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    return (spark.read.parquet(f"{folder}/headers").join(stored.select("digest", intact.alias("payload")), "digest")
            .select("record_id", "header", "payload"))


def header_field(name: str) -> Column:
    """Value of a field of ``header``, null where it is missing."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def warc_bytes() -> Column:
    """A record as it stands in a WARC file; a revisit has no body there."""
    body = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of the corpus, read the archive back and describe each record."""
    archive = new_output_dir(shared_dir(spark), "warc")
    write_archive(corpus_table(spark, folder, "pages"), archive)
    refers = F.regexp_extract(header_field("WARC-Refers-To"), "record:(-?[0-9]+)", 1)
    return read_archive(spark, archive).select(
        F.col("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"), header_field("WARC-Type").alias("record_type"),
        refers.cast("long").alias("refers_to"))
