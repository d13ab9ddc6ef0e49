"""A content-addressed archive of WARC records.

The archive is two tables in one folder.  ``payloads`` holds every distinct
payload once, under its SHA-256 digest.  ``records`` holds the exact header block
of every record.  Joined by digest they give back the original records, byte by
byte.  A payload that does not match its digest stops the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.store import keep
from strata.session import read_table, run_dir

#: Smaller payloads are always full records: a revisit record would save nothing.
SMALLEST_REVISIT = 100
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n"


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _header_block(date: str) -> Column:
    """The WARC header and the HTTP header of a record, up to the payload."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=UTF-8{_END}Content-Length: "), F.col("payload_bytes").cast("string"), F.lit(_END * 2))
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("page_id"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    return F.concat(
        F.lit("WARC/1.1" + _END), F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(_END + "WARC-Record-ID: "), _record_id(F.col("page_id")), F.lit(_END + "WARC-Date: " + date),
        F.lit(_END + "WARC-Target-URI: "), url, F.lit(_END + "WARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(_END + "WARC-Refers-To: "), _record_id(F.col("first")), F.lit(_END + "WARC-Profile: " + _REVISIT_PROFILE))).otherwise(""),
        F.lit(_END + "Content-Type: application/http; msgtype=response" + _END + "Content-Length: "), length.cast("string"), F.lit(_END * 2), http,
    )


def write_archive(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Archive ``pages`` of ``(page_id, url, html)``, one record for each row.

    Of pages with equal payloads of 100 bytes or more, the one with the smallest
    id is a response and the others revisit it; all other records are responses.
    A null page has an empty payload, and a page without an id is always a
    response.  Line breaks in an address are escaped.  Repeated rows give repeated records.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    slim = keep(hashed.select("page_id", "url", "digest", F.octet_length("payload").alias("payload_bytes")), "page-digests")
    repeated = slim.where(F.col("payload_bytes") >= SMALLEST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = keep(repeated.where("n > 1").drop("n"), "first-pages")
    slim.join(firsts, "digest", "left").select("page_id", "digest", _header_block(date).alias("header")).write.parquet(f"{path}/records")
    hashed.groupBy("digest").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of an archive.

    Returns ``(page_id, url, record_type, refers_to, payload_digest, payload_bytes,
    payload, record)``; ``record`` is the whole WARC record.  The digest is that
    of the stored bytes, and must be the one under which they are stored.
    """
    stored = spark.read.parquet(f"{path}/payloads").withColumn("payload_digest", F.sha2("payload", 256))
    sound = F.when(F.col("payload_digest") == F.col("digest"), F.col("payload_digest")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    stored = stored.withColumn("payload_digest", sound).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    # Only a line feed ends a line here; addresses may hold other separators.
    field = lambda name, pattern: F.regexp_extract("header", rf"(?md)^{name}: {pattern}\r$", 1)
    refers = field("WARC-Refers-To", "<urn:page:(.*)>")
    kind = field("WARC-Type", "(.*)")
    body = F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return spark.read.parquet(f"{path}/records").join(stored, "digest").select(
        "page_id", field("WARC-Target-URI", "(.*)").alias("url"), kind.alias("record_type"), F.when(refers != "", refers).alias("refers_to"),
        "payload_digest", "payload_bytes", "payload", F.concat(F.encode("header", "UTF-8"), body, F.lit(_END.encode() * 2)).alias("record"),
    )


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and read them back."""
    pages = read_table(spark, tables, "pages")
    path = run_dir(spark, "page-archive")
    write_archive(pages, path)
    back = read_archive(spark, path)
    return back.select("page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(pages.schema["page_id"].dataType).alias("refers_to"))
