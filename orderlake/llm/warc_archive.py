"""Content-addressed web archive.

A record is a header and a payload.  The archive keeps the exact header of
every record in one table and each different payload once, under its SHA-256
digest, in another; a join gives the records back byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Payloads below this size are kept with every record instead of being
# referred to: a reference would be longer than they are.
MIN_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a record for each row of ``pages (page_id, url, html)`` to the
    new folder ``path``.

    Of the records with equal payloads of at least ``min_revisit_bytes``, the
    one with the smallest ``page_id`` is a response and the others are revisits
    that refer to it.  A NULL html is an empty payload, a NULL url an empty
    address.  Repeated rows give repeated records.  Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.sha2(payload, 256)
    records = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
        digest.alias("digest"), F.octet_length(payload).cast("long").alias("bytes"),
    )
    first = records.groupBy("digest").agg(F.min("page_id").alias("first"))
    headed = records.join(first, "digest")
    revisit = (F.col("bytes") >= min_revisit_bytes) & (F.col("first") < F.col("page_id"))
    headed.select("digest", _header(revisit, captured_at).alias("header")).write.parquet(f"{path}/headers")
    # A repeated row would store its payload twice.  The join leaves rows dealt
    # by the columns that tell repeats apart, so payloads move only once.
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page")
    owners = first.select(F.coalesce(F.col("first").cast("string"), F.lit("")).alias("page"), "digest")
    owned = pages.select(page, digest.alias("digest"), payload.alias("payload")).join(owners, ["page", "digest"], "left_semi")
    owned.dropDuplicates(["page", "digest"]).select("digest", "payload").write.parquet(f"{path}/payloads")


def _header(revisit: Column, captured_at: str) -> Column:
    """WARC header of a record, blank line included."""
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    return F.concat(
        F.lit("WARC/1.1" + END),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", page("first")), line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("bytes").cast("string"))),
        F.lit(END),
    )


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``digest, payload, payload_digest, payload_bytes`` of each stored
    payload, the last two taken from its bytes.

    Reading fails if the bytes no longer match the digest they are stored
    under.
    """
    actual = F.sha2("payload", 256)
    checked = F.when(actual == F.col("digest"), actual).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest"))
    )
    stored = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    return stored.select(
        "digest", "payload", checked.alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes")
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record: ``page_id, url, record_type, refers_to, header,
    payload, payload_digest, payload_bytes``.

    Everything comes from the stored header and payload; a revisit has the
    payload of the record it refers to.  Columns that aren't selected are not
    moved: a look at the digests alone leaves the payloads where they are.
    """
    headers = spark.read.schema("digest string, header string").parquet(f"{path}/headers")
    field = lambda name: F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)
    number = lambda name: F.nullif(
        F.regexp_extract("header", rf"\r\n{name}: <urn:page:([^>]*)>", 1), F.lit("")
    ).cast("long")
    return headers.join(read_payloads(spark, path), "digest").select(
        number("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"), number("WARC-Refers-To").alias("refers_to"),
        "header", "payload", "payload_digest", "payload_bytes",
    )


def record_bytes(records: DataFrame) -> DataFrame:
    """``page_id`` and the bytes of each record of ``read_archive`` as they
    stand in a WARC file; a revisit has no payload of its own there."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.select(
        "page_id", F.concat(F.col("header").cast("binary"), body, F.lit((END + END).encode())).alias("record")
    )
