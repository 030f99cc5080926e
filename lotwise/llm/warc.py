"""A web archive that stores each payload once, under its digest.

An archive is a folder with two tables. ``payloads`` holds the distinct payload bytes by
SHA-256; ``headers`` holds the exact header block of every WARC record, next to the
digest of its payload. Joining the two gives back every record, byte for byte. Reading
computes each digest anew and stops at a payload that doesn't match.

Of the records with one payload, the one with the smallest id is a response, the others
revisit it; payloads below a chosen size are always stored as responses.

Defined results: null html is an empty payload. If rows repeat the smallest id, each is a
response. A null id counts as larger than any other. A null url leaves its header line
out; control characters in urls are percent-encoded, as header lines can't hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32: each 5 hex digits make 4 characters."""
    digest = F.sha1(data)
    number = lambda i: F.conv(F.substring(digest, F.floor(i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
    power = lambda i: F.element_at(F.array(*(F.lit(32**k) for k in (3, 2, 1, 0))), i % 4 + 1)
    return F.concat_ws("", F.transform(
        F.sequence(F.lit(0), F.lit(31)),
        lambda i: F.substring(F.lit(_BASE32), (F.floor(number(i) / power(i)) % 32 + 1).cast("int"), F.lit(1))))


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit(""))


def write_archive(pages: DataFrame, folder: str, min_shared_bytes: int = 0) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new archive."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Any of the equal payloads will do; taking it by digest merges copies before they are shuffled.
    records.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    small = records.select("page_id", "url", "digest", F.length("payload").cast("long").alias("n_bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    firsts = small.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = (F.col("n_bytes") >= min_shared_bytes) & ~F.col("page_id").eqNullSafe(F.col("original"))
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _line("WARC-Record-ID", name(F.col("page_id"))),
        _line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX")),
        _line("WARC-Target-URI", uri),
        _line("WARC-Refers-To", F.when(revisits, name(F.col("original")))),
        _line("WARC-Profile", F.when(revisits, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _line("Content-Type", F.lit("text/html")),
        _line("Content-Length", F.when(revisits, 0).otherwise(F.col("n_bytes")).cast("string")),
        F.lit(_END),
    )
    small.join(firsts, "digest").select(F.encode(header, "UTF-8").alias("header"), "digest").write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: its fields, full payload and exact bytes (``record``)."""
    digest = F.sha2("payload", 256)
    checked = F.when(digest == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match its digest "), "digest")).cast("binary"))
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", checked.alias("payload")).select(
        "digest", "payload", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    text = F.decode("header", "UTF-8")
    field = lambda pattern: F.nullif(F.regexp_extract(text, rf"\r\n{pattern}\r\n", 1), F.lit(""))
    end = F.encode(F.lit(_END * 2), "UTF-8")
    stored = F.when(field("WARC-Type: ([^\r\n]*)") == "revisit", F.encode(F.lit(""), "UTF-8")).otherwise(F.col("payload"))
    return spark.read.parquet(f"{folder}/headers").join(payloads, "digest").select(
        field("WARC-Record-ID: <urn:page:([^>]*)>").alias("page_id"), field("WARC-Target-URI: ([^\r\n]*)").alias("url"),
        field("WARC-Type: ([^\r\n]*)").alias("record_type"), field("WARC-Refers-To: <urn:page:([^>]*)>").alias("refers_to"),
        "payload_bytes", "payload_digest", "payload", F.concat("header", stored, end).alias("record"))
