"""A content-addressed web archive.

Payload bytes are stored once each under their SHA-256 digest. The exact header bytes
of every record are kept apart, with the digest of the payload they belong to. Joining
the two gives back the original records, and each payload is checked against its digest
when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from emberflow.session import work_path
from emberflow.sources.tables import load

BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"  # the digits that conv() writes in base 32
END = "\r\n"


def base32_sha1(payload):
    """SHA-1 of a binary column in upper-case base32, the form that web archives use."""
    digest = F.sha1(payload)
    # 160 bits are four groups of 40, each of which is ten hex or eight base32 digits.
    groups = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), CONV_DIGITS, BASE32_DIGITS)


def plan_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """One row per page (page_id, url, payload), without the payload: which record is the
    response that holds a payload and which revisit it.

    Of equal payloads of at least ``min_revisit_bytes``, the record with the smallest
    page_id is the response (null ids come last, and equal ids go by url); of a row that
    is repeated exactly, one copy is. A null payload counts as empty.
    """
    payload = F.coalesce("payload", F.lit(b""))
    order = F.struct(F.col("page_id").isNull().alias("no_id"), F.coalesce("page_id", F.lit(0)).alias("id"),
                     F.coalesce("url", F.lit("")).alias("link"))
    keys = (pages.select("page_id", "url", F.sha2(payload, 256).alias("digest"), F.length(payload).cast("long").alias("bytes"),
                         base32_sha1(payload).alias("payload_digest"), order.alias("place"))
            .groupBy("page_id", "url", "digest", "bytes", "payload_digest", "place").agg(F.count(F.lit(1)).alias("copies")))
    first = keys.groupBy(F.col("digest").alias("held")).agg(F.min(F.struct("place", "page_id")).alias("first"))
    copies = keys.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
    response = ((F.col("bytes") < min_revisit_bytes)
                | ((F.col("place") == F.col("first.place")) & (F.col("copy") == 1)))
    return (copies.join(first, F.col("digest") == F.col("held"))
            .select("page_id", "url", "digest", "bytes", "payload_digest", "copy",
                    F.when(response, "response").otherwise("revisit").alias("record_type"),
                    F.when(~response, F.col("first.page_id")).alias("refers_to")))


def record_header(date: str):
    """The header of a record as text: the archive's fields, then those of the web response."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("bytes"), F.lit(END * 2))
    held = F.when(F.col("record_type") == "response", F.col("bytes")).otherwise(0)
    link = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")
    name = lambda number: F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("none")), F.lit(">"))
    revisit = F.concat(F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}"
                             "WARC-Refers-To: "), name(F.col("refers_to")), F.lit(END))
    return F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.col("record_type"),
        F.lit(f"{END}WARC-Record-ID: "), name(F.col("page_id")),
        F.lit(f"{END}WARC-Date: {date}{END}WARC-Target-URI: "), link, F.lit(END),
        F.when(F.col("record_type") == "revisit", revisit).otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.lit(f"{END}Content-Type: application/http; msgtype=response{END}Content-Length: "),
        F.length(http) + held, F.lit(END * 2), http)


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = 0) -> None:
    """Archive ``pages`` (page_id, url, binary payload) under the new folder ``path``.

    ``date`` is the capture time written into every record.
    """
    payload = F.coalesce("payload", F.lit(b""))
    (pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
     .dropDuplicates(["digest"]).write.parquet(f"{path}/payloads"))
    (plan_records(pages, min_revisit_bytes)
     .select(record_header(date).cast("binary").alias("header"), "digest").write.parquet(f"{path}/headers"))


def stored_payloads(spark: SparkSession, path: str) -> DataFrame:
    """(digest, payload, payload_bytes, payload_digest) once per payload. A payload that no
    longer matches its digest fails the read."""
    stored = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest"))))
    return stored.select(sound.alias("digest"), "payload", F.length("payload").cast("long").alias("payload_bytes"),
                         base32_sha1(F.col("payload")).alias("payload_digest"))


def header_field(name: str):
    return F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r]*)\r\n", 1)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, with their payloads joined back.

    Returns page_id, record_type, refers_to, header (exact bytes), payload, payload_bytes,
    payload_digest and record: the bytes of the original record. Revisits carry the
    payload they refer to, but their record ends with its headers.
    """
    headers = (spark.read.parquet(f"{path}/headers")
               .select("header", F.col("digest").alias("held"), header_field("WARC-Type").alias("record_type"),
                       F.regexp_extract(header_field("WARC-Record-ID"), r"(-?\d+)", 1).alias("own"),
                       F.regexp_extract(header_field("WARC-Refers-To"), r"(-?\d+)", 1).alias("other")))
    number = lambda name: F.expr(f"try_cast({name} as bigint)")
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return (headers.join(stored_payloads(spark, path), F.col("held") == F.col("digest"))
            .select(number("own").alias("page_id"), "record_type", number("other").alias("refers_to"), "header",
                    "payload", "payload_bytes", "payload_digest",
                    F.concat("header", body, F.lit((END * 2).encode())).alias("record")))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all web pages, read the archive back and describe each page's record."""
    pages = load(spark, base_dir, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    path = work_path(spark, "archive")
    write_archive(pages, path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
