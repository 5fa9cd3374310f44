"""Web archives in which repeated payloads are stored once.

Record headers are grouped by payload digest. The record with the largest id
of each group keeps its payload; the others become revisit records that refer
to it. Archives are plain WARC 1.1 text, gzipped by Spark's own writer, so a
lost task leaves no half-written file behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.warehouse import read_table

BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers carry it: five hex digits make four characters."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``records`` (id, uri, payload) with length, digest and ``refers_to``.

    ``refers_to`` is the largest id with an equal payload, or null where the
    record itself is that one or its payload has fewer than ``min_bytes``. Null
    payloads are empty ones. Rows that repeat an id and its payload stay, and
    each is treated as that id is; a null id never refers to another record.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    records = records.select("id", "uri", payload.alias("payload"), F.octet_length(payload).cast("long").alias("length"),
                             base32_sha1(payload).alias("digest"))
    headers = records.filter(F.col("length") >= min_bytes).select("id", "digest")
    originals = headers.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("first"))
    originals = originals.filter("first < refers_to").drop("first")
    revisits = headers.join(originals, "digest").filter("id < refers_to").distinct()
    return records.join(revisits, ["id", "digest"], "left")


def write_archives(resolved: DataFrame, path: str, date: str) -> None:
    """Write one WARC record per row of ``resolve_revisits`` below ``path``.

    Every record begins with the version line and this archive's random id, so
    no payload can hold what separates two records.
    """
    archive = uuid.uuid4()
    http = F.concat_ws(BREAK, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                       F.concat(F.lit("Content-Length: "), "length"), F.lit(BREAK))
    body = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))

    def urn(column: str) -> Column:
        return F.concat(F.lit(f"<urn:record:{archive}:"), F.col(column).cast("string"), F.lit(">"))

    header = F.concat_ws(
        BREAK, F.lit("WARC/1.1"), F.lit(f"WARC-Warcinfo-ID: <urn:uuid:{archive}>"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), urn("id")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("uri", r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(F.col("refers_to").isNotNull(), F.concat(F.lit(f"WARC-Profile: {PROFILE}{BREAK}WARC-Refers-To: "),
                                                        urn("refers_to"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.octet_length(body)), F.lit(BREAK))
    record = F.concat(header.cast("binary"), http.cast("binary"), body, F.lit(BREAK.encode()))
    resolved.select(record.cast("string")).write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives below ``path``: id, type, uri, refers_to, digest, length and payload.

    A revisit has a null payload; its length is that of the payload it repeats.
    """
    first = spark.read.option("lineSep", BREAK).text(path).filter(F.col("value").startswith("WARC-Warcinfo-ID: ")).head()
    mark = f"WARC/1.1{BREAK}{first[0] if first else ''}{BREAK}"
    gap = BREAK * 2
    header = F.substring_index("value", gap, 1)
    records = spark.read.option("lineSep", mark).text(path).filter("value != ''").select("value", header.alias("header"))
    records = records.withColumn("rest", F.expr(
        f"substring(cast(value as binary), octet_length(header) + {len(gap) + 1})")).withColumn(
        "http", F.substring_index(F.col("rest").cast("string"), gap, 1))

    def field(name: str, column: str = "header", pattern: str = r"([^\r]*)") -> Column:
        return F.nullif(F.regexp_extract(column, rf"(?:^|\n){name}: {pattern}", 1), F.lit(""))

    length = field("Content-Length", "http").cast("long")
    kind = field("WARC-Type")
    payload = F.expr(f"substring(rest, octet_length(http) + {len(gap) + 1}, "
                     f"octet_length(rest) - octet_length(http) - {2 * len(gap)})")
    return records.select(
        field("WARC-Record-ID", pattern=r"<urn:record:[^:]*:([^>]*)>").alias("id"), kind.alias("type"),
        field("WARC-Target-URI").alias("uri"), field("WARC-Refers-To", pattern=r"<urn:record:[^:]*:([^>]*)>").alias("refers_to"),
        field("WARC-Payload-Digest", pattern=r"sha1:([A-Z2-7]*)").alias("digest"), length.alias("length"),
        F.when(kind == "response", payload).alias("payload"))


def restore_payloads(records: DataFrame) -> DataFrame:
    """``read_archives`` rows in which revisits have the payload of the response they refer to."""
    originals = records.filter("type = 'response'").groupBy("id").agg(F.first("payload").alias("original"))
    known = originals.withColumnRenamed("id", "refers_to")
    return records.join(known, "refers_to", "left").withColumn("payload", F.coalesce("payload", "original")).select(
        *records.columns)


def archive_pages(spark: SparkSession, root: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive all web pages without repeated payloads and list the records as read back.

    Length and digest of a response come from the payload in the archive, those
    of a revisit from its headers.
    """
    pages = read_table(spark, root, "pages").select(
        F.col("page_id").alias("id"), F.coalesce(F.col("url"), F.lit("")).alias("uri"),
        F.col("html").cast("binary").alias("payload"))
    path = fresh_dir(spark, "archives")
    write_archives(resolve_revisits(pages), path, date)
    stored_here = F.col("type") == "response"
    return read_archives(spark, path).select(
        F.col("id").cast("long").alias("page_id"),
        F.when(stored_here, F.octet_length("payload").cast("long")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(stored_here, base32_sha1(F.col("payload"))).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))
