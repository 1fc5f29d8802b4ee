"""Write web pages to WARC archives with payload deduplication, and list the archived records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    transform,
    translate,
    when,
)

from tillbook.llm.columns import utf8
from tillbook.llm.warc.source import read_warc, write_warc
from tillbook.sources.scratch import materialize, release

_PAGE_HEADER = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# The base-32 alphabets of Spark and RFC 4648, respectively.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record for each ``(page_id, url, html)`` row, with the UTF-8 HTML as payload.

    Among identical payloads of at least ``min_revisit_bytes``, the smallest ``page_id`` is written
    as a response and the rest as revisits that refer to it. Null HTML is treated as empty, and the
    header for a null URL or id is omitted. A row with a null id is always a response. Duplicate
    rows are all written, with the same record type. Payloads are never truncated, other columns are
    ignored, and an empty input produces an empty directory.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page_id = col("page_id")
    payload_size = octet_length("payload")
    pages = pages.select(page_id, "url", utf8("html").alias("payload"))
    # Deduplicate on SHA-256: WARC's SHA-1 payload digests are vulnerable to collision attacks.
    pages = pages.withColumn("content", sha2("payload", 256))
    payload_groups = pages.filter(payload_size >= min_revisit_bytes).groupBy("content")
    duplicates = payload_groups.agg(
        F.min(page_id).alias("original"), F.max(page_id).alias("latest")
    )
    duplicates = materialize(duplicates.filter("original < latest").drop("latest"))

    is_revisit = coalesce(page_id != col("original"), lit(False))
    http_head = concat(
        lit(_HTTP_HEAD), payload_size.cast("string"), lit("\r\n\r\n")
    ).cast("binary")
    profile = when(is_revisit, _REVISIT_PROFILE)
    extra_headers = _PAGE_HEADER, page_id.cast("string"), "WARC-Profile", profile
    records = pages.join(duplicates, "content", "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_id, date).alias("record_id"),
        lit(date).alias("date"),
        col("url").alias("target_uri"),
        concat(lit("sha1:"), base32_sha1("payload")).alias("payload_digest"),
        when(is_revisit, _record_id(col("original"), date)).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        create_map(*map(lit, extra_headers)).alias("headers"),
        when(is_revisit, http_head)
        .otherwise(concat(http_head, "payload"))
        .alias("block"),
    )
    write_warc(records, path)
    release(duplicates)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)`` per record.

    Size and digest are computed from the stored payload. A revisit takes them from its response,
    whose ``page_id`` is given in ``refers_to``. All three are null if the response is missing.
    """

    def read_records(record_type: str, *extra_columns: str) -> DataFrame:
        columns = ["page_id", "target_uri", "record_type", *extra_columns]
        return read_warc(
            spark,
            path,
            columns,
            f"record_type = '{record_type}'",
            {"page_id": _PAGE_HEADER},
        )

    page_columns = (
        col("page_id").cast("long"),
        col("target_uri").alias("url"),
        "record_type",
    )
    responses = read_records("response", "record_id", "payload")
    payload_size = octet_length("payload").cast("long").alias("payload_bytes")
    digest = base32_sha1("payload").alias("payload_digest")
    responses = materialize(
        responses.select(*page_columns, "record_id", payload_size, digest)
    )

    targets = responses.drop("url", "record_type").withColumnRenamed(
        "page_id", "refers_to"
    )
    revisits = read_records("revisit", "refers_to").select(
        *page_columns, col("refers_to").alias("record_id")
    )
    resolved = revisits.join(targets.distinct(), "record_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def base32_sha1(column: str) -> Column:
    """Return the base-32 SHA-1 digest used by WARC. Ten hex digits map to eight base-32 digits."""

    def hex_to_base32(hex_digits: Column) -> Column:
        return lpad(conv(hex_digits, 16, 32), 8, "0")

    hex_groups = regexp_extract_all(sha1(column), lit(".{10}"), 0)
    return translate(
        array_join(transform(hex_groups, hex_to_base32), ""), *_BASE32_DIGITS
    )


def _record_id(page_id: Column, date: str) -> Column:
    """Build a name-based UUID, so that a revisit can derive its response's id without a lookup."""
    digest = md5(concat_ws(" ", lit(date), page_id, "content"))
    uuid_format = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return regexp_replace(digest, *uuid_format)
