"""Archive crawled pages with payload deduplication."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    format_string,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    replace,
    sha1,
    sha2,
    substring,
    translate,
    when,
)

from skyledger.llm.text import let
from skyledger.llm.warc.source import read_archives, write_archives
from skyledger.operators.joins import broadcast_if_small
from skyledger.scratch import materialize, workspace

PAGE_ID_HEADER = "Page-ID"

# WARC 1.1 profile for revisit records with an identical payload.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
# Base32 alphabets used by ``conv`` and RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), dated ``captured_at`` (default: now).

    The payload is the UTF-8 HTML, or empty if null. Among duplicate payloads of at least ``min_revisit_bytes``,
    the lowest ID is written as a ``response`` and the rest as ``revisit`` records that refer to it. Rows tied
    for the lowest ID and rows with a null ID are all responses. A null URL becomes ``about:blank``, and line
    breaks in URLs are percent-encoded. Other columns are ignored. Empty input produces an empty directory.
    """
    payload = coalesce("html", lit("")).cast("binary")
    # Deduplicate on SHA-256, since SHA-1 collisions can be crafted.
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("content")
    )
    timestamp = (captured_at or datetime.datetime.now()).astimezone(
        datetime.timezone.utc
    )
    with workspace(pages.sparkSession) as save:
        groups = hashed_pages.filter(length("payload") >= min_revisit_bytes).groupBy(
            "content"
        )
        id_ranges = groups.agg(
            F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
        )
        originals = save(id_ranges.filter("first_id < last_id").drop("last_id"))
        is_revisit = coalesce(col("first_id") < col("page_id"), lit(False))
        escaped_url = replace(
            replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        )
        records = hashed_pages.join(
            broadcast_if_small(originals), "content", "left"
        ).select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("page_id").alias("record_id"),
            lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            coalesce(escaped_url, lit("about:blank")).alias("target_uri"),
            concat(lit("sha1:"), base32_sha1(col("payload"))).alias("payload_digest"),
            when(is_revisit, _record_id("first_id")).alias("refers_to"),
            lit("application/http; msgtype=response").alias("content_type"),
            create_map(
                *(lit(PAGE_ID_HEADER), col("page_id").cast("string")),
                *(lit("WARC-Profile"), when(is_revisit, _SAME_PAYLOAD_PROFILE)),
            ).alias("headers"),
            format_string(_HTTP_HEAD, length("payload")).alias("http_headers"),
            when(~is_revisit, col("payload")).alias("payload"),
        )
        write_archives(records, output_dir)


def list_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read archived pages as ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Size and digest (base32 SHA-1) are computed from the stored payload. A revisit uses the payload of
    the response it refers to, and ``refers_to`` is that response's ``page_id``. All three columns are
    null if the response is not in ``archive_dir``.
    """
    page_id = col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id")

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        selected_columns = ["record_type", "headers", *columns]
        return read_archives(
            spark,
            archive_dir,
            selected_columns,
            where=col("record_type") == record_type,
        )

    responses = materialize(
        read_by_type("response", "record_id", "payload").select(
            "record_id",
            page_id,
            length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(col("payload")).alias("payload_digest"),
            "record_type",
        )
    )
    revisits = read_by_type("revisit", "refers_to").select(
        col("refers_to").alias("record_id"), page_id, "record_type"
    )
    originals = materialize(
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved_revisits = revisits.join(
        broadcast_if_small(originals), "record_id", "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id"
    )


def base32_sha1(data: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32, the encoding used in WARC files."""

    def hex_to_base32(digest: Column) -> Column:
        chunks = [
            lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return translate(concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)

    return let(sha1(data), hex_to_base32)


def _record_id(id_column: str) -> Column:
    """Derive a record ID from the page ID and content hash, so a revisit can refer to its response without a lookup."""
    digest = md5(concat_ws(":", id_column, "content"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
