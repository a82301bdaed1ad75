"""Tests for the WARC data source. All pages are synthetic, and some archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource as ds

from skyledger.llm import queries
from skyledger.llm.warc.pages import archive_pages, list_pages
from skyledger.llm.warc.records import CorruptArchiveError, encode_record, read_records
from skyledger.llm.warc.source import WarcReader, read_archives, write_archives
from tests.compare import assert_rows
from tests.llm.corpus import write_table

PAGE_SCHEMA = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}

CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhe\r\n3\r\nllo\r\n0\r\n\r\n"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: folded\r\n  line\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    % (len(CHUNKED_RESPONSE), CHUNKED_RESPONSE),
]


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_round_trip(spark, tmp_path):
    nested_warc = THIRD_PARTY_RECORDS[0].decode() + "é😀"
    long_html = "<p>long</p>" * 300_000
    pages = [
        (5, "http://a.example/", nested_warc, 2),
        (2, None, nested_warc, None),
        (2, None, nested_warc, None),
    ]
    pages += [
        (3, "x\r\nWARC-Type: revisit", None, None),
        (4, "", "", 3),
        (6, "é", long_html, None),
        (None, "n", long_html, None),
    ]
    result = queries.archived_pages(
        spark, write_table(tmp_path, "pages", pages, **PAGE_SCHEMA)
    )
    assert result.columns == [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    expected = [
        (
            page_id,
            *payload_length_and_digest(html),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, _, html, refers_to in pages
    ]
    assert_rows(result, expected)


def test_small_payloads_can_be_exempt_from_revisits(spark, tmp_path):
    pages = spark.createDataFrame(
        list(zip(range(4), "uuuu", ["ab", "ab", "abc", "abc"])), list(PAGE_SCHEMA)
    )
    archive_pages(pages, str(tmp_path / "a folder"), min_revisit_bytes=3)
    result = list_pages(spark, str(tmp_path / "a folder"))
    assert_rows(result.select("page_id", "refers_to"), enumerate([None, None, None, 2]))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.archived_pages(
            spark, write_table(tmp_path, "pages", [], **PAGE_SCHEMA)
        ).collect()
        == []
    )


def test_reads_third_party_archives_regardless_of_compression(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "unfinished.warc.open").write_bytes(THIRD_PARTY_RECORDS[0])
    records = read_archives(spark, str(tmp_path)).select(
        "record_type", "headers", "payload"
    )
    info = ("warcinfo", {"note": "folded line"}, b"hi")
    response = ("response", {}, b"hello")
    assert_rows(records.filter("record_type = 'response'"), [response] * 3)
    assert_rows(records, [info, response] * 3)
    union_df = records.filter("record_type = 'response'").union(
        records.filter("record_type = 'warcinfo'")
    )
    assert_rows(union_df, [info, response] * 3)


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record(
            {"WARC-Type": "resource"}, random.Random(0).randbytes(5000), compress=True
        )
    )
    corrupt_record[3000] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(
        encode_record({"WARC-Type": "response"}, b"ok", compress=True) + corrupt_record
    )
    path = str(tmp_path)
    assert_rows(
        read_archives(spark, path, where="record_type = 'response'").select("payload"),
        [(b"ok",)],
    )
    assert_rows(read_archives(spark, path, ["content_length"]), [(2,), (5000,)])
    assert read_archives(spark, path, ignoreCorruptFiles="true").count() == 1
    with pytest.raises(PySparkException, match="checksum"):
        read_archives(spark, path).collect()


@pytest.mark.parametrize(
    "condition, expected",
    [
        (ds.Not(ds.EqualTo(("target_uri",), "x")), ["response"]),
        (ds.Not(ds.In(("record_type",), ("response", None))), []),
        (ds.IsNull(("target_uri",)), ["warcinfo"]),
        (ds.StringStartsWith(("target_uri",), "http:"), ["response"]),
        (ds.LessThanOrEqual(("content_length",), 2), ["warcinfo"]),
        (ds.StringEndsWith(("file",), "b.warc"), []),
    ],
)
def test_filter_pushdown_follows_sql_null_semantics(tmp_path, condition, expected):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    reader = WarcReader(
        {"path": str(tmp_path)}, pa.schema({"record_type": pa.string()})
    )
    payload_filter = ds.IsNotNull(("payload",))
    assert list(reader.pushFilters([condition, payload_filter])) == [payload_filter]
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    assert [
        record_type
        for batch in batches
        for record_type in batch["record_type"].to_pylist()
    ] == expected


def test_writer_rolls_over_to_standard_gzip_files(spark, tmp_path):
    records = spark.range(0, 6, 1, 1).selectExpr(
        "'resource' AS record_type", "binary(string(id)) AS payload"
    )
    write_archives(records, str(tmp_path), maxFileBytes="100")
    files = [gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()]
    assert [
        data.count(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 1\r\n\r\n")
        for data in files
    ] == [2] * 3
    assert (
        len(
            WarcReader(
                {"path": str(tmp_path), "minPartitions": "3"}, pa.schema([])
            ).partitions()
        )
        == 3
    )


@pytest.mark.parametrize("compress", [True, False])
def test_truncated_file_raises_corrupt_archive_error(compress):
    with pytest.raises(CorruptArchiveError):
        list(
            read_records(io.BytesIO(encode_record({}, b"some payload", compress)[:-10]))
        )
