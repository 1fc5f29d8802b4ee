import gzip
import io
import random
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from tests.comparing import sorted_rows, rows_of
from tests.llm.corpora import (
    create_df,
    plan_of,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillbook.llm.queries import archive_inventory
from tillbook.llm.warc.pages import archive_pages, read_archived_pages
from tillbook.llm.warc.records import CorruptArchiveError, compress_record, read_records
from tillbook.llm.warc.source import WarcWriter, read_warc, write_warc
from tillbook.llm.warc.splits import Split

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages. Some mimic WARC and HTTP framing to verify that it cannot be injected.
ROWS = [
    (7, "http://a.example/", "<p>é</p>"),
    (3, "http://b.example/", "<p>é</p>"),
    (9, None, "<p>é</p>"),
    (9, None, "<p>é</p>"),
    (4, "http://c.example/", None),
    (5, "http://d.example/", ""),
    (6, "http://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0\r\n"),
    (8, "http://f.example/ü", generate_text(1, 300_000)),
    (8, "http://f.example/ü", generate_text(1, 300_000)),
    (None, "http://g.example/", "<p>é</p>"),
]
# A synthetic archive that mimics the output of a third-party crawler.
CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nNote: one\r\n two\r\nContent-Length: 4\r\n"
    b"\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nContent-Type: application/http\r\nContent-Length: %d\r\n"
    b"\r\n%b\r\n\r\n" % (len(CHUNKED_RESPONSE), CHUNKED_RESPONSE),
]


def expected_inventory(rows, min_bytes: int = 0) -> list[tuple]:
    inventory = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        same_payload_ids = [
            key
            for key, _, other_html in rows
            if (other_html or "") == (html or "") and key is not None
        ]
        is_revisit = (
            page_id is not None
            and page_id != min(same_payload_ids)
            and len(payload) >= min_bytes
        )
        type_and_original_id = (
            ("revisit", min(same_payload_ids)) if is_revisit else ("response", None)
        )
        digest = b32encode(sha1(payload).digest()).decode()
        inventory.append((page_id, len(payload), digest, *type_and_original_id, url))
    return sorted_rows(inventory)


def parse_records(data: bytes):
    return read_records(io.BufferedReader(io.BytesIO(data)))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("archive") / "with space")
    archive_pages(
        with_conflicting_columns(
            create_df(spark, ROWS, PAGES_SCHEMA), "payload", "original"
        ),
        f"file:{path}",
    )
    return path


def test_pages_round_trip_with_deduplicated_payloads(spark, archive):
    assert rows_of(read_archived_pages(spark, archive)) == expected_inventory(ROWS)
    revisits = read_warc(spark, archive).filter("record_type = 'revisit'").collect()
    assert [row.payload for row in revisits] == [b""] * 4


def test_small_payloads_can_be_exempt_from_revisits(spark, tmp_path):
    archive_pages(
        create_df(spark, ROWS, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=1
    )
    assert rows_of(read_archived_pages(spark, str(tmp_path))) == expected_inventory(
        ROWS, 1
    )


@pytest.mark.parametrize(
    "condition",
    [
        "record_type = 'response' AND content_length > 200",
        "target_uri != 'http://a.example/'",
        "target_uri IS NULL",
        "target_uri LIKE 'http://b%' AND target_uri LIKE '%example%'",
        "target_uri NOT IN ('http://a.example/', 'http://b.example/')",
    ],
)
def test_header_filter_pushdown_preserves_sql_semantics(spark, archive, condition):
    columns = ["record_type", "target_uri", "content_length"]
    unfiltered_df = spark.createDataFrame(read_warc(spark, archive, columns).toArrow())
    pushdown_df = read_warc(spark, archive, columns, condition)
    residual_filters = "".join(
        line for line in plan_of(pushdown_df).splitlines() if " Filter " in line
    )
    assert not any(column in residual_filters for column in columns)
    assert rows_of(pushdown_df) == rows_of(unfiltered_df.filter(condition)) != []


def test_filters_on_same_dataframe_are_independent(spark, archive):
    records = read_warc(spark, archive, ["record_type"])
    revisits, responses = (
        records.filter(f"record_type = '{kind}'") for kind in ("revisit", "response")
    )
    assert (revisits.count(), responses.count(), records.count()) == (4, 6, 10)
    assert revisits.union(responses).union(records).count() == 20


def test_skipped_payloads_are_not_decompressed():
    random_payload = random.Random(0).randbytes(50_000)
    corrupt_record = bytearray(
        compress_record({"WARC-Type": "resource"}, random_payload, 1)
    )
    # Corrupt one byte so that decompressing this payload fails.
    corrupt_record[30_000] ^= 0xFF
    data = bytes(corrupt_record) + compress_record(
        {"WARC-Type": "metadata"}, b"wanted", 1
    )
    metadata_payloads = (
        r.payload() for r in parse_records(data) if r.headers["warc-type"] == "metadata"
    )
    assert list(metadata_payloads) == [b"wanted"]
    with pytest.raises(CorruptArchiveError):
        [record.payload() for record in parse_records(data)]


def test_records_are_standard_gzip_with_escaped_headers():
    compressed = compress_record({"WARC-Target-URI": "a\r\nWARC-Type: x "}, b"hi", 6)
    expected_header = (
        b"WARC/1.1\r\nWARC-Target-URI: a%0D%0AWARC-Type: x%20\r\nContent-Length: 2\r\n"
    )
    assert gzip.decompress(compressed) == expected_header + b"\r\nhi\r\n\r\n"


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "empty.warc").touch()
    records = read_warc(spark, str(tmp_path), partition_bytes=1)
    assert records.rdd.getNumPartitions() == 4
    actual = rows_of(records.select("record_type", "payload", "headers.note"))
    assert (
        actual
        == [("response", b"abc", None)] * 3 + [("warcinfo", b"info", "one two")] * 3
    )
    responses = read_warc(spark, str(tmp_path), where="record_type = 'response'")
    assert [row.payload for row in responses.collect()] == [b"abc"] * 3


@pytest.mark.parametrize(
    "data",
    [
        b"not an archive",
        THIRD_PARTY_RECORDS[0][:30],
        THIRD_PARTY_RECORDS[1][:-20],
        gzip.compress(THIRD_PARTY_RECORDS[1])[:-20],
        compress_record({}, b"block", 1)[:-3],
    ],
)
def test_corrupt_archive_raises_even_when_payloads_are_skipped(data):
    with pytest.raises(CorruptArchiveError):
        list(parse_records(data))


def test_files_roll_over_and_only_committed_attempts_are_read(spark, tmp_path):
    records = spark.range(5, numPartitions=1).selectExpr("binary(string(id)) AS block")
    WarcWriter(str(tmp_path), 1, 1).write(
        iter([pa.record_batch({"block": [b"lost attempt"]})])
    )
    write_warc(records, str(tmp_path), file_bytes=1)
    rows = read_warc(spark, str(tmp_path)).collect()
    assert sorted(row.payload for row in rows) == [b"0", b"1", b"2", b"3", b"4"]
    assert len({row.file for row in rows}) == 5


@pytest.mark.parametrize("partition_bytes", [900, 4000])
def test_splits_large_file_and_reads_each_record_once(spark, tmp_path, partition_bytes):
    # The synthetic payloads are nested archives, stored uncompressed to mimic record boundaries.
    blocks = [
        (compress_record({}, b"%d" % n, 1) * (30 if n == 7 else 1),) for n in range(50)
    ]
    records = create_df(spark, blocks, "block binary").coalesce(1)
    write_warc(records, str(tmp_path), level=0, split_bytes=500)
    (file,) = tmp_path.glob("part-*")
    for path in (tmp_path, file):
        result_df = read_warc(
            spark, str(path), ["payload"], partition_bytes=partition_bytes
        )
        assert (
            result_df.rdd.getNumPartitions()
            == -(-file.stat().st_size // partition_bytes)
            > 1
        )
        assert rows_of(result_df) == sorted_rows(blocks)

    # Truncate the file to invalidate the recorded offsets.
    file.write_bytes(file.read_bytes()[:5000])
    with pytest.raises(CorruptArchiveError, match="offsets"):
        list(Split(str(file), 0, partition_bytes, 5000).records(LocalFileSystem()))


def test_custom_header_columns_support_filter_pushdown(spark, archive):
    result_df = read_warc(
        spark, archive, ["target_uri"], "page = '7'", {"page": "Page-ID"}
    )
    assert not any(
        "page" in line for line in plan_of(result_df).splitlines() if " Filter " in line
    )
    assert rows_of(result_df) == [("http://a.example/",)]
    with pytest.raises(ValueError, match="payload"):
        read_warc(spark, archive, more_headers={"payload": "Page-ID"})


def test_aborted_write_leaves_no_files(tmp_path):
    writer = WarcWriter(str(tmp_path), 1, 1)
    writer.abort([writer.write(iter([pa.record_batch({"block": [b"a", b"b"]})])), None])
    assert list(tmp_path.iterdir()) == []


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
    assert read_archived_pages(spark, str(tmp_path / "new")).collect() == []


def test_report_lists_every_page(spark, medium_dir):
    rows = read_parquet_rows(medium_dir, "pages", "page_id", "url", "html")
    assert rows_of(archive_inventory(spark, medium_dir)) == expected_inventory(rows)
