"""Test WARC round trips and check the merged capture index against a global sort. All captures are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clonoseek.llm.capture_index import (
    INDEX_COLUMNS,
    build_capture_histories,
    loser_tree_merge,
    url_key,
)
from clonoseek.llm.queries import archived_pages
from clonoseek.llm.warc import extract_capture_id, read_warc, write_warc
from tests.helpers import assert_rows, read_table_rows

CAPTURE_SCHEMA = "capture_id bigint, url string, captured_at timestamp, payload binary"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@given(st.lists(st.lists(st.integers(0, 9))))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(list(map(sorted, runs)))) == sorted(
        value for run in runs for value in run
    )


def test_url_key_canonicalises_urls(spark):
    expected_keys = {
        "HTTPS://me@WWW.Example.com:443/A/b/?z=1&a=2#top": "com,example)/a/b?a=2&z=1",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "example.net/?": "net,example)/",
        None: "",
    }
    assert_rows(
        spark.createDataFrame(zip(expected_keys), "url string").select(
            "url", url_key("url")
        ),
        expected_keys.items(),
    )


def test_warc_round_trip_handles_edge_cases(spark, tmp_path):
    nested_warc = b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_payload = random.Random(1).randbytes(5_000_000)
    rows = [
        (5, "http://a/", NOON, nested_warc),
        (-2, "http://b/é x\r\nWARC-Type: y", NOON, nested_warc),
        (None, None, None, nested_warc),
        (7, "", None, None),
        (8, "http://a/", NOON, b""),
        (8, "http://a/", NOON, b""),
        (9, "http://c/", NOON, large_payload),
    ]
    archive_dir = tmp_path / "an archive"
    archives_df = write_warc(
        spark.createDataFrame(rows, CAPTURE_SCHEMA).selectExpr("*", "1 digest"),
        str(archive_dir),
        max_file_bytes=1,
    )
    records_df = read_warc(archives_df.union(archives_df))
    actual_df = records_df.select(
        extract_capture_id("record_id"),
        "url",
        "captured_at",
        extract_capture_id("refers_to"),
        "payload_bytes",
    )
    assert_rows(
        actual_df,
        [
            (5, "http://a/", NOON, -2, len(nested_warc)),
            (-2, "http://b/é%20x%0D%0AWARC-Type:%20y", NOON, None, len(nested_warc)),
            (None, "about:blank", EPOCH, -2, len(nested_warc)),
            (7, "about:blank", EPOCH, None, 0),
            (8, "http://a/", NOON, 7, 0),
            (9, "http://c/", NOON, None, len(large_payload)),
        ],
    )
    payloads = {
        row.payload_digest: row.payload
        for row in records_df.filter("record_type = 'response'").collect()
    }
    assert payloads == {
        digest(payload): payload for payload in (nested_warc, b"", large_payload)
    }
    assert len(list(archive_dir.glob("*.warc.gz"))) == 6


def test_record_offsets_are_correct_and_truncated_file_raises(spark, tmp_path):
    rows = [(n, f"http://a/{n}", NOON, b"x" * (n % 4)) for n in range(40)]
    archives_df = write_warc(
        spark.createDataFrame(rows, CAPTURE_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    records = read_warc(archives_df).collect()
    assert sum(row.record_type == "revisit" for row in records) == 9
    for row in records:
        record = gzip.decompress(
            Path.from_uri(row.path).read_bytes()[row.offset : row.offset + row.length]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\nWARC-Record-ID: <{row.record_id}>".encode()
        )
        assert b"WARC-Date: 2024-05-01T12:00:00Z\r\n" in record

    # Deliberately truncate one archive to simulate corruption.
    truncated_path = Path.from_uri(records[0].path)
    truncated_path.write_bytes(truncated_path.read_bytes()[:-9])
    with pytest.raises(Exception, match="is cut off"):
        read_warc(archives_df).collect()


def test_capture_history_spans_multiple_range_partitions(spark):
    records_df = (
        spark.range(0, 3_000, numPartitions=7)
        .selectExpr("id % 2900 AS n")
        .selectExpr(
            "CASE WHEN n % 3 = 0 THEN 'http://hot.example/' WHEN n % 50 > 1 THEN 'http://é.example/' || n % 400 END url",
            "timestamp_seconds(nullif(hash(n) % 300, 7)) captured_at",
            "string(n) record_id",
            "'response' record_type",
            "string(NULL) refers_to",
            "string(nullif(n % 7 DIV 3, 2)) payload_digest",
            "n payload_bytes",
            "'file' path",
            "n offset",
            "1L length",
            "'mine' position",
        )
    )
    order_by = "ORDER BY url_key, captured_at, record_id"
    url_window = f"OVER (PARTITION BY url_key {order_by})"
    expected_df = records_df.withColumn("url_key", url_key("url")).selectExpr(
        f"row_number() OVER ({order_by})",
        "url_key",
        f"row_number() {url_window}",
        *INDEX_COLUMNS,
        f"NOT array(payload_digest) <=> lag(array(payload_digest)) {url_window}",
    )
    assert_rows(
        build_capture_histories(records_df, rows_per_task=100), expected_df.collect()
    )


def test_archived_pages_stores_duplicate_payloads_as_revisits(spark, sample_dir):
    pages = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_table_rows(sample_dir, "pages")
    }
    first_id_by_payload = {
        payload: page_id for page_id, payload in sorted(pages.items(), reverse=True)
    }
    original_ids = {
        n: None if first_id_by_payload[payload] == n else first_id_by_payload[payload]
        for n, payload in pages.items()
    }
    expected = [
        (
            n,
            len(payload),
            digest(payload),
            "response" if original_ids[n] is None else "revisit",
            original_ids[n],
        )
        for n, payload in pages.items()
    ]
    actual_df = archived_pages(spark, sample_dir)
    assert_rows(actual_df.select(actual_df.columns[:5]), expected)


def test_empty_input_returns_no_capture_histories(spark, tmp_path):
    assert (
        build_capture_histories(
            read_warc(
                write_warc(spark.createDataFrame([], CAPTURE_SCHEMA), str(tmp_path))
            )
        ).collect()
        == []
    )
