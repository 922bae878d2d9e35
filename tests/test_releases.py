"""Tests for tracking source databases across releases."""

import warnings
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clonoseek.plans import releases
from clonoseek.sources.catalogues import StoredCatalogue, load_catalogue
from clonoseek.sources.database_files import VDJDB_FULL_COLUMNS, VDJDB_SLIM_COLUMNS
from clonoseek.sources.deliveries import FileCatalogue
from tests import brute_force as slow
from tests.helpers import assert_rows, read_csv_rows, read_table_rows
from tests.test_database_files import (
    expected_catalogue,
    expected_file_entries,
    write_input_files,
    get_active_release,
)


def expected_periods(deliveries):
    payloads, changes = {}, [(None, ())]
    for row in sorted(
        deliveries, key=lambda row: (row["fetched_at"], row["delivery_id"])
    ):
        if row["source_key"] == "vdjdb" and row["payload"] is not None:
            payloads[row["file_name"]] = row["payload"]
            if get_active_release(payloads) != changes[-1][1]:
                changes.append((row["delivery_id"], get_active_release(payloads)))
    return [
        (start, end, *release[:2], *entry)
        for (start, release), (end, _) in pairwise([*changes, (None, ())])
        for entry in (
            expected_file_entries("vdjdb", release[0], release[2]) if release else []
        )
    ]


def test_sample_release_periods_match_reference(spark, large_dir):
    expected = expected_periods(read_table_rows(large_dir, "source_files"))
    assert len({row[0] for row in expected}) > 3
    with warnings.catch_warnings():
        warnings.filterwarnings("error", "There is no readable full")
        assert_rows(releases.select_vdjdb_release(spark, large_dir), expected)


def test_release_selection_handles_fallbacks_and_gaps_and_updates_catalogue(
    spark, small_dir, tmp_path
):
    def build_release(header, *betas):
        return "\n".join(
            [
                "\t".join(header),
                *(f"1\tTRB\t{b}\tHomoSapiens\t1\tE\tG\tS\tH" for b in betas),
            ]
        ).encode()

    # Synthetic deliveries, some with deliberately corrupted payloads.
    slim = build_release(VDJDB_SLIM_COLUMNS, "CSSSSSSSF")
    full = build_release(VDJDB_FULL_COLUMNS, "CAAAAAAAF")
    deliveries = [
        ("z.txt", slim),
        ("z.txt", b""),
        ("z.txt", slim),
        ("a.tsv", full),
        ("a.tsv", full),
        ("a.tsv", None),
        ("b.tsv", build_release(VDJDB_FULL_COLUMNS)),
        ("b.tsv", build_release(VDJDB_FULL_COLUMNS, "CDDDDDDDF")),
        ("b.tsv", b"cut"),
        ("a.tsv", b"\xff"),
    ]
    metadata = {"source_key": "vdjdb", "fetched_at": datetime(2025, 1, 1, tzinfo=UTC)}
    rows = [
        metadata | {"delivery_id": n, "file_name": name, "payload": payload}
        for n, (name, payload) in enumerate(deliveries)
    ]
    pq.write_table(pa.Table.from_pylist(rows[::-1]), tmp_path / "source_files.parquet")
    catalogue = StoredCatalogue(spark, f"{tmp_path}/catalogue")
    catalogue.replace(load_catalogue(spark, small_dir, ["neotcr", "vdjdb"]))

    with pytest.warns(UserWarning, match="the slim build z.txt is in force"):
        periods_df = releases.select_vdjdb_release(spark, str(tmp_path), str(tmp_path))
    assert_rows(periods_df, expected_periods(rows))
    assert_rows(
        periods_df.select("from_delivery", "until_delivery"),
        [(0, 1), (2, 3), (3, 6), (7, 8), (8, 9), (9, None)],
    )
    assert sorted(
        row["delivery_id"] for row in read_csv_rows(tmp_path / "unreadable")
    ) == ["1", "8", "9"]
    assert [row.cdr3b for row in catalogue.read(["vdjdb"]).collect()] == [
        "CSSSSSSSF"
    ] and catalogue.read(["neotcr"]).count()


def test_no_deliveries_yield_empty_results(spark, empty_dir):
    with pytest.warns(UserWarning, match="no release is in force"):
        assert releases.select_vdjdb_release(spark, empty_dir).collect() == []
    assert releases.search_refreshed_catalogue(spark, empty_dir).collect() == []


def test_refresh_labels_hits_with_change_status(spark, sample_dir, tmp_path):
    deliveries = read_table_rows(sample_dir, "source_files")
    queries = read_table_rows(sample_dir, "query_rows")

    def build_snapshot(rows):
        latest_files = {
            file: history[-1]
            for file, history in slow.build_file_histories(rows).items()
        }
        return {
            row[:5]: row[5:]
            for row in expected_catalogue(latest_files)
            if slow.is_valid_sequence(row[2], 8)
        }

    before = build_snapshot(
        row
        for row in deliveries
        if row["fetched_at"] < datetime(2025, 3, 1, tzinfo=UTC)
    )
    after = build_snapshot(deliveries)
    queries_by_length = {}
    expected = []
    for query in queries:
        if slow.is_valid_sequence(beta := slow.clean(query["cdr3b"])):
            queries_by_length.setdefault(len(beta), []).append(
                (query["query_id"], query["query_name"], beta)
            )
    for key, annotations in (before | after).items():
        status_if_in_both = "kept" if before.get(key) == annotations else "reannotated"
        status = (
            "added"
            if key not in before
            else "withdrawn" if key not in after else status_if_in_both
        )
        for query in queries_by_length.get(len(key[2]), []):
            if (score := slow.similarity(query[2], key[2])) >= 0.97:
                expected.append(
                    (*query, *key[:4], round(score, 4), key[4], *annotations, status)
                )

    assert_rows(
        releases.search_refreshed_catalogue(spark, sample_dir, str(tmp_path)), expected
    )
    assert sorted(row["status"] for row in read_csv_rows(tmp_path / "hits")) == sorted(
        row[-1] for row in expected if row[-1] != "withdrawn"
    )
    assert read_csv_rows(tmp_path / "unreadable")


def test_search_with_rebuild_detects_changed_file(spark, small_dir, tmp_path):
    beta = next(
        row["cdr3b"]
        for row in read_table_rows(small_dir, "query_rows")
        if slow.is_valid_sequence(row["cdr3b"], 8)
    )
    folders = write_input_files(
        tmp_path,
        "custom",
        {name: f"seq,HLA\n{beta},A2".encode() for name in ("a.csv", "b.csv")},
    )

    def get_hit_statuses(**options):
        hits_df = releases.search_refreshed_catalogue(
            spark, small_dir, **folders, since=None, **options
        )
        return {(row.file_name, row.hla, row.status) for row in hits_df.collect()}

    assert get_hit_statuses() == {("a.csv", "A2", "added"), ("b.csv", "A2", "added")}
    (tmp_path / "in/custom/b.csv").write_text(f"seq,HLA\n{beta},B27")
    assert get_hit_statuses(rebuild=True) == {
        ("a.csv", "A2", "kept"),
        ("b.csv", "B27", "reannotated"),
    }
    assert_rows(
        FileCatalogue(spark, f"{tmp_path}/out/catalogue").manifest().select("version"),
        [(1,), (1,)],
    )
