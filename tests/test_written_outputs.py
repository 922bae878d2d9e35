"""Tests for the jobs' side outputs and for reruns in the same directory."""

import shutil
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from clonoseek.plans import catalogue, cohort, matching, searches, singlecell
from clonoseek.sources.catalogues import StoredCatalogue
from clonoseek.sources.tables import read_table
from tests import brute_force as slow
from tests.helpers import read_csv_rows, read_table_rows


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (singlecell.reshape_cell_matrix, "binders"),
        (searches.search_airr_cohort, "hits"),
        (searches.search_with_custom_sources, "hits"),
    ],
)
def test_csv_output_matches_returned_rows(spark, small_dir, tmp_path, job, output):
    result_df = job(spark, small_dir, str(tmp_path))
    expected = Counter(
        tuple("" if value is None else str(value) for value in row)
        for row in result_df.collect()
    )
    csv_rows = read_csv_rows(tmp_path / output)
    assert (
        list(csv_rows[0]) == result_df.columns
        and Counter(tuple(row.values()) for row in csv_rows) == expected
    )


def test_invalid_chains_are_quarantined(spark, small_dir, tmp_path):
    cohort.validate_airr_chains(spark, small_dir, str(tmp_path))
    invalid_row_ids = {
        row["row_id"]
        for row in read_table_rows(small_dir, "airr_chains")
        if row["cell_id"] is None
        or row["productive"] not in ("T", "t")
        or (row["v_call"] or "")[:3] not in ("TRA", "TRB")
        or not slow.is_valid_sequence(slow.clean(row["junction_aa"]))
    }
    assert (
        set(pq.read_table(tmp_path / "quarantine")["row_id"].to_pylist())
        == invalid_row_ids
        != set()
    )


def test_entries_are_partitioned_into_searchable_and_quarantine(
    spark, awkward_dir, tmp_path
):
    catalogue.validate_known_receptors(spark, awkward_dir, str(tmp_path))
    entries = read_table_rows(awkward_dir, "known_receptors")
    for table, is_searchable in (("searchable", True), ("quarantine", False)):
        expected_ids = [
            e["entry_id"]
            for e in entries
            if any(
                slow.is_valid_sequence(slow.clean(e[c]), 8) for c in ("cdr3a", "cdr3b")
            )
            == is_searchable
        ]
        assert sorted(
            pq.read_table(tmp_path / f"entries/table={table}")["entry_id"].to_pylist()
        ) == sorted(expected_ids)


def test_failed_search_reruns_in_same_directory_and_reuses_catalogue(
    spark, small_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patcher, pytest.raises(TypeError):
        patcher.setattr(searches, "summarise_hit_rows", None)
        searches.search_stored_catalogue(spark, small_dir, str(tmp_path))
    searches.search_stored_catalogue(spark, small_dir, str(tmp_path))
    assert (tmp_path / "run-2/hits/_SUCCESS").exists()
    assert read_csv_rows(tmp_path / "run-2/hits") == read_csv_rows(tmp_path / "hits")
    assert StoredCatalogue(spark, f"{tmp_path}/catalogue").versions.next_number() == 1


def test_table_with_missing_column_is_rejected(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/query_rows.parquet", tmp_path)
    renamed = pq.read_table(f"{small_dir}/known_receptors.parquet").rename_columns(
        {"cdr3b": "beta"}
    )
    pq.write_table(renamed, tmp_path / "known_receptors.parquet")
    with pytest.raises(
        ValueError, match=r"known_receptors lacks the columns \['cdr3b'\]"
    ):
        matching.match_exact_beta(spark, str(tmp_path))


def test_schema_is_revalidated_only_after_table_changes(spark, small_dir, tmp_path):
    entries = pq.read_table(f"{small_dir}/known_receptors.parquet")
    path = tmp_path / "known_receptors.parquet"
    pq.write_table(entries, path)
    read_table(spark, str(tmp_path), "known_receptors")
    with patch("clonoseek.sources.tables.require_columns") as mock_require_columns:
        read_table(spark, str(tmp_path), "known_receptors")
    mock_require_columns.assert_not_called()

    pq.write_table(entries.drop_columns("hla"), path)
    for _ in range(2):
        with pytest.raises(ValueError, match=r"lacks the columns \['hla'\]"):
            read_table(spark, str(tmp_path), "known_receptors")
