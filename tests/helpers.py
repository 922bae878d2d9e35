"""Helpers for reading tables and outputs, and comparing results regardless of row order."""

import csv
import functools
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq

from clonoseek import workspace
from clonoseek.operators import skew
from clonoseek.session import default_settings
from tests.awkward_tables import TABLES


@contextmanager
def as_if_large(spark):
    """Simulate large tables: lower the hot-key threshold, and disable auto-broadcast and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with patch.object(skew, "ROWS_PER_SLICE", 8), default_settings(spark, settings):
        yield


@contextmanager
def stored_plans(capsys):
    """Capture the physical plans of scratch tables written within the context, as a list of strings."""
    plans = []
    original_write = workspace.write_scratch

    def explain_and_write(frame, *partition_by, **options):
        frame.explain()
        plans.append(capsys.readouterr().out)
        return original_write(frame, *partition_by, **options)

    with patch.object(workspace, "write_scratch", explain_and_write):
        yield plans


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv_rows(folder):
    """Read the rows of a CSV output folder as dictionaries, in file order."""
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@functools.cache
def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _normalise_value(value):
    if isinstance(value, datetime):
        return int(value.timestamp() * 1e6)
    return tuple(value) if isinstance(value, list) else value


def _sort_rows(rows):
    def sort_key(row):
        return repr([v for v in row if not isinstance(v, float)]), [
            f"{v:.6g}" for v in row if isinstance(v, float)
        ]

    return sorted((tuple(map(_normalise_value, row)) for row in rows), key=sort_key)


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(df, expected):
    """Assert that ``df`` contains exactly the ``expected`` tuples, in any order."""
    actual_rows = _sort_rows(df.collect())
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def assert_matches_sql(df, data_dir, sql):
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns, (df.columns, expected_columns)
    assert_rows(df, expected_rows)
