"""Copies of the sample tables with synthetic data quality issues typical of real data."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clonoseek.sources.tables import SCHEMAS

TABLES = [*SCHEMAS, "cell_matrix"]

NON_NULLABLE_COLUMNS = {
    "row_id",
    "sample_id",
    "sequenced_at",
    "query_id",
    "repertoire_id",
    "upload_id",
    "chain_mode",
    "uploaded_at",
    "entry_id",
    "source_db",
    "added_at",
    "source_key",
    "mhc_class",
    "delivery_id",
    "fetched_at",
    "file_name",
}

HOT_BETA = "CASSLVSPSEQFF"
HOT_ALPHA = "CAVIDYKLSF"

# Each value is assigned to about a third of its table's rows to create skew.
HOT_KEYS = {
    "airr_chains": {"junction_aa": HOT_BETA, "sample_id": 2**40},
    "query_rows": {"cdr3b": HOT_BETA, "cdr3a": HOT_ALPHA, "repertoire_id": 2**40},
    "known_receptors": {
        "cdr3b": " casslispseqff",
        "cdr3a": HOT_ALPHA,
        "source_db": "large_lab",
    },
    "vdjdb_chains": {"complex_id": 7, "cdr3": HOT_BETA},
    "receptor_exports": {"chain_2_cdr3_curated": HOT_BETA},
    "batcave_scans": {"cdr3b": HOT_BETA},
    "cell_matrix": {"cell_clono_cdr3_aa": f"TRB:;TRA: ;TRB:{HOT_BETA}"},
    "source_files": {"source_key": "custom", "file_name": "busy.csv"},
}

# Values injected into a small fraction of rows, keyed by column name or data type.
EDGE_CASE_VALUES = {
    "chain_mode": ["gamma", "paired", "alpha"],
    "cdr3b": [HOT_BETA, HOT_BETA[:-1], f"{HOT_BETA}*", "", "NAN"],
    "score": [-1, 0],
    "string": ["", " ", "\N{IDEOGRAPHIC SPACE}", 'a,"b"\r\nc'],
    "double": [float("nan"), float("inf"), 0.0],
    "binary": [b"", b"\xff\xfe"],
}


def write_edge_case_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables with added hot keys, nulls, edge-case values and duplicates, shuffled across several files."""
    rng = random.Random(5)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        # Rows with the same id must stay identical, so deduplicate before mutating and add duplicates afterwards.
        rows = list(
            {row[table.column_names[0]]: row for row in table.to_pylist()}.values()
        )
        for row in rows:
            row[table.column_names[0]] *= 2**33
            row.update(
                {
                    column: value
                    for column, value in HOT_KEYS.get(name, {}).items()
                    if rng.random() < 1 / 3
                }
            )
            for field in table.schema:
                type_values = (
                    []
                    if field.name in NON_NULLABLE_COLUMNS
                    else [None, *EDGE_CASE_VALUES.get(str(field.type), [])]
                )
                choices = EDGE_CASE_VALUES.get(field.name, []) + type_values
                if choices and rng.random() < 0.06:
                    row[field.name] = rng.choice(choices)
        if name == "airr_chains":
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(
                part_table, target_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(target_dir)


def write_empty_copy(source_dir: str, target_dir: Path) -> str:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
