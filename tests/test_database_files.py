"""Tests for parsing and harmonising delivered database files and incrementally refreshing their stores."""

import functools
import io
import re
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from clonoseek.plans import catalogue_sql, files, files_sql
from clonoseek.sources import database_files
from clonoseek.sources.deliveries import FileCatalogue, FileStore
from clonoseek.sources.tables import SCHEMAS, read_table
from clonoseek.sources.versions import VersionStore
from tests import brute_force as slow
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    read_csv_rows,
    read_table_rows,
)

SQL_BY_SOURCE = {
    "iedb": ("receptor_exports", catalogue_sql.IEDB_ROWS),
    "cedar": ("receptor_exports", catalogue_sql.CEDAR_ROWS),
    "vdjdb": ("vdjdb_chains", catalogue_sql.VDJDB_ROWS),
    "mcpas": ("mcpas_records", catalogue_sql.MCPAS_ROWS),
    "mixtcrpred": ("mixtcrpred_pairs", catalogue_sql.MIXTCRPRED_ROWS),
    "batcave": ("batcave_scans", catalogue_sql.BATCAVE_ROWS),
    "neotcr": ("neotcr_records", catalogue_sql.NEOTCR_ROWS),
}
VDJDB_COLUMNS = "complex_id gene cdr3 species score epitope epitope_gene epitope_species mhc_a".split()


def parse_raw_release(name, payload):
    if name.endswith(".zip"):
        if not zipfile.is_zipfile(io.BytesIO(payload)):
            return [], []
        archive = zipfile.ZipFile(io.BytesIO(payload))
        payload = archive.read(
            sorted(n for n in archive.namelist() if n[-4:] in (".txt", ".tsv"))[0]
        )
    return slow.parse_payload(payload, "\t") or ([], [])


def parse_release_table(name, payload):
    header, records = parse_raw_release(name, payload)
    source_columns = (
        database_files.VDJDB_FULL_COLUMNS
        if {"CDR3", "Gene"} <= set(header)
        else database_files.VDJDB_SLIM_COLUMNS
    )
    return [
        dict(zip(source_columns, VDJDB_COLUMNS)).get(column, "unused")
        for column in header
    ], records


@functools.cache
def release_layout(name, payload):
    if not set(VDJDB_COLUMNS) <= set(parse_release_table(name, payload)[0]):
        return None
    return (
        "full"
        if {"CDR3", "Gene"} <= set(parse_raw_release(name, payload)[0])
        else "slim"
    )


def get_active_release(payloads):
    """Return ``(name, layout, payload)`` for the active VDJdb release, or an empty tuple if none is valid."""
    for layout in ("full", "slim"):
        if names := [
            name
            for name, payload in payloads.items()
            if release_layout(name, payload) == layout
        ]:
            return max(names), layout, payloads[max(names)]
    return ()


def expected_file_entries(source_key, name, payload):
    """Return one file's expected catalogue rows by running the source's reference SQL or parser on it alone."""
    if source_key == "custom":
        return list(slow.parse_custom_entries(name, payload).values())
    parsed = (
        parse_release_table(name, payload)
        if source_key == "vdjdb"
        else slow.parse_file(source_key, name, payload)
    )
    header, records = parsed or ([], [])
    header = [re.sub("[^a-z0-9]+", "_", column.lower()) for column in header]
    if source_key == "tenx":
        first_by_key = {}
        for (
            _,
            _,
            beta,
            alpha,
            epitope,
            hla,
            antigen,
            pathogen,
            *_,
        ) in slow.unpivot_donor_binders((header, records)):
            annotations = [value.upper() for value in (epitope, antigen, pathogen, hla)]
            first_by_key.setdefault(
                (slow.clean(beta), epitope),
                (slow.clean(beta), slow.clean(alpha or None), *annotations, "10xDcode"),
            )
        return [row for row in first_by_key.values() if slow.is_valid_sequence(row[0])]

    columns = {
        column: pa.array([record[i] for record in records], pa.string())
        for i, column in enumerate(header)
    }
    for numeric_column in {"score", "peptide_activity"} & columns.keys():
        columns[numeric_column] = pa.array(
            map(slow.number, columns[numeric_column].to_pylist()), pa.float64()
        )
    columns |= {
        "row_id": range(len(records)),
        "source_key": [source_key] * len(records),
        "mhc_class": ["I"] * len(records),
    }
    table_name, query = SQL_BY_SOURCE[source_key]
    try:
        return (
            duckdb.register(table_name, pa.table(columns)).sql(query).fetchall()
            if records
            else []
        )
    except duckdb.BinderException:
        return []


@pytest.fixture
def current(data_dir):
    return {
        file: history[-1]
        for file, history in slow.build_file_histories(
            read_table_rows(data_dir, "source_files")
        ).items()
    }


@pytest.mark.parametrize(
    ("job", "suffixes"),
    [
        (files.read_delimited_files, (".csv", ".tsv", ".txt")),
        (files.read_workbooks, (".xlsx",)),
    ],
)
def test_readers_return_long_format_and_report_unreadable_files(
    spark, data_dir, current, tmp_path, job, suffixes
):
    tables = {
        file: slow.parse_file(*file, payload)
        for file, payload in current.items()
        if file[1].endswith(suffixes)
    }
    expected = [
        (*file, record_no, column_no, *field)
        for file, table in tables.items()
        for record_no, record in enumerate(table[1] if table else [], 1)
        for column_no, field in enumerate(zip(table[0], record), 1)
    ]
    assert_rows(job(spark, data_dir, str(tmp_path)), expected)
    unreadable_files = {
        (row["source_key"], row["file_name"])
        for row in read_csv_rows(tmp_path / "unreadable")
    }
    assert unreadable_files == {file for file, table in tables.items() if not table}


@pytest.mark.parametrize(
    ("job", "key"),
    [(files.harmonise_vdjdb_files, "vdjdb"), (files.harmonise_custom_files, "custom")],
)
def test_files_are_harmonised_independently(spark, data_dir, current, job, key):
    payloads = {
        name: payload for (source, name), payload in current.items() if source == key
    }
    assert_rows(
        job(spark, data_dir),
        [
            (name, *row)
            for name in payloads
            for row in expected_file_entries(key, name, payloads[name])
        ],
    )


def expected_catalogue(latest_payloads):
    return [
        (*file, beta, alpha if slow.is_valid_sequence(alpha) else None, *annotations)
        for file, payload in latest_payloads.items()
        for beta, alpha, *annotations in expected_file_entries(*file, payload)
    ]


def test_refresh_catalogue_includes_all_files(spark, data_dir, current):
    assert_rows(files.refresh_catalogue(spark, data_dir), expected_catalogue(current))


def test_build_file_catalogue_returns_deduplicated_searchable_rows(
    spark, data_dir, current
):
    first_by_key = {}
    active_release = get_active_release(
        {name: payload for (key, name), payload in current.items() if key == "vdjdb"}
    )
    for key, name, *row in expected_catalogue(dict(sorted(current.items()))):
        if key not in ("custom", "vdjdb") or (key, name) == (
            "vdjdb",
            *active_release[:1],
        ):
            first_by_key.setdefault(
                (key, row[0], row[2], key in ("vdjdb", "cedar") and row[1]), row
            )
    flagged_rows = [
        (*row, slow.is_valid_sequence(row[0], 8), slow.is_valid_sequence(row[1], 8))
        for row in first_by_key.values()
    ]
    assert_rows(
        files.build_file_catalogue(spark, data_dir),
        [row for row in flagged_rows if any(row[-2:])],
    )


def test_reshape_donor_files_unpivots_and_deduplicates_binders(
    spark, data_dir, current, tmp_path
):
    first_by_key, counts_by_file = {}, {}
    for (key, name), payload in sorted(current.items()):
        if key == "tenx" and (table := slow.parse_file(key, name, payload)):
            rows = list(slow.unpivot_donor_binders(table))
            counts_by_file[name] = str(len(rows))
            for row in rows:
                first_by_key.setdefault((row[1], row[2], row[4], row[5]), row)
    assert_rows(
        files.reshape_donor_files(spark, data_dir, str(tmp_path)), first_by_key.values()
    )
    assert len(read_csv_rows(tmp_path / "binders")) == len(first_by_key)
    assert {
        row["file_name"]: row["binder_rows"]
        for row in read_csv_rows(tmp_path / "binders_per_file")
    } == counts_by_file


def test_release_diff_reports_added_removed_and_modified_entries(spark, data_dir):
    expected = []
    compared_columns = {1: "cdr3a", 3: "antigen", 4: "pathogen", 5: "hla"}
    for (key, name), history in slow.build_file_histories(
        read_table_rows(data_dir, "source_files")
    ).items():
        previous_payloads = [payload for payload in history if payload != history[-1]]
        if key == "custom" and previous_payloads:
            old, new = slow.parse_custom_entries(
                name, previous_payloads[-1]
            ), slow.parse_custom_entries(name, history[-1])
            expected += [(name, *entry, "added", []) for entry in new.keys() - old]
            expected += [(name, *entry, "removed", []) for entry in old.keys() - new]
            for entry in old.keys() & new:
                if changed_columns := [
                    column
                    for i, column in compared_columns.items()
                    if old[entry][i] != new[entry][i]
                ]:
                    expected.append((name, *entry, "modified", changed_columns))
    assert_rows(files.catalogue_release_diff(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        files.read_delimited_files,
        files.read_workbooks,
        files.harmonise_vdjdb_files,
        files.harmonise_custom_files,
        files.reshape_donor_files,
        files.refresh_catalogue,
        files.catalogue_release_diff,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def snapshot_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_file_store_refresh_is_idempotent_and_independent_of_batching(
    spark, sample_dir, tmp_path
):
    deliveries_df = read_table(spark, sample_dir, "source_files")
    store = FileStore(spark, str(tmp_path))
    store.refresh(deliveries_df.filter("delivery_id % 2 = 0"))
    first_mtimes = snapshot_mtimes(tmp_path)
    store.refresh(deliveries_df.filter("delivery_id % 2 = 1"))
    second_mtimes = snapshot_mtimes(tmp_path)
    store.refresh(deliveries_df)

    assert (
        first_mtimes.items() < second_mtimes.items()
        and snapshot_mtimes(tmp_path) == second_mtimes
    )
    assert_matches_sql(store.log(), sample_dir, files_sql.DELIVERY_LOG)
    histories = slow.build_file_histories(read_table_rows(sample_dir, "source_files"))
    assert_rows(
        store.files(), [(*file, history[-1]) for file, history in histories.items()]
    )


def test_catalogue_reprocesses_only_changed_files_and_recovers_from_failed_commit(
    spark, tmp_path, monkeypatch
):
    def ingest_deliveries(*rows):
        deliveries = [
            (
                i,
                "custom",
                name,
                datetime(2025, 1, day, tzinfo=UTC),
                text and text.encode(),
            )
            for i, name, day, text in rows
        ]
        catalogue.refresh(spark.createDataFrame(deliveries, SCHEMAS["source_files"]))

    catalogue = FileCatalogue(spark, str(tmp_path))
    ingest_deliveries(
        (1, "a.csv", 1, "seq\nCAAF"),
        (2, "b.csv", 1, "seq\nCCCF"),
        (3, "c.csv", 1, "seq\nCDDF"),
    )
    second_batch = [
        (4, "a.csv", 5, "seq\nCAAF"),
        (5, "b.csv", 5, "seq\nCEEF"),
        (6, "c.csv", 5, 'seq\n"CDDF'),
        (7, "b.csv", 6, None),
    ]

    original_commit = VersionStore.commit
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.setattr(
            VersionStore,
            "commit",
            lambda self, version, tables: original_commit(
                self, version, {**tables, "last": None}
            ),
        )
        ingest_deliveries(*second_batch)
    assert_rows(catalogue.entries().select("cdr3b"), [("CAAF",), ("CCCF",), ("CDDF",)])

    ingest_deliveries(*second_batch)
    ingest_deliveries((8, "a.csv", 3, "seq\nCGGF"))
    assert_rows(
        catalogue.entries().select("file_name", "cdr3b"),
        [("a.csv", "CAAF"), ("b.csv", "CEEF")],
    )
    assert_rows(catalogue.unreadable_files(), [("custom", "c.csv", "unclosed_quote")])
    assert_rows(
        catalogue.manifest().select("file_name", "version"),
        [("a.csv", 0), ("b.csv", 1), ("c.csv", 1)],
    )


def make_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def write_input_files(base_dir, source_key, payloads):
    (base_dir / "in" / source_key).mkdir(parents=True)
    for name, payload in payloads.items():
        (base_dir / "in" / source_key / name).write_bytes(payload)
    return {"output_dir": str(base_dir / "out"), "input_dir": str(base_dir / "in")}


def problems(base_dir):
    return {
        row["file_name"]: row["problem"]
        for row in read_csv_rows(base_dir / "out" / "unreadable")
    }


def test_read_workbooks_handles_sparse_rows_formulas_and_rich_text(spark, tmp_path):
    # The workbook and its truncated copy are synthetic test data.
    workbook = make_zip(
        {
            "xl/workbook.xml": '<workbook xmlns:r="urn:r"><sheets><sheet name="Data" r:id="s"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": """<Relationships><Relationship Id="s" Type="x/worksheet" Target="/xl/nine.xml"/>
            <Relationship Id="t" Type="x/sharedStrings" Target="strings.xml"/></Relationships>""",
            "xl/strings.xml": "<sst><si><r><t>ri</t></r><r><t>ch </t></r><rPh><t>sound</t></rPh></si></sst>",
            "xl/nine.xml": """<worksheet xmlns="urn:any"><sheetData>
            <row><c t="inlineStr"><is><t>a</t></is></c><c t="s"><v>0</v></c></row>
            <row r="3"><c r="B3"><f>1+1</f><v>2.50</v></c><c r="AB3"><v>9</v></c></row>
            <row r="4"><c r="A4" t="str"><v>NA</v></c><c r="B4" t="s"><v>0</v></c></row>
            <row r="9"><c r="A9"/></row></sheetData></worksheet>""",
        }
    )
    write_input_files(tmp_path, "neotcr", {"other_sheet.xlsx": workbook})
    actual_df = files.read_workbooks(
        spark,
        "",
        **write_input_files(
            tmp_path, "iedb", {"good.XLSX": workbook, "cut.xlsx": workbook[:-30]}
        ),
    )
    assert_rows(
        actual_df.select("record_no", "column_name", "field_value"),
        [
            (1, "a", None),
            (1, "rich ", None),
            (2, "a", None),
            (2, "rich ", "2.50"),
            (3, "a", None),
            (3, "rich ", "rich "),
        ],
    )
    assert problems(tmp_path) == {
        "cut.xlsx": "damaged",
        "other_sheet.xlsx": "missing_sheet",
    }


def test_malformed_text_files_report_specific_errors(spark, tmp_path):
    # These synthetic files are deliberately malformed.
    malformed_files = {
        "blank.csv": b"\r\n",
        "bytes.csv": b"a\n\xe9",
        "quote.csv": b'a\n"x""',
        "long.tsv": b"a\nx\t",
    }
    write_input_files(tmp_path, "mcpas", {"latin.csv": b"a\n\xe9\x80"})
    actual_df = files.read_delimited_files(
        spark, "", **write_input_files(tmp_path, "custom", malformed_files)
    )
    assert_rows(
        actual_df.select("file_name", "field_value"), [("latin.csv", "\xe9\x80")]
    )
    assert problems(tmp_path) == dict(
        zip(
            malformed_files,
            ["no_header", "undecodable", "unclosed_quote", "record_too_long"],
        )
    )


def test_full_and_slim_vdjdb_layouts_produce_same_rows(spark, tmp_path):
    rows = [
        ("1", "TRA", "CAVF", "-0.5"),
        ("1", "TRB", "CASF", "x"),
        ("01", "TRB", "CATF", "2.9"),
        ("2", "TRB", "CAWF", "-1"),
    ]
    body = "".join(
        f"\n{complex_id}\t{gene}\t{cdr3}\tHomoSapiens\t{score}\tE\tG\tS\tH"
        for complex_id, gene, cdr3, score in rows
    )
    full, slim = (
        "\t".join(header) + body
        for header in (
            database_files.VDJDB_FULL_COLUMNS,
            database_files.VDJDB_SLIM_COLUMNS,
        )
    )
    payloads = {
        "full.tsv": full.encode(),
        "slim.zip": make_zip({"z.txt": "", "b.txt": slim, "a.md": ""}),
        "cut.zip": b"PK",
        "narrow.txt": b"gene\tcdr3\nTRB\tCASF",
    }
    actual_df = files.harmonise_vdjdb_files(
        spark, "", **write_input_files(tmp_path, "vdjdb", payloads)
    )
    receptors = [("CASF", "CAVF"), ("CATF", None)]
    assert_rows(
        actual_df.select("file_name", "cdr3b", "cdr3a"),
        [(n, *r) for n in ("full.tsv", "slim.zip") for r in receptors],
    )
    assert problems(tmp_path) == {
        "cut.zip": "undecodable",
        "narrow.txt": "missing_column",
    }


def test_empty_and_underscore_prefixed_files_are_not_skipped(spark, tmp_path):
    write_input_files(tmp_path, "iedb", {"empty.xlsx": b""})
    dirs = write_input_files(
        tmp_path,
        "custom",
        {"empty.csv": b"", "_x.csv": b"seq\nCAAF", ".hidden.csv": b"seq\nCCCF"},
    )
    assert_rows(
        files.read_delimited_files(spark, "", **dirs),
        [("custom", "_x.csv", 1, 1, "seq", "CAAF")],
    )
    assert problems(tmp_path) == {"empty.csv": "no_header"}
    assert files.read_workbooks(spark, "", **dirs).collect() == []
    assert [
        row["problem"] for row in read_csv_rows(tmp_path / "out/run-2/unreadable")
    ] == ["damaged"]


def test_refresh_removes_rows_of_emptied_file(spark, tmp_path):
    dirs = write_input_files(
        tmp_path, "custom", {"a.csv": b"seq\nCAAF", "_b.csv": b"seq\nCCCF"}
    )
    assert files.refresh_catalogue(spark, "", **dirs).count() == 2
    (tmp_path / "in/custom/a.csv").write_bytes(b"")
    assert_rows(
        files.refresh_catalogue(spark, "", **dirs).select("file_name", "cdr3b"),
        [("_b.csv", "CCCF")],
    )
    log_df = files.refresh_source_files(spark, "", input_dir=dirs["input_dir"])
    assert_rows(
        log_df.select("file_name", "status", "size_bytes"),
        [("a.csv", "new", 0), ("_b.csv", "new", 8)],
    )


@pytest.mark.parametrize(
    ("job", "key"),
    [(files.harmonise_vdjdb_files, "vdjdb"), (files.reshape_donor_files, "tenx")],
)
def test_split_reads_match_whole_file_reads(
    spark, sample_dir, tmp_path, request, job, key
):
    expected = job(spark, sample_dir).collect()
    histories = slow.build_file_histories(read_table_rows(sample_dir, "source_files"))
    dirs = write_input_files(
        tmp_path,
        key,
        {
            name: history[-1]
            for (source, name), history in histories.items()
            if source == key
        },
    )
    request.getfixturevalue("tiny_splits")
    assert expected
    assert_rows(job(spark, "", **dirs), expected)


def test_harmonise_long_binders_combines_cell_matrix_and_donor_files(
    spark, data_dir, current
):
    matrix = [(row["row_id"], row) for row in read_table_rows(data_dir, "cell_matrix")]
    header = [{"cd4": "CD4", "cd8a": "CD8a"}.get(name, name) for name in matrix[0][1]]
    cells = [
        [None if value is None else str(value) for value in row.values()]
        for _, row in sorted(matrix)
    ]
    records = [
        (*row[2:4], *map(str.upper, row[4:8]))
        for row in slow.unpivot_donor_binders((header, cells))
    ]
    for (key, name), payload in sorted(current.items()):
        records += [
            row[2:8]
            for row in slow.unpivot_donor_binders(
                key == "tenx" and slow.parse_file(key, name, payload)
            )
        ]
    first_by_key = {}
    for beta, alpha, epitope, hla, antigen, pathogen in records:
        row = (
            slow.clean(beta),
            slow.clean(alpha or None),
            epitope,
            antigen,
            pathogen,
            hla,
            "10xDcode",
        )
        first_by_key.setdefault((row[0], epitope), row)
    assert_rows(
        files.harmonise_long_binders(spark, data_dir),
        [row for row in first_by_key.values() if slow.is_valid_sequence(row[0])],
    )


def test_catalogue_loads_long_format_binders_and_single_vdjdb_release(spark, tmp_path):
    def make_release(header, beta):
        return (
            "\t".join(header) + f"\n1\tTRB\t{beta}\tHomoSapiens\t1\tE\tG\tS\tH"
        ).encode()

    binders_csv = b"cdr3b,cdr3a,epitope,HLA,antigen,pathogen\n"
    binders_csv += b" cassssssf,,pep ,A2,NA,v\nCASSSSSSF,CAVF,pep,B7,,\nCASTTTTTF,,,,,"
    write_input_files(
        tmp_path, "tenx", {"long.csv": binders_csv, "narrow.csv": b"cdr3b\nCASF"}
    )
    full = database_files.VDJDB_FULL_COLUMNS
    slim = database_files.VDJDB_SLIM_COLUMNS
    payloads = {
        "2023.tsv": make_release(full, "CAAAAAAAF"),
        "2024.tsv": make_release(full, "CDDDDDDDF"),
        "2025.tsv": b"cut",
    }
    dirs = write_input_files(
        tmp_path, "vdjdb", payloads | {"slim.txt": make_release(slim, "CEEEEEEEF")}
    )

    expected_binder = ("CASSSSSSF", None, "pep", None, "v", "A2", "10xDcode")
    actual_df = files.build_file_catalogue(spark, "", **dirs).drop(
        "for_beta", "for_alpha"
    )
    assert_rows(
        actual_df, [expected_binder, ("CDDDDDDDF", None, "E", "G", "S", "H", "VDJdb")]
    )
    assert problems(tmp_path) == {
        "narrow.csv": "missing_column",
        "2025.tsv": "missing_column",
    }
    pinned_release_df = files.build_file_catalogue(
        spark, "", **dirs, sources=["vdjdb"], vdjdb_release="slim.txt"
    )
    assert_rows(pinned_release_df.select("cdr3b"), [("CEEEEEEEF",)])
    assert_rows(
        files.harmonise_long_binders(spark, "", long_files=[f"{tmp_path}/in/tenx"]),
        [expected_binder],
    )
