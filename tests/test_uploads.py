"""Tests that the upload readers match a line-by-line reference parser."""

import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clonoseek.plans import uploads as jobs
from clonoseek.sources.folders import uploads_from_files
from clonoseek.sources.uploads import read_queries
from tests import brute_force as slow
from tests.helpers import assert_rows, read_csv_rows, read_table_rows

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# Fragments used to generate synthetic, deliberately malformed uploads.
HEADERS = [
    "",
    ">",
    "name,cdr3b,cdr3a\n",
    "\r\n\nID\tCDR3B\tCdr3b\tcdr3_TRA\r",
    '"id","cdr3",sequence,"x,y"\r\n',
    "cell_id\tv_call\tjunction_aa\tproductive\n",
    "v_call\tjunction_aa\tproductive\n",
]
TEXT_FRAGMENTS = [
    "CASSLF",
    "cavr",
    "NAN",
    "NA",
    "007",
    "x",
    "seq_2",
    ">",
    ">x",
    "\n>",
    "\n>y z\n",
    '"',
    '""',
    '"a,\nb"',
    ",",
    ",",
    "\t",
    "\t",
    "\n",
    "\n",
    "\r\n",
    "\r",
    " ",
    NO_BREAK_SPACE,
    "\N{LINE SEPARATOR}",
    "\N{CYRILLIC SMALL LETTER ES}",
    "\\",
    "\nc1\tTRBV1\tcassf \tT\n",
    "\nc1\tTRAV1\tCAVF\tt\n",
    "\nc1\tTRBV2\tCASRF\tT\n",
    "\nc2\tTRBV1\tCASSF\tTRUE\n",
]
FILE_NAMES = [
    None,
    None,
    "a.FASTA",
    "a.csv",
    "a.csv",
    "a.tsv",
    "a.b.TXT",
    ".fasta",
    "plain",
    "a.dat",
]


@pytest.fixture(scope="module")
def garbled_dir(small_dir, tmp_path_factory):
    rng = random.Random(11)

    def generate_body():
        return rng.choice(HEADERS) + "".join(
            rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))
        )

    rows = [
        {
            "upload_id": upload_id,
            "file_name": rng.choice(FILE_NAMES),
            "chain_mode": rng.choice(["beta", "beta", "alpha", "paired", "Beta"]),
            **{
                name: rng.choice([*[None] * 12, "cdr3b", "ID", "x,y"])
                for name in ("seq_col", "alpha_col", "name_col")
            },
            "body": generate_body() if rng.random() < 0.97 else None,
            "alpha_body": generate_body() if rng.random() < 0.25 else None,
            "uploaded_at": datetime(2025, 1, 1, tzinfo=UTC),
        }
        for upload_id in range(8000)
    ]
    folder = tmp_path_factory.mktemp("garbled")
    pq.write_table(
        pa.Table.from_pylist(rows, pq.read_schema(f"{small_dir}/uploads.parquet")),
        folder / "uploads.parquet",
    )
    return str(folder)


@pytest.fixture(params=["sample", "awkward", "garbled", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def uploads(folder):
    return {row["upload_id"]: row for row in read_table_rows(folder, "uploads")}


def filter_by_format(uploads, file_format):
    return {
        key: upload
        for key, upload in uploads.items()
        if slow.detect_upload_format(upload)[0] == file_format
    }


def test_detects_upload_formats(spark, folder, uploads):
    assert_rows(
        jobs.detect_upload_formats(spark, folder),
        [(key, *slow.detect_upload_format(u)) for key, u in uploads.items()],
    )


def test_reads_fasta(spark, folder, uploads):
    expected = [
        (key, body_col, name, *record)
        for key, upload in uploads.items()
        if slow.detect_upload_format(upload)[0] == "fasta"
        or upload["alpha_body"] is not None
        for body_col in ("body", "alpha_body")
        for name, record in slow.parse_fasta(upload[body_col]).items()
    ]
    assert_rows(jobs.read_fasta(spark, folder), expected)


def test_reads_sequence_lists(spark, folder, uploads):
    expected = [
        (key, number, f"seq_{number}", line.upper())
        for key, upload in filter_by_format(uploads, "list").items()
        for number, line in enumerate(slow.non_empty_lines(upload["body"]), 1)
    ]
    assert_rows(jobs.read_sequence_lists(spark, folder), expected)


def test_resolves_query_columns(spark, folder, uploads):
    expected = [
        (key, *slow.resolve_upload_columns(upload))
        for key, upload in filter_by_format(uploads, "tabular").items()
    ]
    assert_rows(jobs.resolve_query_columns(spark, folder), expected)


@pytest.mark.parametrize(
    ("file_format", "job", "read"),
    [
        ("tabular", jobs.read_query_tables, slow.table_queries),
        ("airr", jobs.read_airr_files, slow.airr_queries),
    ],
)
def test_reads_tables_and_reports_errors(
    spark, folder, uploads, tmp_path, file_format, job, read
):
    tables = filter_by_format(uploads, file_format)
    expected = [
        (key, name, *query)
        for key, upload in tables.items()
        for name, query in read(upload).items()
    ]
    assert_rows(job(spark, folder, str(tmp_path)), expected)

    # These jobs parse the table even if the upload also includes an alpha FASTA, so ignore alpha_body.
    statuses = {
        key: slow.upload_status({**upload, "alpha_body": None})
        for key, upload in tables.items()
    }
    reported_ids = {
        int(row["upload_id"]) for row in read_csv_rows(tmp_path / "problems")
    }
    invalid_ids = {
        key
        for key, status in statuses.items()
        if status in ("unreadable", "missing_column")
    }
    assert {key for key in reported_ids if statuses[key] != "bad_mode"} == invalid_ids


def test_pairs_fasta_records_by_name(spark, folder, uploads, tmp_path):
    pairs = {
        key: upload for key, upload in uploads.items() if slow.is_fasta_pair(upload)
    }
    expected = [
        (key, name, *query)
        for key, u in pairs.items()
        for name, query in slow.parse_upload_queries(u).items()
    ]
    assert_rows(jobs.pair_fasta_by_name(spark, folder, str(tmp_path)), expected)
    reported_ids = {
        int(row["upload_id"]) for row in read_csv_rows(tmp_path / "no_common_names")
    }
    assert reported_ids == pairs.keys() - {row[0] for row in expected}

    names = {
        key: [set(slow.parse_fasta(u[body_col])) for body_col in ("body", "alpha_body")]
        for key, u in pairs.items()
    }
    assert_rows(
        jobs.pairing_report(spark, folder),
        [(k, len(b & a), len(b - a), len(a - b)) for k, (b, a) in names.items()],
    )


def test_reads_queries_from_all_formats(spark, folder, uploads):
    expected = [
        (key, upload["chain_mode"], name, *query)
        for key, upload in uploads.items()
        for name, query in slow.parse_upload_queries(upload).items()
    ]
    assert_rows(jobs.read_queries(spark, folder), expected)


def test_validation_and_quarantine(spark, folder, uploads, tmp_path):
    expected = []
    for key, upload in uploads.items():
        queries = slow.parse_upload_queries(upload).values()
        invalid_count = sum(
            any(
                chain is not None and not slow.is_valid_sequence(chain)
                for chain in query
            )
            for query in queries
        )
        expected.append((key, slow.upload_status(upload), len(queries), invalid_count))
    assert_rows(jobs.validate_uploads(spark, folder, str(tmp_path)), expected)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "upload_id", "status"
    )
    assert_rows(quarantine_df, [row[:2] for row in expected if row[1] != "ok"])


def test_reads_files_in_folder_as_uploads(spark, empty_dir, tmp_path):
    (tmp_path / "one.fa").write_text(">a note\ncass\nLF\n")
    (tmp_path / "two.csv").write_text("id,CDR3\n007,CASRF\n", encoding="utf-8-sig")
    assert_rows(
        jobs.read_queries(spark, empty_dir, str(tmp_path)),
        [
            (f"file:{tmp_path}/one.fa", "beta", "a", None, "CASSLF"),
            (f"file:{tmp_path}/two.csv", "beta", "007", None, "CASRF"),
        ],
    )
    assert_rows(
        jobs.read_fasta(spark, empty_dir, str(tmp_path)).drop("upload_id"),
        [("body", "a", "CASSLF", 1)],
    )


def test_pairs_alpha_and_beta_folders_by_file_name(spark, tmp_path):
    for chain, text in (("beta", ">a\nCASF\n>b\nCATF"), ("alpha", ">b\nCAVF")):
        (tmp_path / chain).mkdir()
        (tmp_path / chain / "donor.fa").write_text(text)
    uploads_df = uploads_from_files(
        spark, f"{tmp_path}/beta", "paired", f"{tmp_path}/alpha"
    )
    assert_rows(
        read_queries(uploads_df).drop("upload_id"), [("paired", "b", "CAVF", "CATF")]
    )


def test_reads_long_fields_and_whitespace_runs_without_truncation(
    spark, empty_dir, tmp_path
):
    (tmp_path / "long.csv").write_text(
        'name,cdr3b\n"' + 'a""\n' * 200_000 + '",CASSF\n'
    )
    (tmp_path / "long.fa").write_text(
        ">b\n" + "CA\n" * 200_000 + " \n" * 200_000 + "S" + " " * 200_000 + "F"
    )
    lengths_df = jobs.read_queries(spark, empty_dir, str(tmp_path)).selectExpr(
        "length(query_name)", "length(query_cdr3b)"
    )
    assert_rows(lengths_df, [(600_000, 5), (1, 600_002)])
