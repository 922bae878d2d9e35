"""Tests that reading a file split across many tasks yields the same queries as reading it whole."""

import gzip
import random

import pytest

from clonoseek import read_query_file
from clonoseek.sources.large_files import RejectedInputError
from tests import brute_force as slow
from tests.helpers import assert_rows, stored_plans

pytestmark = pytest.mark.usefixtures("tiny_splits")


def generate_lines(seed, *templates):
    rng = random.Random(seed)
    return "".join(
        rng.choice(templates).format(
            n=rng.randrange(150), s="".join(rng.choices("CASsGF", k=9))
        )
        for _ in range(300)
    )


FASTA_TEMPLATES = (
    ">n{n} a > b\n{s}\n",
    " >n{n}\r\n{s}\r\n\r\n {s}\r\n",
    ">\n{s}\n",
    ">n{n}\n",
    ">>{n}\r{s}\r",
)
CSV_TEXT = "id,CDR3,cdr3a\n" + generate_lines(
    3, "{n},{s},A{s}\n", '"{n},""x""", {s}\r\n', ",{s},{s}\n", "{n},NA,{s}\n", "\n"
)
MULTILINE_CSV_TEXT = (
    "\n" * 120
    + "id,cdr3b,note\n"
    + generate_lines(
        6,
        '"{n}\n",{s},"a\r\n""b"",\nc"\n',
        '{n},{s},5" wide\n',
        '{n},{s},"\n"\r',
        '"{n}",{s},"' + "\n" * 11 + '"\n',
    )
)
AIRR_TEXT = "cell_id\tv_call\tjunction_aa\tproductive\n" + generate_lines(
    4, "{n}\tTRAV1\t{s}\tT\n", "{n}\tTRBV1\t{s}\tt\n", "{n}\tTRBV1\t{s}\tF\n"
)


@pytest.mark.parametrize(
    ("name", "body", "chain", "alpha_body"),
    [
        (
            "a.fasta",
            ">first\nCASF\n" + generate_lines(1, *FASTA_TEMPLATES),
            "beta",
            None,
        ),
        ("a.fa", "a preamble\n" + generate_lines(1, *FASTA_TEMPLATES), "alpha", None),
        (
            "a.fa",
            "\n" + generate_lines(1, *FASTA_TEMPLATES),
            "paired",
            "  >n1\nCAVF\n" + generate_lines(2, *FASTA_TEMPLATES) + ">",
        ),
        ("a.csv", CSV_TEXT, "beta", None),
        ("a.csv", CSV_TEXT, "paired", None),
        ("a.tsv", AIRR_TEXT, "paired", None),
        ("_a [1]+%20.csv", MULTILINE_CSV_TEXT, "beta", None),
        (None, generate_lines(5, "{s}\n", " {s} \r\n", " \n"), "beta", None),
    ],
    ids=[
        "fasta",
        "preamble",
        "two files",
        "table",
        "paired table",
        "airr",
        "quoted line ends",
        "list",
    ],
)
def test_split_read_matches_whole_file_read(
    spark, tmp_path, name, body, chain, alpha_body
):
    path = tmp_path / (name or "pasted")
    alpha_path = tmp_path / "alpha.fa"
    path.write_bytes(body.encode())
    alpha_path.write_bytes((alpha_body or "").encode())
    upload = {
        "file_name": name,
        "body": body,
        "chain_mode": chain,
        "alpha_body": alpha_body,
    }
    expected = slow.parse_upload_queries(
        upload | dict.fromkeys(["seq_col", "alpha_col", "name_col"])
    )

    queries_df = read_query_file(
        spark, str(path), chain, alpha_body and str(alpha_path), is_list=name is None
    )
    assert len(expected) > 20
    assert_rows(
        queries_df.select("query_name", "query_cdr3a", "query_cdr3b"),
        [(n, *query) for n, query in expected.items()],
    )


def test_reads_gzipped_table_with_explicit_column_names(spark, tmp_path):
    (tmp_path / "a.tsv.gz").write_bytes(
        gzip.compress(b"cdr3b\tmine\twho\nCAAF\tCASF\t007\n")
    )
    queries_df = read_query_file(
        spark, str(tmp_path / "a.tsv.gz"), seq_col="mine", name_col="who"
    )
    assert_rows(queries_df.select("query_name", "query_cdr3b"), [("007", "CASF")])


@pytest.mark.parametrize("line", [0, 99, 100])
def test_is_list_overrides_format_detection(spark, tmp_path, line):
    (tmp_path / "pasted").write_text("CASF\n" * line + ">\n" + "CASF\n" * (101 - line))
    assert read_query_file(spark, str(tmp_path / "pasted"), is_list=True).count() == 102


@pytest.mark.parametrize(
    ("name", "body", "chain", "complaint"),
    [
        ("a.fa", ">a\nCASF", "paired", "needs an alpha FASTA"),
        ("a.fa", "", "beta", "gives no beta queries"),
        ("a.csv", "x,y\n1,2", "beta", "lacks a column"),
        ("a.csv", 'cdr3b,id\nCASF,a\nCASF,"b\nc', "beta", "unclosed_quote"),
        ("a.csv", "cdr3b\n" + "CASF\n" * 9 + "CASF,\n", "beta", "record_too_long"),
        ("a.csv", "", "beta", "no_header"),
    ],
)
def test_invalid_files_are_rejected_with_same_status_as_uploads(
    spark, tmp_path, name, body, chain, complaint
):
    (tmp_path / name).write_text(body)
    with pytest.raises(RejectedInputError, match=complaint) as exc_info:
        read_query_file(spark, str(tmp_path / name), chain)
    upload = dict.fromkeys(["alpha_body", "seq_col", "alpha_col", "name_col"])
    assert exc_info.value.status == slow.upload_status(
        upload | {"file_name": name, "body": body, "chain_mode": chain}
    )


def test_table_is_materialised_once_without_shuffling_lines(
    spark, tmp_path, monkeypatch, capsys
):
    # Random hex notes compress poorly, so every materialised copy shows up in the size on disk.
    rng, path = random.Random(7), tmp_path / "a.csv"
    path.write_text(
        "cdr3b,note\n"
        + "".join(f"CASF,{rng.randbytes(10_000).hex()}\n" for _ in range(100))
    )
    monkeypatch.setattr(
        "clonoseek.workspace.shared_folder", lambda _: str(tmp_path / "shared")
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500000")
    with stored_plans(capsys) as plans:
        assert read_query_file(spark, str(path)).count() == 100
    (scan_plan,) = (plan for plan in plans if "FileScan text" in plan)
    assert "Exchange hashpartitioning" not in scan_plan
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < path.stat().st_size
    )
