"""End-to-end CLI tests, from input files to CSV output."""

import pytest

from clonoseek import load_catalogue, read_query_file, search
from clonoseek.cli import main
from tests.helpers import read_csv_rows, read_table_rows


@pytest.fixture
def folder(spark, tmp_path):
    # The receptors and their annotations are synthetic test data.
    (tmp_path / "patient.fasta").write_text(
        ">cell_1\nCASSLVSPSEQFF\n>cell_2\nCAWWWWWWWF\n"
    )
    (tmp_path / "lab.tsv").write_text("mine\tpeptide\nCASSLVSPSEQFF\tOWN\n")
    (tmp_path / "sources" / "mixtcrpred").mkdir(parents=True)
    for name, hla in (("a.csv", "A2"), ("b.csv", "B7")):
        csv_text = f"epitope,cdr3_TRA,cdr3_TRB,MHC,species\nPEP,,CASSLISPSEQFF,{hla},HomoSapiens\n"
        (tmp_path / "sources" / "mixtcrpred" / name).write_text(csv_text)
    return tmp_path


def hits(output_dir):
    return [
        (row["query_name"], row["score"], row["hla"], row["source_db"])
        for row in read_csv_rows(output_dir / "hits")
    ]


def test_search_reads_source_and_custom_files_then_reuses_stored_catalogue(
    folder, capsys
):
    common_args = [
        "search",
        f"{folder}/patient.fasta",
        f"--catalogue-dir={folder}/stored",
    ]
    custom_args = [f"--custom={folder}/lab.tsv", "--custom-beta-col=mine"]
    main(
        [*common_args, f"{folder}/one", f"--source-dir={folder}/sources", *custom_args]
    )
    assert hits(folder / "one") == [
        ("cell_1", "1.0", "", "lab"),
        ("cell_1", "0.9848", "A2", "MixTCRpred"),
    ]
    assert [
        row["source_db"] for row in read_csv_rows(folder / "one" / "hits_by_source")
    ] == ["MixTCRpred", "lab"]
    stdout = capsys.readouterr().out
    assert (
        "2 queries gave 2 hits" in stdout
        and "with a hit: 1; epitopes: 2; sources: 2" in stdout
    )

    main(
        [
            *common_args,
            f"{folder}/two",
            "--method=edit",
            "--threshold=1",
            "--single-file",
        ]
    )
    assert hits(folder / "two") == [("cell_1", "1", "A2", "MixTCRpred")]


def test_search_of_source_tables_matches_library_api(spark, small_dir, tmp_path):
    betas = [
        row["cdr3_beta_aa"]
        for row in read_table_rows(small_dir, "mcpas_records")
        if row["cdr3_beta_aa"]
    ]
    (tmp_path / "list").write_text("\n".join(betas))
    main(
        [
            "search",
            f"{tmp_path}/list",
            f"{tmp_path}/out",
            "--list",
            f"--data-dir={small_dir}",
            "--sources",
            "mcpas",
        ]
    )

    queries_df = read_query_file(spark, f"{tmp_path}/list", is_list=True).select(
        "query_name", "query_cdr3b"
    )
    assert (
        len(hits(tmp_path / "out"))
        == search(queries_df, load_catalogue(spark, small_dir, ["mcpas"])).count()
        > 0
    )


def test_search_without_databases_exits_with_usage_error(folder, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["search", f"{folder}/patient.fasta", f"{folder}/out"])
    assert "nothing to search" in capsys.readouterr().err


def test_run_command_passes_arguments_to_job(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "build_catalogue",
            small_dir,
            f"--result={tmp_path}/result",
            '--set=sources=["neotcr"]',
        ]
    )
    assert {
        row.source_db for row in spark.read.parquet(f"{tmp_path}/result").collect()
    } == {"NeoTCR"}


def test_jobs_command_lists_available_jobs(capsys):
    main(["jobs"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "match_blosum_beta" in job_names and "read_table" not in job_names


def test_stored_catalogue_refreshes_when_source_files_change(folder):
    args = [
        "search",
        f"{folder}/patient.fasta",
        f"{folder}/out",
        f"--catalogue-dir={folder}/stored",
    ]
    args += [f"--source-dir={folder}/sources", "--method=edit", "--threshold=1"]
    main(args)
    main(args)
    (folder / "sources/mixtcrpred/a.csv").write_text("")
    main(args)
    assert [hits(folder / "out" / run)[0][2] for run in ("", "run-2", "run-3")] == [
        "A2",
        "A2",
        "B7",
    ]
    assert not (folder / "out/run-2/sources").exists()


def test_paired_search_reports_unpaired_name_counts(folder, capsys):
    (folder / "alpha.fa").write_text(">cell_1\nCAVIDYKLSF\n>x\nCAVF\n>y\nCAVF\n")
    paired_args = [
        "--chain=paired",
        f"--alpha-input={folder}/alpha.fa",
        f"--custom={folder}/lab.tsv",
        "--method=exact",
    ]
    main(["search", f"{folder}/patient.fasta", f"{folder}/out", *paired_args])
    assert (
        f"Skipped names: 1 only in {folder}/patient.fasta, 2 only in {folder}/alpha.fa"
        in capsys.readouterr().out
    )
