"""End-to-end tests that searches match a brute-force reference and write the results they return."""

import shutil
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from clonoseek.plans import catalogue, catalogue_sql, searches, streams
from clonoseek.sources.catalogues import StoredCatalogue, load_catalogue
from tests import brute_force as slow
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    read_csv_rows,
    run_sql,
    read_table_rows,
)


def brute_force_hits(queries, rows, score_fn):
    """Yield a hit for each ``(..., chains)`` query and ``(chains, annotations)`` row where every chain has a score."""
    for *query_key, query_chains in queries:
        for entry_chains, annotations in rows:
            if score_fn(query_chains[0], entry_chains[0]) is not None:
                scores = [score_fn(x, y) for x, y in zip(query_chains, entry_chains)]
                if None not in scores:
                    yield *query_key, *query_chains, *entry_chains, round(
                        sum(scores) / len(scores), 4
                    ), *annotations


def similar(x, y):
    score = slow.similarity(x, y) if len(x) == len(y) else None
    return score if score and score >= 0.97 else None


def identical(x, y):
    return 1.0 if x == y else None


def expected_upload_hits(data_dir, uploads, mode, score_fn, sources=None):
    def select_chains(alpha, beta):
        return [{"a": alpha, "b": beta}[chain] for chain in slow.REQUIRED_CHAINS[mode]]

    rows = [
        (select_chains(row[1], row[0]), row[2:7])
        for row in run_sql(data_dir, catalogue_sql.CATALOGUE)[1]
    ]
    rows = [
        (c, annotations)
        for c, annotations in rows
        if all(slow.is_valid_sequence(x, 8) for x in c)
        and (not sources or annotations[-1] in sources)
    ]
    queries = [
        (u["upload_id"], name, select_chains(*query))
        for u in uploads
        for name, query in slow.parse_upload_queries(u).items()
    ]
    return list(brute_force_hits(queries, rows, score_fn))


@pytest.mark.parametrize(
    ("job", "mode", "score"),
    [
        (searches.search_uploads_beta, "beta", similar),
        (searches.search_uploads_alpha, "alpha", identical),
        (searches.search_uploads_paired, "paired", similar),
    ],
)
def test_upload_search_matches_brute_force(spark, data_dir, tmp_path, job, mode, score):
    uploads = [
        upload
        for upload in read_table_rows(data_dir, "uploads")
        if upload["chain_mode"] == mode
    ]
    expected = expected_upload_hits(data_dir, uploads, mode, score)
    hits_df = job(spark, data_dir, str(tmp_path))
    assert_rows(hits_df, expected)

    sort_keys = [
        (int(row["upload_id"]), row[hits_df.columns[2]], -float(row["score"]))
        for row in read_csv_rows(tmp_path / "hits")
    ]
    assert len(sort_keys) == len(expected) and sort_keys == sorted(sort_keys)
    statuses = {
        str(upload["upload_id"]): slow.upload_status(upload) for upload in uploads
    }
    rejected = {
        row["upload_id"]: row["status"] for row in read_csv_rows(tmp_path / "rejected")
    }
    assert rejected == {
        key: status for key, status in statuses.items() if status != "ok"
    }
    unpaired_names = {
        (str(upload["upload_id"]), name)
        for upload in filter(slow.is_fasta_pair, uploads)
        for name in slow.parse_fasta(upload["body"]).keys()
        ^ slow.parse_fasta(upload["alpha_body"])
    }
    assert {
        (row["upload_id"], row["query_name"])
        for row in read_csv_rows(tmp_path / "unpaired_names")
    } == unpaired_names


def test_stored_catalogue_is_built_once_and_reused_without_raw_sources(
    spark, data_dir, tmp_path
):
    pasted_uploads = [
        u
        for u in read_table_rows(data_dir, "uploads")
        if u["file_name"] is None and u["chain_mode"] == "beta"
    ]
    hits = expected_upload_hits(
        data_dir, pasted_uploads, "beta", similar, {"IEDB", "VDJdb", "McPAS"}
    )
    expected = []
    for upload in pasted_uploads:
        upload_hits = [hit for hit in hits if hit[0] == upload["upload_id"]]
        distinct_counts = (
            len({hit[column] for hit in upload_hits} - {None}) for column in (2, 5, 9)
        )
        expected.append(
            (
                upload["upload_id"],
                len(slow.parse_upload_queries(upload)),
                len(upload_hits),
                *distinct_counts,
            )
        )

    catalogue_dir = str(tmp_path / "catalogue")
    assert_rows(
        searches.search_stored_catalogue(
            spark, data_dir, str(tmp_path / "first"), catalogue_dir
        ),
        expected,
    )
    assert_matches_sql(
        StoredCatalogue(spark, catalogue_dir).read(),
        data_dir,
        catalogue_sql.BETA_CATALOGUE,
    )
    hits_by_source = {
        (int(r["upload_id"]), r["source_db"]): int(r["hits"])
        for r in read_csv_rows(tmp_path / "first/hits_by_source")
    }
    assert hits_by_source == Counter((hit[0], hit[9]) for hit in hits)

    (tmp_path / "only_uploads").mkdir()
    pq.write_table(
        pq.read_table(f"{data_dir}/uploads.parquet"),
        tmp_path / "only_uploads/uploads.parquet",
    )
    assert_rows(
        searches.search_stored_catalogue(
            spark, str(tmp_path / "only_uploads"), catalogue_dir=catalogue_dir
        ),
        expected,
    )


def test_search_with_custom_sources(spark, data_dir):
    statements = (
        catalogue_sql.IEDB_ROWS,
        catalogue_sql.VDJDB_ROWS,
        catalogue_sql.MCPAS_ROWS,
    )
    rows = [row for statement in statements for row in run_sql(data_dir, statement)[1]]
    for (source_key, name), history in slow.build_file_histories(
        read_table_rows(data_dir, "source_files")
    ).items():
        rows += (
            slow.parse_custom_entries(name, history[-1]).values()
            if source_key == "custom"
            else []
        )
    annotations_by_beta = defaultdict(list)
    for beta, _, *annotations in rows:
        annotations_by_beta[beta] += [annotations] * slow.is_valid_sequence(beta, 8)

    queries, row_counts = {}, Counter()
    for row in sorted(
        read_table_rows(data_dir, "query_rows"), key=lambda row: row["query_id"]
    ):
        row_counts[row["repertoire_id"]] += 1
        name = (
            f"seq_{row_counts[row['repertoire_id']]}"
            if row["query_name"] is None
            else row["query_name"]
        )
        if slow.clean(row["cdr3b"]) not in (None, "", "NAN"):
            queries[row["repertoire_id"], name] = slow.clean(row["cdr3b"])

    def generate_edit_neighbours(x):
        letters = ["", *"ACDEFGHIKLMNPQRSTVWY"]
        return {
            x[:i] + letter + x[i + skip :]
            for i in range(len(x) + 1)
            for skip in (0, 1)
            for letter in letters
        }

    expected = [
        (*query_key, beta, neighbour, int(beta != neighbour), *annotations)
        for query_key, beta in queries.items()
        for neighbour in generate_edit_neighbours(beta)
        for annotations in annotations_by_beta.get(neighbour, [])
    ]
    assert_rows(searches.search_with_custom_sources(spark, data_dir), expected)


def test_upload_stream_records_each_outcome_once(spark, data_dir, tmp_path):
    entry_counts = Counter()
    for entry in read_table_rows(data_dir, "known_receptors"):
        alpha, beta = (
            c if slow.is_valid_sequence(c, 8) else 0
            for c in map(slow.clean, (entry["cdr3a"], entry["cdr3b"]))
        )
        entry_counts.update([(alpha, None), (None, beta), (alpha, beta)])
    expected = []
    for upload in read_table_rows(data_dir, "uploads"):
        hit_counts = [
            entry_counts[query] for query in slow.parse_upload_queries(upload).values()
        ]
        expected.append(
            (
                upload["upload_id"],
                slow.upload_status(upload),
                len(hit_counts),
                sum(map(bool, hit_counts)),
                sum(hit_counts),
            )
        )
    for _ in range(2):
        assert_rows(
            streams.stream_search_uploads(
                spark, data_dir, str(tmp_path), files_per_batch=2
            ),
            expected,
        )
    assert spark.read.parquet(f"{tmp_path}/tables/*/hits").count() == sum(
        row[-1] for row in expected
    )


END_TO_END_SEARCHES = [
    searches.search_uploads,
    searches.search_airr_cohort,
    searches.search_with_custom_sources,
    searches.search_stored_catalogue,
]


@pytest.mark.parametrize("job", END_TO_END_SEARCHES)
def test_empty_result_writes_csv_header(spark, empty_dir, tmp_path, job):
    assert job(spark, empty_dir, output_dir=str(tmp_path)).collect() == []
    (csv_path,) = (tmp_path / "hits").glob("*.csv")
    assert csv_path.read_text().endswith(
        ",query_name,query_cdr3b,cdr3b,score,epitope,antigen,pathogen,hla,source_db\n"
    )


@pytest.mark.parametrize("job", [*END_TO_END_SEARCHES, catalogue.build_catalogue])
def test_unknown_source_is_rejected(spark, small_dir, job):
    with pytest.raises(ValueError, match="Unknown source keys.*'ots'"):
        job(spark, small_dir, sources=["iedb", "ots"])


def test_cohort_without_cell_id_column_is_rejected(spark, small_dir, tmp_path):
    chains = pq.read_table(f"{small_dir}/airr_chains.parquet").drop_columns("cell_id")
    pq.write_table(chains, tmp_path / "airr_chains.parquet")
    with pytest.raises(ValueError, match="lacks the columns.*cell_id"):
        searches.search_airr_cohort(spark, str(tmp_path))


def test_reads_only_selected_sources(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/mcpas_records.parquet", tmp_path)
    assert_rows(
        catalogue.build_catalogue(spark, str(tmp_path), ["mcpas"])
        .select("source_db")
        .distinct(),
        [("McPAS",)],
    )


def test_stored_catalogue_overwrite_is_atomic(spark, small_dir, tmp_path):
    stored_catalogue = StoredCatalogue(spark, str(tmp_path))
    neotcr_df = load_catalogue(spark, small_dir, ["neotcr"])
    failing_df = neotcr_df.selectExpr(
        "* EXCEPT (hla)", "string(raise_error('stopped')) AS hla"
    )
    with pytest.raises(Exception, match="stopped"):
        stored_catalogue.replace(failing_df)
    assert not stored_catalogue.exists()

    stored_catalogue.replace(neotcr_df)
    catalogue.store_catalogue(spark, small_dir, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        stored_catalogue.replace(failing_df)
    assert_matches_sql(stored_catalogue.read(), small_dir, catalogue_sql.BETA_CATALOGUE)


def test_custom_files_with_same_name_do_not_collide(spark, small_dir, tmp_path):
    beta = next(
        row["cdr3b"]
        for row in read_table_rows(small_dir, "query_rows")[::-1]
        if slow.is_valid_sequence(row["cdr3b"], 8)
    )
    for lab in ("a", "b"):
        (tmp_path / lab).mkdir()
        (tmp_path / lab / "db.csv").write_text(
            f"cdr3b,epitope,antigen\n{beta},PEP,{lab}"
        )
    paths = [f"{tmp_path}/{lab}/db.csv" for lab in "ab"]
    hits_df = searches.search_with_custom_sources(
        spark, small_dir, sources=[], custom_files=paths
    )
    assert_rows(
        hits_df.select("antigen", "source_db").distinct(), [("a", "db"), ("b", "db")]
    )


@pytest.fixture
def paired_files(small_dir, tmp_path):
    """Write a known receptor as a CSV and a FASTA pair, plus an empty file; return the CSV's custom column names."""
    beta, alpha, *_ = next(
        row for row in run_sql(small_dir, catalogue_sql.CATALOGUE)[1] if all(row[-2:])
    )
    contents = {
        "in/a.csv": f'who,b,a,note\nx,{beta},{alpha},"two\nlines"\ny,CASWWWWWF,{alpha},\n',
        "in/b.fa": f">x\n{beta}\n>lone\nCASF\n",
        "in/c.csv": "",
        "alphas/b.fa": f">x\n{alpha}\n>p\nCAVF\n>q\nCAVF\n",
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    return {"name_col": "who", "seq_col": "b", "alpha_col": "a"}


def test_folder_search_accepts_alpha_files_and_column_names(
    spark, small_dir, tmp_path, paired_files
):
    options = {
        "chain": "paired",
        "alpha_dir": f"{tmp_path}/alphas",
        "columns": paired_files,
    }
    hits_df = searches.search_uploads(
        spark, small_dir, f"{tmp_path}/in", f"{tmp_path}/out", **options
    )
    matched_queries = {
        (row.upload_id.rpartition("/")[2], row.query_name) for row in hits_df.collect()
    }
    assert matched_queries == {("a.csv", "x"), ("b.fa", "x")}
    rejected = read_csv_rows(tmp_path / "out/rejected")
    assert [(row["file_name"], row["status"]) for row in rejected] == [
        ("c.csv", "unreadable")
    ]


def test_large_file_search_reports_every_query_name_and_input(
    spark, small_dir, tmp_path, paired_files
):
    inputs = {
        "table": {"path": "in/a.csv", **paired_files},
        "fasta": {"path": "in/b.fa", "alpha_path": "alphas/b.fa"},
        "empty": {"path": "in/c.csv"},
        "half": {"path": "in/b.fa"},
        "lost": {"path": "in/d.csv"},
    }
    summary_df = searches.search_query_files(
        spark, small_dir, str(tmp_path), inputs, f"{tmp_path}/out", chain="paired"
    )
    hit_counts = Counter(
        (row["input_name"], row["query_name"])
        for row in read_csv_rows(tmp_path / "out/hits")
    )
    assert hit_counts.keys() == {("table", "x"), ("fasta", "x")}
    unpaired = [("fasta", name, None) for name in ("lone", "p", "q")]
    expected = [
        *((*query, count) for query, count in hit_counts.items()),
        ("table", "y", 0),
        *unpaired,
    ]
    assert_rows(summary_df.select("input_name", "query_name", "hits"), expected)
    assert sorted(
        ",".join(row.values()) for row in read_csv_rows(tmp_path / "out/inputs")
    ) == [
        "empty,unreadable,0,0,0",
        "fasta,ok,1,1,2",
        "half,needs_alpha_file,0,0,0",
        "lost,missing_file,0,0,0",
        "table,ok,2,0,0",
    ]
