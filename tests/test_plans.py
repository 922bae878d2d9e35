"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from clonoseek import workspace
from clonoseek.analytics.hits import rank_epitopes
from clonoseek.plans import catalogue, cohort, matching, reports, uploads
from clonoseek.sources import deliveries
from clonoseek.sources.catalogues import StoredCatalogue
from clonoseek.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        matching.match_exact_beta,
        matching.match_blosum_beta,
        matching.match_blosum_paired,
        matching.match_edit_paired,
        matching.match_edit_wide,
        matching.approx_loose_match,
        reports.hit_summary,
        reports.best_hit_per_query,
        catalogue.build_catalogue,
        catalogue.source_overlap,
        cohort.query_publicness,
        uploads.read_queries,
    ],
)
def test_jobs_avoid_cross_joins_and_python_udfs(
    spark, small_dir, at_scale, monkeypatch, plan_of, job
):
    # Capture intermediate DataFrames, since materialising them hides their upstream plans.
    dfs, original_write = [], workspace.write_scratch
    monkeypatch.setattr(
        workspace,
        "write_scratch",
        lambda df, *args: dfs.append(df) or original_write(df, *args),
    )
    dfs.append(job(spark, small_dir))
    assert not re.findall(
        "Cartesian|NestedLoop|Python|InArrow|InPandas", "".join(map(plan_of, dfs))
    )


def test_rank_epitopes_spreads_skewed_clone_across_partitions(spark):
    queries = spark.range(0, 300, numPartitions=1).selectExpr(
        "id AS query_id", "'CASSLVSPSEQFF' AS query_cdr3b"
    )
    entries = spark.range(400).selectExpr(
        "'CASSLISPSEQFF' AS cdr3b", "string(id) AS epitope", "'lab' AS source_db"
    )
    sizes = [
        row["count"]
        for row in rank_epitopes(queries, entries)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 300 * 400 and max(sizes) < sum(sizes) / 4


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(cohort.approx_dominant_clonotypes(spark, small_dir))
    assert "StringStartsWith(v_call,TRB)" in plan
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<v_call:string,junction_aa:string,productive:string>"
    ]


def test_tenx_scan_prunes_numeric_matrix_columns(spark, small_dir, plan_of):
    (schema,) = re.findall(
        "ReadSchema: (.*)", plan_of(catalogue.harmonise_tenx(spark, small_dir))
    )
    assert "double" not in schema


def test_sources_share_one_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        catalogue.build_catalogue(
            spark, small_dir, ["iedb", "cedar", "mcpas", "tenx", "neotcr"]
        )
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_upload_formats_share_one_scan_and_one_shuffle(spark, small_dir, plan_of):
    assert re.findall(
        r"\) (Scan|Exchange)", plan_of(uploads.read_queries(spark, small_dir))
    ) == ["Scan", "Exchange"]


def test_top_clones_apply_partial_limit_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        cohort.top_expanded_clones(spark, small_dir)
    )


def test_stored_catalogue_prunes_partitions_by_source(
    spark, small_dir, tmp_path, plan_of
):
    catalogue.store_catalogue(spark, small_dir, str(tmp_path))
    assert re.search(
        r"PartitionFilters: .*McPAS",
        plan_of(StoredCatalogue(spark, str(tmp_path)).read(["mcpas"])),
    )


def test_current_file_selection_does_not_shuffle_payloads(
    spark, small_dir, monkeypatch, plan_of
):
    materialised = []
    monkeypatch.setattr(
        deliveries, "materialise", lambda df: materialised.append(df) or df
    )
    deliveries.get_current_files(read_table(spark, small_dir, "source_files"))
    nodes = [
        node
        for node in plan_of(materialised[0]).split("\n\n")[1:]
        if re.search(r"\) (\w*Aggregate|Exchange|Sort)", node)
    ]
    assert nodes and not any("payload" in node for node in nodes)
