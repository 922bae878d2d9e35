"""Tests for salted joins, row numbering, CSV I/O and scratch directories."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from clonoseek import workspace
from clonoseek.operators.ordering import max_over_intervals, keep_first, add_row_numbers
from clonoseek.operators.skew import BucketedTable, salted_join, repartition_for_fanout
from clonoseek.sources.csv_files import read_numbered_csv, write_csv
from tests.helpers import assert_rows, read_csv_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, how):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 3 = 1 THEN id % 50 END AS key"
    )
    lookup_df = spark.range(60).selectExpr("nullif(id % 30, 7) AS key", "id AS value")
    assert_rows(
        salted_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize(
    ("hot_rows", "hot_lookups"), [(7000, 1), (1, 7000), (400, 400)]
)
def test_hot_key_output_is_complete_and_evenly_partitioned(
    spark, at_scale, hot_rows, hot_lookups
):
    df = spark.range(8000).selectExpr("id AS a", f"if(id < {hot_rows}, 0, id) AS key")
    lookup_df = spark.range(8000).selectExpr(
        "id AS b", f"if(id < {hot_lookups}, 0, -id) AS key"
    )
    joined_df = salted_join(df, lookup_df, ["key"], many_to_many=True)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == joined_df.distinct().count() == hot_rows * hot_lookups
    )
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 8


@pytest.mark.parametrize(
    ("row_type", "lookup_type"),
    [("int", "bigint"), ("double", "smallint"), ("string", "int")],
)
def test_salted_join_preserves_rows_with_mismatched_key_types(
    spark, at_scale, row_type, lookup_type
):
    df = spark.range(300).selectExpr("id AS a", f"{row_type}(id % 3) AS key")
    lookup_df = spark.range(90).selectExpr("id AS b", f"{lookup_type}(id % 3) AS key")
    assert (
        salted_join(df, lookup_df, ["key"], many_to_many=True).count() == 3 * 100 * 30
    )
    assert (
        salted_join(
            df, lookup_df, ["key"], row_counts=df.groupBy("key").count()
        ).count()
        == 3 * 100 * 30
    )


def test_salted_join_distributes_identical_rows_across_partitions(spark, at_scale):
    df = spark.range(0, 8000, numPartitions=40).selectExpr(
        "1 AS key", "'same' AS value"
    )
    joined_df = salted_join(df, spark.range(3).selectExpr("int(id) AS key"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 3


def test_salted_join_looks_up_hot_keys_once_per_side(spark, at_scale, capsys):
    df = spark.range(300).selectExpr("if(id < 200, id % 2, id) AS key", "id AS row")
    lookup_df = spark.range(300).selectExpr(
        "if(id < 200, id % 2 * 250, id) AS key", "id AS other"
    )
    joined_df = salted_join(df, lookup_df, ["key"], many_to_many=True)
    joined_df.explain()
    assert capsys.readouterr().out.count("BroadcastHashJoin") == 2
    assert sorted(joined_df.collect()) == sorted(df.join(lookup_df, "key").collect())


def test_bucketed_join_shuffles_only_probe_side(spark, at_scale, capsys):
    df = spark.range(900).selectExpr("greatest(id, 300) key", "id value")
    probe_df = spark.range(295, 305).toDF("key")
    joined_df = BucketedTable(df, ["key"]).join(probe_df.selectExpr("int(key) AS key"))
    joined_df.explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1
    assert_rows(joined_df, df.join(probe_df, "key").collect())
    assert spark.catalog.listTables() == []


def test_max_over_intervals_matches_brute_force(spark):
    rng = random.Random(6)
    intervals = [
        (start, start + rng.randint(1, 40), rng.random())
        for start in rng.choices(range(200), k=15)
    ]
    intervals.append((230, None, 0.5))
    values_by_point = {
        point: [v for start, stop, v in intervals if start <= point < (stop or 999)]
        for point in range(257)
    }
    actual_df = max_over_intervals(
        spark.createDataFrame(intervals, "start bigint, stop bigint, value double"), 256
    )
    assert_rows(
        actual_df,
        [(point, max(values)) for point, values in values_by_point.items() if values],
    )


def test_repartition_for_fanout_uses_all_partitions_after_distinct(spark):
    distinct_df = spark.range(400).selectExpr("id % 200 AS value").distinct()
    assert (
        len(
            set(
                repartition_for_fanout(distinct_df)
                .select(spark_partition_id())
                .collect()
            )
        )
        == 8
    )


def test_add_row_numbers_handles_group_spanning_partitions(spark, at_scale):
    df = spark.range(5000).selectExpr(
        "xxhash64(id) AS place", "if(id % 2 = 0, NULL, id % 7) AS part"
    )
    expected = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY part ORDER BY place)"
    ).collect()
    assert_rows(add_row_numbers(df, ["part"], ["place"], "number"), expected)


def test_keep_first_preserves_whole_rows_and_distinguishes_null_from_empty(spark):
    df = spark.createDataFrame(
        [(None, 2, "late"), (None, 1, None), ("", 3, "empty")],
        "key string, at int, note string",
    )
    assert_rows(keep_first(df, ["key"], ["at"]), [(None, 1, None), ("", 3, "empty")])


TEXTS = [
    "plain",
    " padded\t",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "line\nend",
    "dos\r\nend",
    "mac\rend",
    "end\r",
    "back\\slash\\",
    '\\"',
    "#hash",
    "Fi\N{LATIN SMALL LETTER E WITH GRAVE}vre",
    "NA",
    "null",
    "nul\0",
    " ",
    "\n",
    "text",
    "x" * 20_000,
    "",
    None,
]


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_values_and_order(
    spark, at_scale, tmp_path, single_file
):
    rows = [(text, row_no) for row_no, text in enumerate(TEXTS * 5, 1)]
    df = spark.createDataFrame(rows[::-1], "text string, at int")
    write_csv(df.orderBy("at"), str(tmp_path / "out"), single_file)

    assert (len(list(tmp_path.glob("out/*.csv"))) == 1) == single_file
    assert [row["text"] for row in read_csv_rows(tmp_path / "out")] == [
        text or "" for text, _ in rows
    ]
    assert_rows(
        read_numbered_csv(spark, str(tmp_path / "out"), df.schema),
        [(row_no, text or None, row_no) for text, row_no in rows],
    )


def test_write_csv_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_scratch_uses_checkpoint_dir_and_deletes_only_temporary_tables(spark):
    retained_df = workspace.materialise(spark.range(3))
    with workspace.temporary_scratch(spark):
        temp_file = Path(
            workspace.materialise(spark.range(3))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert (
            temp_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and temp_file.exists()
        )
    assert not temp_file.exists() and retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(spark, master):
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(
        workspace.shared_folder(make_stub_session("local[2]")).removeprefix("file:")
    ).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_stub_session(master))
