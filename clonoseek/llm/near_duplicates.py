"""Group near-duplicate documents using MinHash LSH candidates verified by exact Jaccard similarity.

Documents with identical shingle sets are collapsed into one node. Nodes in a small LSH bucket are
compared pairwise. An oversized bucket holds either many near-duplicates or unrelated texts that share
boilerplate, and would produce too many pairs. Its nodes go through exact prefix filtering instead:
two similar sets must share one of the rarest shingles of each (Xiao et al., 2008), which excludes
common boilerplate. Each node is first compared with one leader per prefix shingle, which connects
the large groups, and then only with nodes that are still in a different group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from clonoseek.llm.lookups import build_bloom_filter
from clonoseek.llm.minhash import CirculantMinHash, set_digest, shingle_sets
from clonoseek.llm.texts import (
    to_list_array,
    carried,
    offsets,
    map_texts,
    text_chunks,
    to_utf8,
    with_passthrough_columns,
    with_fields,
)
from clonoseek.operators.graph import connected_components
from clonoseek.operators.skew import salted_join
from clonoseek.workspace import materialise, materialise_and_count

MAX_SMALL_BUCKET = 6
DEFAULT_MINHASH = CirculantMinHash()


def _compute_sketches(
    docs: DataFrame, width: int, minhash: CirculantMinHash, keep: Sequence[str]
) -> DataFrame:
    """Return each row's ``doc_id``, the ``size`` and ``digest`` of its shingle set, and its LSH ``buckets``."""

    def sketch_texts(texts: list[bytes]) -> dict:
        sets = list(shingle_sets(texts, width))
        return {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(set_digest, sets), pa.binary()),
            "buckets": to_list_array(
                minhash.buckets(sets).ravel(), offsets([minhash.bands] * len(sets))
            ),
        }

    source = docs.select(carried("doc_id", *keep), "doc_id", "text")
    return with_fields(
        source,
        map_texts(sketch_texts, "size bigint, digest binary, buckets array<bigint>"),
    ).drop("text")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, is_crowded)`` for buckets that contain more than one node."""
    members = nodes.selectExpr("explode(buckets) AS bucket", "node")
    bucket_sizes = materialise(
        members.select("bucket")
        .repartition("bucket")
        .groupBy("bucket")
        .count()
        .filter("count > 1")
    )
    shared_buckets = salted_join(
        members, bucket_sizes, ["bucket"], row_counts=bucket_sizes
    )
    return shared_buckets.selectExpr(
        "bucket", "node", f"count > {MAX_SMALL_BUCKET} AS is_crowded"
    )


def _bucket_pairs(shared_buckets: DataFrame) -> DataFrame:
    """Generate all node pairs within each bucket of at most ``MAX_SMALL_BUCKET`` nodes."""
    small_buckets = (
        shared_buckets.filter("NOT is_crowded").repartition("bucket").groupBy("bucket")
    )
    members = small_buckets.agg(expr("collect_list(node) AS nodes"))
    return (
        members.selectExpr("explode(nodes) AS a", "nodes")
        .selectExpr("a", "explode(nodes) AS b")
        .filter("a < b")
    )


def _with_shingles(
    docs: DataFrame, candidate_nodes: DataFrame, count: int, width: int
) -> DataFrame:
    """Add ``shingles`` to ``candidate_nodes``, rescanning ``docs`` to avoid shuffling text."""
    candidate_filter = build_bloom_filter(
        candidate_nodes.select(xxhash64("doc_id")), count
    )

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            is_candidate = candidate_filter.may_hold(rows["id_hash"].to_numpy())
            if is_candidate.any():
                sets = list(shingle_sets(list(compress(texts, is_candidate)), width))
                yield pa.record_batch(
                    {
                        "id_hash": rows["id_hash"].filter(is_candidate),
                        "digest": pa.array(map(set_digest, sets), pa.binary()),
                        "shingles": to_list_array(
                            np.concatenate(sets), offsets(list(map(len, sets)))
                        ),
                    }
                )

    id_hash = xxhash64("doc_id").alias("id_hash")
    sets = docs.select(id_hash, to_utf8()).mapInArrow(
        compute_shingles, "id_hash bigint, digest binary, shingles array<bigint>"
    )
    deduplicated = sets.repartition("id_hash", "digest").dropDuplicates(
        ["id_hash", "digest"]
    )
    return deduplicated.join(
        candidate_nodes.select("*", id_hash), ["id_hash", "digest"]
    ).drop("id_hash", "digest", "doc_id", "count")


def _prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(shingle, node, size, room)`` for each shingle that could be the rarest a node shares with a match.

    The overlap with such a match is limited to this shingle and the more frequent ones. ``room`` is
    the largest size of the other set for which that overlap still meets the threshold.
    """
    postings = sets.selectExpr("explode(shingles) AS shingle", "node", "size")
    shingle_counts = materialise(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    numerator, denominator = threshold.as_integer_ratio()
    return (
        salted_join(postings, shingle_counts, ["shingle"], row_counts=shingle_counts)
        .withColumn("overlap", max_overlap.cast("bigint"))
        .filter(f"{denominator} * overlap >= {numerator} * size")
        .selectExpr(
            "shingle",
            "node",
            "size",
            f"{numerator + denominator} * overlap DIV {numerator} - size AS room",
        )
    )


def _candidate_pairs(left: DataFrame, right: DataFrame, **join_options) -> DataFrame:
    """Join two prefix tables on shingle, keeping pairs of distinct nodes that satisfy each other's size bound."""
    nested_right = right.select("shingle", struct(*right.columns).alias("other"))
    joined = salted_join(left, nested_right, ["shingle"], **join_options)
    return joined.filter(
        "size <= other.room AND other.size <= room AND node <> other.node"
    )


def _leader_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each node with the leader of each of its prefix shingles: the node with the highest ``room / size``."""
    leader_agg = expr("max(struct(room / size AS spare, node, size, room)) AS best")
    leaders = materialise(
        prefixes.groupBy("shingle")
        .agg(leader_agg, expr("count(*) AS count"))
        .filter("count > 1")
    )
    return _candidate_pairs(
        prefixes, leaders.select("shingle", "best.*"), row_counts=leaders
    ).select("node", "other.node")


def _cross_group_pairs(prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    """Generate the remaining candidate pairs across groups, without self-joining a shingle's largest group."""
    labelled = materialise(
        prefixes.join(groups, "node", "left").withColumn(
            "leader", coalesce("leader", "node")
        )
    )
    by_shingle = labelled.groupBy("shingle", "leader").count().groupBy("shingle")
    agg_exprs = (
        "max_by(leader, count) AS largest",
        "sum(count) AS count",
        "count(*) AS groups",
    )
    shared_shingles = materialise(
        by_shingle.agg(*map(expr, agg_exprs)).filter("groups > 1")
    )
    candidates = materialise(
        salted_join(
            labelled,
            shared_shingles.select("shingle", "largest"),
            ["shingle"],
            row_counts=shared_shingles,
        )
    )
    # The smaller set of a matching pair satisfies size <= room, so nodes that fail this are never paired together.
    outside_largest = candidates.filter("leader <> largest")
    within_bound = candidates.filter("size <= room")
    join_inputs = [
        (within_bound, outside_largest),
        (
            candidates.filter("size > room AND leader = largest"),
            outside_largest.filter("size <= room"),
        ),
    ]
    first_pairs, second_pairs = (
        _candidate_pairs(*sides, many_to_many=True, fineness=8) for sides in join_inputs
    )
    return (
        first_pairs.union(second_pairs)
        .filter("leader <> other.leader")
        .select("node", "other.node")
    )


def _confirmed(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, int]:
    """Verify ``pairs`` by exact Jaccard similarity and return the materialised edges ``(a, b)`` and their count."""
    canonical_pairs = pairs.toDF("a", "b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    pairs, count = materialise_and_count(canonical_pairs.distinct())
    if not count:
        return pairs, 0
    joined = pairs
    for side in "ab":
        shingles = sets.selectExpr(f"node AS {side}", f"shingles AS of_{side}")
        joined = salted_join(
            joined,
            shingles,
            [side],
            row_counts=pairs.groupBy(side).count(),
            distinct_by=["a", "b"],
        )
    numerator, denominator = threshold.as_integer_ratio()
    meets_threshold = f"{numerator + denominator}L * size(array_intersect(of_a, of_b)) >= {numerator}L * (size(of_a) + size(of_b))"
    return materialise_and_count(joined.filter(meets_threshold).select("a", "b"))


def _find_duplicate_groups(
    docs: DataFrame, nodes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``(node, leader)`` for every node with at least one near-duplicate."""
    shared_buckets = materialise(_find_shared_buckets(nodes))
    candidate_nodes = shared_buckets.groupBy("node").agg(
        expr("bool_or(is_crowded) AS is_crowded")
    )
    sets = materialise(
        _with_shingles(
            docs,
            *materialise_and_count(nodes.drop("buckets").join(candidate_nodes, "node")),
            width,
        )
    )

    prefixes = materialise(_prefix_shingles(sets.filter("is_crowded"), threshold))
    groups = connected_components(
        _confirmed(
            _bucket_pairs(shared_buckets).union(_leader_pairs(prefixes)),
            sets,
            threshold,
        )[0]
    )

    new_edges, num_new_edges = _confirmed(
        _cross_group_pairs(prefixes, groups), sets, threshold
    )
    return (
        connected_components(
            materialise(new_edges.union(groups.select("node", "leader")))
        )
        if num_new_edges
        else groups
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    minhash: CirculantMinHash = DEFAULT_MINHASH,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Text is tokenised on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. For every row, returns ``doc_id``, the ``keep`` columns
    not overwritten by an output column, ``n_shingles``, ``component_id`` (the smallest id in its
    group) and ``kept`` (whether that is the row's own id).

    A text that is null or has no words is never matched. Neither is a row with a null id, which
    is kept with a null ``component_id``. Duplicate rows get identical results.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    # Use a fresh copy so that permutations cached on the driver are not serialised to the tasks.
    sketches = materialise(
        _compute_sketches(docs, shingle_words, replace(minhash), keep)
    )
    is_matchable = expr("size > 0 AND doc_id IS NOT NULL")
    nodes = materialise(
        sketches.filter(is_matchable)
        .groupBy("digest", "size", "buckets")
        .agg(expr("min(doc_id) AS doc_id"), expr("count(*) AS count"))
        .withColumn("node", monotonically_increasing_id())
    )
    groups = _find_duplicate_groups(
        docs, nodes, shingle_words, Fraction(threshold).limit_denominator(10_000)
    )

    duplicate_nodes = nodes.join(groups, "node", "left").filter(
        "leader IS NOT NULL OR count > 1"
    )
    duplicate_nodes = materialise(
        duplicate_nodes.selectExpr(
            "digest", "doc_id", "count", "coalesce(leader, node) AS leader"
        )
    )
    min_ids = duplicate_nodes.groupBy("leader").agg(
        expr("min(doc_id) AS first_id"), expr("count(*) AS count")
    )
    component_lookup = salted_join(
        duplicate_nodes.select("digest", "leader"),
        min_ids.drop("count"),
        ["leader"],
        row_counts=min_ids,
    )
    component_id = coalesce(when(is_matchable, col("first_id")), "doc_id")
    return with_passthrough_columns(
        salted_join(
            sketches.drop("buckets"),
            component_lookup,
            ["digest"],
            "left",
            row_counts=duplicate_nodes,
        ),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )
