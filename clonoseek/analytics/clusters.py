"""Graph clustering of beta chains, with edges between sequences at edit distance 1.

As in :mod:`clonoseek.operators.graph`, node and group tables use shuffle joins and are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clonoseek.analytics.catalogue import majority_epitopes
from clonoseek.operators import graph
from clonoseek.operators.catalogue import get_labelled_betas
from clonoseek.operators.search import filter_searchable_entries
from clonoseek.operators.similarity import edit_pairs, single_edit_edges
from clonoseek.operators.skew import salted_join
from clonoseek.workspace import materialise

# Default group statistics for an isolated node. Most betas have no edges and bypass the aggregation.
_SINGLETON_CLUSTER = (
    "struct(cdr3b label, 1L size, bigint(is_known) known, bigint(is_observed) observed)"
)


def _build_nodes(observed: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct searchable betas from both tables, with ``is_observed`` and ``is_known`` flags."""
    all_betas = observed.selectExpr("cdr3b", "false AS known").union(
        entries.selectExpr("cdr3b", "true")
    )
    return materialise(
        filter_searchable_entries(all_betas)
        .groupBy("cdr3b")
        .agg(
            expr("bool_or(NOT known) AS is_observed"),
            expr("bool_or(known) AS is_known"),
        )
    )


def _with_group_stats(
    assignments: DataFrame, nodes: DataFrame, stats_col: str
) -> DataFrame:
    """Return each assigned beta with its ``leader`` and a struct of group label, size and known/observed counts.

    Uses an aggregation and a join because a window function would put an entire group in one task.
    """
    members = assignments.withColumnRenamed("node", "cdr3b")
    stats_sql = "min(cdr3b) label, count(*) size, count_if(is_known) known, count_if(is_observed) observed"
    stats = (
        members.hint("merge")
        .join(nodes, "cdr3b")
        .groupBy("leader")
        .agg(expr(f"struct({stats_sql}) AS {stats_col}"))
    )
    return salted_join(members, stats, ["leader"], shuffled=True)


def cluster_receptors(observed: DataFrame, entries: DataFrame) -> DataFrame:
    """Assign each beta from either table to a cluster: its connected component in the single-edit graph."""
    nodes = _build_nodes(observed, entries)
    components = graph.connected_components(
        materialise(single_edit_edges(nodes, "cdr3b"))
    )
    return (
        nodes.join(
            _with_group_stats(components, nodes, "cluster").hint("merge"),
            "cdr3b",
            "left",
        )
        .selectExpr("cdr3b", f"coalesce(cluster, {_SINGLETON_CLUSTER}) AS cluster")
        .selectExpr(
            "cdr3b",
            "cluster.label cluster_label",
            "cluster.size cluster_size",
            "cluster.known known_members",
        )
    )


def propagate_labels(observed: DataFrame, entries: DataFrame) -> DataFrame:
    """Label each observed beta with the nearest known ``epitope`` and the ``hops`` to it, or nulls if none is reached."""
    nodes = _build_nodes(observed, entries)
    seed_labels = materialise(
        get_labelled_betas(entries)
        .groupBy(expr("cdr3b AS node"))
        .agg(expr("min(epitope) AS label"))
    )
    propagated = graph.propagate_nearest_labels(
        single_edit_edges(nodes, "cdr3b"), seed_labels
    ).toDF("cdr3b", "hops", "epitope")
    return (
        nodes.filter("is_observed")
        .select("cdr3b")
        .join(propagated.hint("merge"), "cdr3b", "left")
    )


def find_communities(
    observed: DataFrame, entries: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Assign each beta from either table to a cluster and to a densely connected community within it.

    Single-edit edges can transitively connect unrelated families, so each cluster is split where that
    increases its modularity. ``epitope`` is the most common epitope among a community's labelled members,
    and ``epitope_share`` is the fraction of them that have it. Labels do not affect community detection.
    """
    nodes = _build_nodes(observed, entries)
    edges = materialise(single_edit_edges(nodes, "cdr3b"))
    components = graph.connected_components(edges)

    component_edges = edges.join(
        components.selectExpr("node AS a", "leader").hint("merge"), "a"
    )
    edge_counts = materialise(component_edges.groupBy("leader").count())
    edges_with_totals = salted_join(
        component_edges,
        edge_counts.toDF("leader", "total"),
        ["leader"],
        row_counts=edge_counts,
        shuffled=True,
    )
    communities = materialise(
        graph.modularity_communities(
            materialise(edges_with_totals.drop("leader")), resolution
        )
    )

    labels = majority_epitopes(entries)
    top_epitopes = (
        communities.join(
            labels.withColumnRenamed("cdr3b", "node").hint("merge"), "node"
        )
        .groupBy("leader", "epitope")
        .count()
        .groupBy("leader")
        .agg(
            expr("min(struct(-count, epitope)).epitope AS target"),
            expr("max(count) / sum(count) AS share"),
        )
    )
    memberships = salted_join(
        _with_group_stats(communities, nodes, "community"),
        top_epitopes,
        ["leader"],
        "left",
        shuffled=True,
    ).join(
        _with_group_stats(components, nodes, "cluster").drop("leader").hint("merge"),
        "cdr3b",
    )
    return (
        nodes.join(memberships.hint("merge"), "cdr3b", "left")
        .join(labels.hint("merge"), "cdr3b", "left")
        .withColumns(
            {
                stats_col: expr(f"coalesce({stats_col}, {_SINGLETON_CLUSTER})")
                for stats_col in ("cluster", "community")
            }
        )
        .selectExpr(
            "cdr3b",
            "cluster.label AS cluster_label",
            "cluster.size AS cluster_size",
            "community.label AS community_label",
            "community.size AS community_size",
            "community.known AS known_members",
            "community.observed AS cohort_members",
            "coalesce(target, epitope) AS epitope",
            "coalesce(share, if(epitope IS NULL, NULL, 1)) AS epitope_share",
        )
    )


def collapse_errors(clones: DataFrame, min_ratio: float = 2) -> DataFrame:
    """Correct sequencing errors by mapping each clone to its likely origin in the same sample, ``root_cdr3b``.

    A clone's parent is the sample's largest clone that is one substitution away and has at least
    ``min_ratio`` times its cell count. Errors can compound, so parents are resolved transitively to the root.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A parent must be larger than its child, so min_ratio must exceed 1."
        )
    clones = materialise(clones)
    candidates = clones.filter(f"cells >= {min_ratio}").selectExpr(
        "sample_id", "cdr3b parent", "cells parent_cells"
    )
    parents = (
        edit_pairs(
            clones,
            candidates,
            "cdr3b",
            "parent",
            1,
            same=["sample_id"],
            longer_by=range(1),
        )
        .filter(f"parent_cells >= {min_ratio} * cells")
        .groupBy("sample_id", expr("cdr3b AS node"))
        .agg(expr("min(struct(-parent_cells, parent)).parent AS parent"))
    )
    roots = graph.find_roots(parents, ["sample_id"]).withColumnRenamed("node", "cdr3b")
    clones_with_root = clones.join(roots, ["sample_id", "cdr3b"], "left").selectExpr(
        "sample_id", "cdr3b", "cells", "coalesce(root, cdr3b) AS root_cdr3b"
    )
    totals = clones_with_root.groupBy("sample_id", "root_cdr3b").agg(
        expr("sum(cells) AS root_cells")
    )
    return salted_join(clones_with_root, totals, ["sample_id", "root_cdr3b"]).select(
        *clones_with_root.columns, "root_cells"
    )
