"""Iterative graph algorithms on edge DataFrames.

An undirected graph is a DataFrame with one ``(a, b)`` row per edge. Each iteration is materialised
to truncate lineage, so query plans stay small and losing an executor costs at most one iteration.

Node tables use shuffle joins. Each looks small enough to broadcast, but there are several
per iteration, and all of them would be collected on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clonoseek.operators.ordering import union_all
from clonoseek.operators.skew import salted_join
from clonoseek.workspace import materialise, materialise_and_count

# Number of edges a task contracts at a time, which bounds its memory usage.
LINKS_PER_BLOCK = 500_000


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two rows, one per direction."""
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def _relabel_nodes(
    df: DataFrame,
    node_col: str,
    leaders: DataFrame,
    node_counts: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, leaving unmatched nodes unchanged.

    ``node_counts`` optionally provides precomputed row counts per node.
    """
    lookup = leaders.selectExpr(f"node AS {node_col}", "leader AS _leader")
    row_counts = None if node_counts is None else node_counts.toDF(node_col, "count")
    return salted_join(
        df, lookup, [node_col], "left", row_counts=row_counts, shuffled=True
    ).selectExpr(
        f"* EXCEPT ({node_col}, _leader)",
        f"coalesce(_leader, {node_col}) AS {node_col}",
    )


def _contract_blocks(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, root)`` for the local components of each edge block; the root has the lowest hash."""
    block_size = LINKS_PER_BLOCK

    def contract_block(block: pa.Table) -> pa.RecordBatch:
        ranks = np.concatenate([block["rank_a"], block["rank_b"]])
        rank_order = np.argsort(ranks)
        nodes = (
            pa.concat_arrays([*block["a"].chunks, *block["b"].chunks])
            .take(rank_order)
            .dictionary_encode()
        )
        endpoints = np.empty(len(ranks), np.intp)
        endpoints[rank_order] = nodes.indices
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes.dictionary))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while ((ancestors := roots[roots]) != roots).any():
                roots = ancestors
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            [nodes.dictionary, nodes.dictionary.take(roots)], ["node", "root"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, num_edges = [], 0
        for batch in batches:
            block = [*block, batch]
            num_edges = num_edges + len(batch)
            if num_edges >= block_size:
                yield contract_block(pa.Table.from_batches(block))
                block, num_edges = [], 0
        if num_edges:
            yield contract_block(pa.Table.from_batches(block))

    ranked = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return ranked.mapInArrow(contract_partition, f"node {node_type}, root {node_type}")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for each node in ``edges``; the leader is a representative node of its component.

    Each iteration contracts every edge block to the roots of its local components. When a node spans
    several blocks, its roots are connected to the one with the lowest hash. These edges form the next
    iteration's graph, until none remain. Reseeding the hash each iteration shrinks even a long path by a
    constant factor, so the iteration count scales with the logarithm of the graph size, not its diameter.

    ``edges`` must be materialised so that a retried task sees the same blocks.
    """
    leader_mappings, remaining = [], True
    while remaining:
        leaders, remaining = materialise_and_count(
            _contract_blocks(edges, len(leader_mappings))
            .groupBy("node")
            .agg(
                expr(f"min_by(root, xxhash64({len(leader_mappings)}, root)) AS leader"),
                expr("collect_set(root) AS roots"),
            )
            .selectExpr("node", "leader", "array_remove(roots, leader) AS others")
            .hint("rebalance", "leader")
            .sortWithinPartitions("leader"),
            "size(others) > 0",
        )
        leader_mappings.append(leaders.drop("others"))
        edges = leaders.selectExpr("leader AS a", "explode(others) AS b")

    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        components = materialise(_relabel_nodes(leaders, "leader", components))
    return components


def propagate_nearest_labels(edges: DataFrame, seed_labels: DataFrame) -> DataFrame:
    """Return ``(node, hops, label)`` with the nearest label for each node reachable from ``seed_labels``.

    ``seed_labels`` has one ``(node, label)`` row per labelled node. Distance ties are broken by the
    lowest label. This is a multi-source breadth-first search in which each iteration materialises
    only the new frontier.
    """
    out_edges = materialise(
        symmetrise_edges(edges).join(
            seed_labels.selectExpr("node AS b").hint("merge"), "b", "left_anti"
        )
    )
    frontiers = [seed_labels.selectExpr("node", "0 AS hops", "label")]
    while True:
        hops = len(frontiers)
        candidates = salted_join(
            out_edges,
            frontiers[-1].selectExpr("node AS a", "label"),
            ["a"],
            shuffled=True,
        ).selectExpr("b AS node", f"{hops} AS hops", "label")
        # A neighbour that was already visited can only be in the current or previous frontier.
        frontier, frontier_size = materialise_and_count(
            union_all([candidates, *frontiers[1:][-2:]])
            .groupBy("node")
            .agg(expr("min(hops) AS hops"), expr("min(label) AS label"))
            .filter(f"hops = {hops}")
        )
        if not frontier_size:
            return union_all(frontiers)
        frontiers.append(frontier)


def find_roots(parents: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Resolve a forest's ``(node, parent)`` rows to ``(node, root)`` within each ``scope`` group.

    Uses pointer jumping: each iteration advances a node to its ancestor's ancestor, doubling the distance covered.
    """
    roots, num_updated = materialise_and_count(
        parents.withColumnRenamed("parent", "root")
    )
    while num_updated:
        ancestors = roots.selectExpr(*scope, "node AS root", "root AS above")
        joined = salted_join(roots, ancestors, [*scope, "root"], "left", shuffled=True)
        joined, num_updated = materialise_and_count(joined, "above IS NOT NULL")
        roots = joined.selectExpr(*scope, "node", "coalesce(above, root) AS root")
    return roots


def modularity_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Detect communities by greedy modularity optimisation, returning ``(node, leader)`` for each node in ``edges``.

    ``edges`` must also have ``total``, the edge count of each edge's connected component. Modularity
    is computed per component so that unrelated data cannot coarsen a community.

    Nodes start as singleton communities. In each iteration, a community picks the neighbour with the
    highest modularity gain and merges into it if that neighbour is larger and is not proposing a merge
    itself. Communities stay connected, and iteration stops when every merge would reduce modularity.
    A higher ``resolution`` produces smaller communities.
    """
    graph = edges.selectExpr(
        "total", "1L AS weight", "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    nodes = graph.selectExpr("a AS node", "a AS leader").distinct()
    merges = []
    while True:
        volumes = materialise(
            graph.groupBy("a").agg(
                expr("sum(weight) AS volume"), expr("count(*) AS count")
            )
        )
        # Edges are symmetric, so the same per-node row counts apply to both ``a`` and ``b``.
        cross_edges = graph.filter("a <> b")
        degrees = volumes.drop("volume")
        for endpoint in ("b", "a"):
            lookup = volumes.selectExpr(
                f"a AS {endpoint}", f"volume AS volume_{endpoint}"
            )
            counts = degrees.toDF(endpoint, "count")
            cross_edges = salted_join(
                cross_edges, lookup, [endpoint], row_counts=counts, shuffled=True
            )
        gain_sql = (
            f"weight - {resolution}D * (double(volume_a) * volume_b) / (2 * total)"
        )
        best_neighbour_sql = f"max(struct({gain_sql} AS gain, volume_b, b))"
        proposals, num_proposals = materialise_and_count(
            cross_edges.groupBy("a", "volume_a")
            .agg(expr(f"{best_neighbour_sql} AS best"))
            .filter(
                "best.gain >= 0 AND (best.volume_b > volume_a OR best.volume_b = volume_a AND best.b > a)"
            )
            .selectExpr("a AS node", "best.b AS leader")
        )
        if not num_proposals:
            parents = union_all([*merges, proposals]).withColumnRenamed(
                "leader", "parent"
            )
            return _relabel_nodes(
                nodes, "leader", find_roots(parents).withColumnRenamed("root", "leader")
            )
        proposers = proposals.selectExpr("node AS leader")
        counts = degrees.toDF("leader", "count")
        accepted = materialise(
            salted_join(
                proposals,
                proposers,
                ["leader"],
                "left_anti",
                row_counts=counts,
                shuffled=True,
            )
        )
        merges.append(accepted)
        merged = _relabel_nodes(
            _relabel_nodes(graph, "a", accepted, degrees), "b", accepted, degrees
        )
        graph = materialise(
            merged.groupBy("a", "b", "total").agg(expr("sum(weight) AS weight"))
        )
