"""Test graph algorithms on worst cases for naive implementations: long chains, hubs and bridged cliques."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from clonoseek.analytics.clusters import collapse_errors, find_communities
from clonoseek.operators import graph
from clonoseek.operators.similarity import single_edit_edges
from clonoseek.plans.clusters import specificity_communities
from clonoseek.session import default_settings
from clonoseek.workspace import materialise
from tests.helpers import assert_rows, stored_plans


def make_edges_df(spark, edges):
    return spark.createDataFrame(list(edges), "a bigint, b bigint")


def to_sorted_components(rows):
    components = {}
    for node, component_id in rows:
        components.setdefault(component_id, []).append(node)
    return sorted(map(sorted, components.values()))


@pytest.mark.parametrize("links_per_block", [4, 30, graph.LINKS_PER_BLOCK])
def test_connected_components_of_chain_hub_and_pair(
    spark, monkeypatch, links_per_block
):
    monkeypatch.setattr(graph, "LINKS_PER_BLOCK", links_per_block)
    chain = random.Random(1).sample(range(200), 200)
    edges_df = make_edges_df(
        spark,
        [*pairwise(chain), *((1000, leaf) for leaf in range(1001, 1300)), (2001, 2000)],
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = (
            graph.connected_components(materialise(edges_df))
            .select("node", "leader")
            .collect()
        )
    assert to_sorted_components(actual) == [
        list(range(200)),
        list(range(1000, 1300)),
        [2000, 2001],
    ]


def test_propagates_nearest_label_and_breaks_ties_by_lowest_label(spark):
    edges_df = make_edges_df(
        spark, [*pairwise(range(9)), (4, 20), (20, 21), (21, 4), (21, 22), (30, 31)]
    )
    seeds_df = spark.createDataFrame(
        [(0, "Z"), (8, "A"), (40, "L")], "node bigint, label string"
    )
    expected = [(n, min(n, 8 - n), "Z" if n < 4 else "A") for n in range(9)]
    assert_rows(
        graph.propagate_nearest_labels(edges_df, seeds_df),
        [*expected, (20, 5, "A"), (21, 5, "A"), (22, 6, "A"), (40, 0, "L")],
    )


def test_collapse_errors_resolves_roots_transitively_within_each_sample(spark):
    error_chain = [
        (1, "G" * step + "A" * (12 - step), 2 ** (11 - step)) for step in range(12)
    ]
    other_rows = [
        (2, "G" + "A" * 11, 3),
        (2, "GG" + "A" * 10, 2),
        (3, "A", 1),
        (3, "D", 2),
        (3, "C", 2),
        (3, "AA", 9),
    ]
    actual_df = collapse_errors(
        spark.createDataFrame(
            error_chain + other_rows, "sample_id int, cdr3b string, cells bigint"
        )
    )
    roots = [
        ("G" + "A" * 11, 3),
        ("GG" + "A" * 10, 2),
        ("C", 3),
        ("D", 2),
        ("C", 3),
        ("AA", 9),
    ]
    assert_rows(
        actual_df,
        [(*row, "A" * 12, 2**12 - 1) for row in error_chain]
        + [(*a, *b) for a, b in zip(other_rows, roots)],
    )


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [
        list(range(10 * n, 10 * n + size)) for n, size in enumerate([5, 6, 7, 8, 5, 9])
    ]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [(a[0], b[1]) for a, b in pairwise([*cliques, cliques[0]])]
    edges_df = make_edges_df(spark, edges).selectExpr("*", f"{len(edges)} AS total")
    assert (
        to_sorted_components(
            graph.modularity_communities(edges_df).select("node", "leader").collect()
        )
        == cliques
    )


@pytest.mark.parametrize("size", [5, 8])
def test_bridged_families_split_into_single_epitope_communities(spark, size):
    family_a = [f"CASS{x}GGGEQF" for x in "ACDEFHIK"[:size]]
    family_b = [f"CASSAWW{x}EQF" for x in "GLMNPQRS"[:size]]
    annotations = [(beta, "ONE") for beta in family_a[:4]] + [
        (beta, "TWO") for beta in family_b[:4]
    ]
    cohort = [(beta,) for beta in [*family_a, *family_b, "CASSAWGGEQF", "CATTTTTTTTF"]]
    rows = find_communities(
        spark.createDataFrame(cohort, "cdr3b string"),
        spark.createDataFrame(annotations, "cdr3b string, epitope string"),
    ).collect()
    actual = {
        row.cdr3b: (row.cluster_size, row.epitope, row.epitope_share, row.known_members)
        for row in rows
    }
    assert {actual[beta] for beta in family_a} == {(2 * size + 1, "ONE", 1.0, 4)}
    assert {actual[beta] for beta in family_b} == {(2 * size + 1, "TWO", 1.0, 4)}
    assert actual["CATTTTTTTTF"] == (1, None, None, 0)


def test_communities_partition_clusters_and_increase_modularity(spark, data_dir):
    rows = specificity_communities(spark, data_dir).collect()
    by_beta = {row.cdr3b: row for row in rows}
    assert len(by_beta) == len(rows) > 0
    for members in to_sorted_components(
        (row.cdr3b, row.community_label) for row in rows
    ):
        community_attrs = {
            (
                by_beta[b].community_label,
                by_beta[b].community_size,
                by_beta[b].cluster_label,
            )
            for b in members
        }
        assert community_attrs == {
            (members[0], len(members), by_beta[members[0]].cluster_label)
        }

    edges = single_edit_edges(
        spark.createDataFrame(zip(by_beta), "cdr3b string"), "cdr3b"
    ).collect()
    endpoint_labels = [
        [(by_beta[beta].cluster_label, by_beta[beta].community_label) for beta in edge]
        for edge in edges
    ]
    total_edges = Counter(a[0] for a, _ in endpoint_labels)
    internal_edges = Counter(a for a, b in endpoint_labels if a == b)
    modularity = Counter()
    for community, volume in Counter(
        label for edge in endpoint_labels for label in edge
    ).items():
        modularity[community[0]] += (
            internal_edges[community] / total_edges[community[0]]
            - (volume / 2 / total_edges[community[0]]) ** 2
        )
    # An unsplit cluster has a modularity of 0.
    split_clusters = {
        row.cluster_label for row in rows if row.community_size < row.cluster_size
    }
    assert split_clusters and split_clusters == {
        cluster for cluster, value in modularity.items() if value > 0
    }


def test_empty_input_returns_no_communities(spark, empty_dir):
    assert specificity_communities(spark, empty_dir).collect() == []


def test_find_communities_broadcasts_only_bounded_hot_key_lists(spark, capsys):
    annotations_df = spark.createDataFrame(
        [(f"CASS{x}GGGEQF", "ONE") for x in "ACD"], "cdr3b string, epitope string"
    )
    with stored_plans(capsys) as plans:
        assert (
            materialise(find_communities(annotations_df, annotations_df)).count() == 3
        )
    broadcast_joins = re.findall("BroadcastHashJoin.*", "".join(plans))
    assert broadcast_joins and all("_hot_key" in join for join in broadcast_joins)
