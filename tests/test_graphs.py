"""Tests for connected components and hop distances against an in-memory breadth-first search."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from leadsieve.operators import graphs
from leadsieve.operators.graphs import connected_components, compute_hop_distances
from leadsieve.session import materialize
from tests.support import make_df, collect_sorted_rows, settings

EDGES_SCHEMA = "source bigint, target bigint"


def walk(start_nodes, edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier, depth = {}, set(start_nodes), 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            target for node in frontier for target in adjacency[node]
        } - distances.keys()
        depth += 1
    return distances


@pytest.mark.parametrize("edges_per_batch", ["3", "10000"])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_batch):
    rng = random.Random(6)
    edges = (
        list(pairwise(range(400)))
        + [(999, leaf) for leaf in range(400, 700)]
        + [(5, 5)]
    )
    edges += [(rng.randrange(700, 990), rng.randrange(700, 990)) for _ in range(170)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    component_ids = {}
    for node in range(1000):
        component_ids = (
            dict.fromkeys(
                [] if node in component_ids else walk([node], undirected_edges), node
            )
            | component_ids
        )
    sizes = Counter(component_ids.values())
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        components_df = connected_components(
            spark.range(1000).toDF("node"), make_df(spark, EDGES_SCHEMA, edges)
        )
    assert collect_sorted_rows(components_df) == [
        (node, component_ids[node], sizes[component_ids[node]]) for node in range(1000)
    ]


def test_hop_distances_have_no_depth_limit(spark):
    rng = random.Random(7)
    cycle = list(pairwise([2000, 2001, 2002, 2000]))
    edges = [*pairwise(range(600)), (100, 300), (599, 20), (7, 7), (3000, 1), *cycle]
    edges += [(rng.randrange(1000, 1040), rng.randrange(1000, 1040)) for _ in range(90)]
    edges += [*pairwise(range(6000, 6500)), *pairwise(range(6499, 5999, -1))]
    start_nodes = [0, 0, 1000, 5000, 6100]
    distances_df = compute_hop_distances(
        make_df(spark, "key bigint", zip(start_nodes)),
        make_df(spark, EDGES_SCHEMA, edges),
    )
    assert dict(collect_sorted_rows(distances_df)) == walk(start_nodes, edges)


def test_each_iteration_on_ladder_graph_materializes_only_its_frontier(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    edges = [(node, node // 2 * 2 + offset) for node in range(24) for offset in (2, 3)]
    distances_df = compute_hop_distances(
        spark.range(2), make_df(spark, EDGES_SCHEMA, edges)
    )
    assert dict(collect_sorted_rows(distances_df)) == walk([0, 1], edges)
    assert sum("source" in df.columns for df in materialized_dfs) == 1
    row_counts = [df.count() for df in materialized_dfs if "hops" in df.columns]
    assert Counter(row_counts) == {2: 13, 16: 1, 0: 1}
