"""Graph algorithms as iterative joins.

Each iteration is materialized to keep query plans short and retries cheap.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from leadsieve.operators.joins import lookup, anti_join_values
from leadsieve.session import materialize

# Most searches converge within this many iterations; only deeper ones incur path compression.
_PASSES_BEFORE_COMPRESSION = 6
_TABLES_PER_TIER = 8
_MAX_HOPS = 2**31 - 1


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (minimum node ID) and the component's ``size``.

    ``edges`` holds undirected edges between the bigint columns ``source`` and ``target``. Each
    iteration contracts every node into the nearby node with the lowest hash, using a new seed. The
    graph shrinks by a constant factor each time, so even a long chain takes O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    merges = []
    edges = _materialize_simple_edges(edges)
    while not edges.isEmpty():
        merges.append(materialize(_find_merge_targets(edges, seed=len(merges))))
        edges = _materialize_simple_edges(
            relabel(relabel(edges, "source", merges[-1]), "target", merges[-1])
        )

    members = nodes.select("node", col("node").alias("root"))
    if merges:
        members = materialize(relabel(members, "root", _compose_merges(merges)))
    components = members.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(members, components, "root").drop("root")


def _materialize_simple_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    normalized = edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return materialize(normalized.filter(col("source") != col("target")).distinct())


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge target, ``into``.

    The target is the lowest-hash node reachable within an Arrow batch of edges, followed by one
    pointer-jumping step. Searching each batch always covers a node's neighbours, and avoids the
    many iterations that the last few thousand edges would otherwise need.
    """

    def find_batch_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate([batch["source"], batch["target"]])
            hashes = np.concatenate([batch["source_draw"], batch["target_draw"]])
            nodes, first_index, inverse = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            order = np.argsort(hashes[first_index], kind="stable")
            nodes, (source, target) = nodes[order], np.argsort(order)[inverse].reshape(
                2, -1
            )
            root = np.arange(len(nodes))
            while (root[source] != root[target]).any():
                lower, higher = np.sort([root[source], root[target]], axis=0)
                np.minimum.at(root, higher, lower)
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch({"node": nodes, "into": nodes[root]})

    def seeded_hash(column: str) -> Column:
        return xxhash64(lit(seed), column)

    roots = materialize(
        edges.withColumns(
            {"source_draw": seeded_hash("source"), "target_draw": seeded_hash("target")}
        )
        .mapInArrow(find_batch_roots, "node bigint, into bigint")
        .groupBy("node")
        .agg(min_by("into", seeded_hash("into")).alias("into"))
    )
    return relabel(roots, "into", roots)


def _compose_merges(mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose per-iteration merge mappings into each ``node``'s final target, ``into``.

    Later iterations have fewer nodes, so they are composed first.
    """
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        composed = relabel(mapping, "into", composed)
    return composed


def relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Apply the ``node`` to ``into`` mapping to ``column``, leaving unmapped values unchanged."""
    targets = merges.select(col("node").alias(column), col("into").alias("_into"))
    joined = lookup(df, targets, column)
    return joined.withColumn(column, coalesce("_into", column)).drop("_into")


def compute_hop_distances(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from the start nodes, with its minimum number of ``hops``.

    ``edges`` are directed from ``source`` to ``target``. Each iteration relaxes the frontier's
    outgoing edges and materializes only the nodes whose distance improved. The edges are
    materialized once, sorted by source, and rewritten only while path compression still shortens
    chains. Search depth is unbounded.
    """
    frontier = materialize(
        start_nodes.toDF("node").distinct().withColumn("hops", lit(0).cast("long"))
    )
    pruned_edges = anti_join_values(
        edges.select("source", "target"), "target", frontier.select("node")
    )
    edges = _materialize_sorted_edges(
        pruned_edges.withColumn("length", lit(1).cast("long"))
    )
    frontiers, has_chains = [frontier], True
    for iteration in itertools.count():
        visited = reduce(DataFrame.union, frontiers)
        min_node, max_node = frontier.agg(F.min("node"), F.max("node")).first()
        if min_node is None:
            return _min_hops_per_node(visited).withColumn(
                "hops", col("hops").cast("int")
            )
        out_edges = edges.filter(col("source").between(min_node, max_node))
        candidates = lookup(
            out_edges, frontier.toDF("source", "hops"), "source", "inner"
        )
        candidates = _min_hops_per_node(
            candidates.select("target", col("hops") + col("length"))
        )
        is_not_shorter = (col("node") == col("known")) & (
            col("hops") >= col("known_hops")
        )
        known_distances = visited.toDF("known", "known_hops")
        frontier = materialize(candidates.join(known_distances, is_not_shorter, "anti"))
        frontiers.append(frontier)
        _merge_in_tiers(frontiers, iteration + 2)
        if iteration >= _PASSES_BEFORE_COMPRESSION and has_chains:
            compressed = _compress_paths(
                edges, _min_hops_per_node(visited.union(frontier))
            )
            has_chains = not compressed.filter("is_bypass").isEmpty()
            edges = (
                _materialize_sorted_edges(compressed.drop("is_bypass"))
                if has_chains
                else edges
            )


def _min_hops_per_node(distances: DataFrame) -> DataFrame:
    return (
        distances.toDF("node", "hops").groupBy("node").agg(F.min("hops").alias("hops"))
    )


def _materialize_sorted_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.sortWithinPartitions("source"))


def _merge_in_tiers(tables: list[DataFrame], num_added: int) -> None:
    """Apply tiered compaction in place, keeping few tables with O(log n) rewrites per row."""
    while num_added % _TABLES_PER_TIER == 0:
        tier = slice(-_TABLES_PER_TIER, None)
        tables[tier] = [materialize(reduce(DataFrame.union, tables[tier]))]
        num_added //= _TABLES_PER_TIER


def _compress_paths(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Rewire edges to bypass nodes with a single incoming edge, halving every unvisited chain.

    An edge's own reverse edge is not counted as incoming, so bidirectional chains are compressed
    too. No edges are added and distances are preserved.
    """
    in_edge = struct(col("source").alias("via"), col("length").alias("approach"))
    bypass_candidates = (
        edges.groupBy("target")
        .agg(
            count("*").alias("count"),
            array(F.min(in_edge), F.max(in_edge)).alias("ways"),
        )
        .filter(col("count") <= 2)
        .withColumnRenamed("target", "source")
    )
    in_edges = array_distinct(
        F.filter("ways", lambda edge: edge["via"] != col("target"))
    )
    with_in_edge = lookup(edges, bypass_candidates, "source").withColumn(
        "way", when(size(in_edges) == 1, in_edges[0])
    )
    predecessor_hops = visited.select(col("node").alias("via"), "hops")
    with_hops = lookup(
        with_in_edge.select(*edges.columns, "way.*"), predecessor_hops, "via"
    )
    is_bypassed = isnotnull("via") & isnull("hops")
    compressed = with_hops.select(
        when(is_bypassed, col("via")).otherwise(col("source")).alias("source"),
        "target",
        (col("length") + when(is_bypassed, col("approach")).otherwise(0)).alias(
            "length"
        ),
        is_bypassed.alias("is_bypass"),
    )
    # Edge lengths grow without bound in a cycle with no entry; it is unreachable, so safe to drop.
    return compressed.filter(
        (col("source") != col("target")) & (col("length") < _MAX_HOPS)
    )
