"""An exact Jaccard self-join on word shingles, using PartEnum signatures.

Two documents match if the similarity of their shingle sets is at least the threshold. Signatures
generate candidate pairs with no false negatives, and candidates are verified on the actual shingles.

Edge cases: a text that is null or has no words has an empty set and never matches. Neither does a
row with a null ``doc_id``. Rows that share a ``doc_id`` are one document, which matches whenever
any of its texts does. Other columns are ignored, whatever their names. Empty input gives empty
output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from leadsieve.llm.batches import rebatch_by_size, to_list_array, lengths_to_offsets
from leadsieve.llm.columns import text_or_empty, unique_column_name
from leadsieve.llm.partenum import NUM_BANDS, PartEnum
from leadsieve.llm.repeated_keys import find_duplicate_key_entries
from leadsieve.llm.scratch import ScratchTables, checkpoint_table
from leadsieve.llm.shingles import exact_shingles, hashed_shingles
from leadsieve.operators.graphs import connected_components, relabel
from leadsieve.operators.joins import among, lookup

# Approximate bytes of text per block. A task compares two blocks at a time. Does not affect results.
BLOCK_BYTES = 2**20
_BYTES_PER_ROW = 1024


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's lowest id).

    A cluster of near-duplicates is never expanded into all of its pairs. Each text is first
    compared with the most central text that shares a signature with it, which resolves most
    clusters. Only candidates still in different groups after that are compared, block by block.
    """
    with ScratchTables() as scratch:
        join = _SimilarityJoin(docs, shingle_words, threshold, scratch)
        best_pivots = (
            join.with_pivots(join.buckets)
            .groupBy("doc_id")
            .agg(F.max("pivot").alias("best"))
        )
        pivot_pairs = best_pivots.select(
            col("best.id").alias("source"), col("doc_id").alias("target")
        )
        pivot_edges = scratch.store(join.verified(pivot_pairs))
        grouped_buckets = scratch.store(
            _with_component(join.buckets, _build_initial_groups(pivot_edges))
        )
        cross_edges = join.links_across(
            grouped_buckets, block_bytes, spanning=True
        ).drop("similarity")
        duplicate_edges = join.membership.filter(col("doc_id") != col("representative"))
        components = _find_components(
            scratch.store(pivot_edges.union(cross_edges).union(duplicate_edges))
        )
        result = _with_component(join.sets.select("doc_id", "n_shingles"), components)
        return checkpoint_table(result.withColumnRenamed("component", "component_id"))


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each document's ``representative``.

    Documents with identical sets are represented by their lowest id. Each pair has two
    representatives, ``source`` < ``target``, and their ``similarity``. The number of pairs is
    quadratic in cluster size; ``find_near_duplicate_groups`` avoids that cost.
    """
    with ScratchTables() as scratch:
        join = _SimilarityJoin(docs, shingle_words, threshold, scratch)
        singleton_groups = join.buckets.withColumn("component", col("doc_id"))
        edges = join.links_across(singleton_groups, block_bytes, spanning=False)
        edges = edges.groupBy("source", "target").agg(
            F.max("similarity").alias("similarity")
        )
        return checkpoint_table(edges), checkpoint_table(join.membership)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, threshold)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    temp_col = unique_column_name(docs, "copy")
    dedup_window = Window.partitionBy("doc_id", xxhash64("text"))
    tiebreaker = to_json(struct("*").dropFields("text"))
    return (
        docs.filter(isnotnull("doc_id"))
        .join(duplicate_ids.toDF(temp_col), col("doc_id") == col(temp_col), "left_anti")
        .withColumn(temp_col, row_number().over(dedup_window.orderBy(tiebreaker)))
        .filter(col(temp_col) == 1)
        .drop(temp_col)
        .union(docs.filter(isnull("doc_id")))
    )


def _build_initial_groups(pivot_edges: DataFrame) -> DataFrame:
    """Group documents by their pivot's pivot. Groups are connected but may be partial components."""
    parents = pivot_edges.select(
        col("target").alias("node"), col("source").alias("into")
    )
    return relabel(parents, "into", parents).toDF("doc_id", "component")


def _find_components(edges: DataFrame) -> DataFrame:
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    return connected_components(nodes, edges).select(
        col("node").alias("doc_id"), "component"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``component`` column, defaulting to ``doc_id`` for documents not in ``components``."""
    return lookup(df, components, "doc_id").withColumn(
        "component", coalesce("component", "doc_id")
    )


class _SimilarityJoin:
    """The materialized candidates of a similarity join, with pairwise and blockwise verification.

    Attributes:
        sets: the size, digest and signatures of each row's shingle set.
        membership: each ``doc_id`` with the ``representative`` of its set.
        buckets: each representative's shared signatures (``key``) that remain after pruning.
        texts: the texts of the documents in ``buckets``.
    """

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, scratch: ScratchTables
    ) -> None:
        if width < 1:
            raise ValueError("a shingle needs at least one word")
        self.width, self.scratch = width, scratch
        self.scheme = PartEnum(Fraction(threshold).limit_denominator(10**6))
        texts = docs.select(
            col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
        )
        self.sets = scratch.store(_compute_set_signatures(texts, width, self.scheme))

        valid_sets = self.sets.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
        representatives = valid_sets.groupBy("digest").agg(
            F.min("doc_id").alias("representative")
        )
        labeled_sets = lookup(valid_sets, representatives, "digest", "inner")
        self.membership = labeled_sets.select("doc_id", "representative")
        representative_sets = valid_sets.join(
            representatives.toDF("digest", "doc_id"), ["doc_id", "digest"]
        )
        self.buckets = scratch.store(
            self._useful(self._shared_signatures(representative_sets))
        )
        candidates = among(texts, "doc_id", self.buckets.select("doc_id"))
        self.texts = scratch.store(candidates.distinct())

    def _shared_signatures(self, sets: DataFrame) -> DataFrame:
        def explode_signatures(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch["signatures"].flatten()
                parent_indices = batch["signatures"].value_parent_indices()
                for start in range(0, len(keys), 2**16):
                    doc_ids = batch["doc_id"].take(
                        parent_indices[start : start + 2**16]
                    )
                    yield pa.record_batch(
                        {"key": keys[start : start + 2**16], "doc_id": doc_ids}
                    )

        total_shingles = self.sets.agg(F.sum("n_shingles")).first()[0] or 0
        expected_entries = 2 * self.scheme.differences(2 * total_shingles)
        signatures = sets.select("doc_id", "signatures")
        duplicates = find_duplicate_key_entries(
            signatures,
            explode_signatures,
            "key bigint, doc_id bigint",
            expected_entries,
        )
        return self.scratch.store(duplicates)

    def _useful(self, shared_signatures: DataFrame) -> DataFrame:
        """Prune each set's most frequent signatures (e.g. boilerplate), up to its spare count."""
        bucket_sizes = shared_signatures.groupBy("key").agg(count("*").alias("size"))
        band = pmod("key", lit(NUM_BANDS)).cast("int")
        prune_limit = lit(self.scheme.spare(np.arange(NUM_BANDS)).tolist())[band]
        frequency_window = Window.partitionBy("doc_id", band).orderBy(
            desc("size"), "key"
        )
        return (
            lookup(shared_signatures, bucket_sizes, "key", "inner")
            .withColumn("centrality", F.sum("size").over(Window.partitionBy("doc_id")))
            .withColumn("place", dense_rank().over(frequency_window))
            .filter(col("place") > prune_limit)
            .select("key", "doc_id", "centrality")
        )

    @staticmethod
    def with_pivots(buckets: DataFrame, distinct_col: str = "doc_id") -> DataFrame:
        """Keep buckets where ``distinct_col`` varies, adding their most central member as ``pivot``."""
        pivots = buckets.groupBy("key").agg(
            F.max(struct("centrality", col("doc_id").alias("id"))).alias("pivot"),
            (F.min(distinct_col) != F.max(distinct_col)).alias("is_open"),
        )
        return lookup(buckets, pivots.filter("is_open").drop("is_open"), "key", "inner")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (``source``, ``target``) pairs whose exact similarity meets the threshold."""
        width, scheme = self.width, self.scheme

        def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, "source_text"):
                overlaps, size_sums = np.zeros((2, len(batch)), np.int64)
                text_pairs = zip(
                    batch["source_text"].to_pylist(), batch["target_text"].to_pylist()
                )
                for i, pair in enumerate(text_pairs):
                    left, right = (exact_shingles(text, width) for text in pair)
                    overlaps[i], size_sums[i] = len(left & right), len(left) + len(
                        right
                    )
                yield batch.select(["source", "target"]).filter(
                    scheme.reaches(overlaps, size_sums)
                )

        pairs = pairs.filter(col("source") != col("target"))
        for side in ("target", "source"):
            pairs = lookup(pairs, self.texts.toDF(side, f"{side}_text"), side, "inner")
        return pairs.mapInArrow(verify, "source bigint, target bigint")

    def links_across(
        self, grouped_buckets: DataFrame, block_bytes: int, spanning: bool
    ) -> DataFrame:
        """Return all edges between components or, if ``spanning``, enough to connect them.

        Buckets with multiple components are pooled by pivot, so a text is shuffled once per pool
        instead of once per bucket. A pool's largest component is not compared with itself.
        """
        pools = self.with_pivots(grouped_buckets, "component")
        pools = pools.select(
            col("pivot.id").alias("pool"), "doc_id", "component"
        ).distinct()
        members = lookup(pools, self.texts, "doc_id", "inner")
        row_bytes = octet_length("text").cast("bigint") + _BYTES_PER_ROW
        members = self.scratch.store(members.withColumn("load", row_bytes))

        width, scheme = self.width, self.scheme

        def find_edges(tile: pa.Table) -> pa.Table:
            return _find_tile_edges(tile, width, scheme, spanning)

        tiles = _assign_tiles(members, block_bytes).groupBy("pool", "tile")
        return tiles.applyInArrow(
            find_edges, "source bigint, target bigint, similarity double"
        )


def _compute_set_signatures(
    texts: DataFrame, width: int, scheme: PartEnum
) -> DataFrame:
    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            shingle_hashes, sizes = hashed_shingles(batch["text"], width)
            bounds = pairwise(lengths_to_offsets(sizes).tolist())
            digests = [
                xxhash.xxh3_128_digest(shingle_hashes[start:end])
                for start, end in bounds
            ]
            signatures = to_list_array(*scheme.signatures(shingle_hashes, sizes))
            columns = [
                batch["doc_id"],
                sizes,
                pa.array(digests, pa.binary()),
                signatures,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "signatures"]
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, signatures array<bigint>"
    return texts.mapInArrow(compute_signatures, schema)


def _assign_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each pool into blocks and replicate rows to each ``tile`` (pair of blocks).

    A pool's largest component is its core. Non-core blocks are numbered first, and each is paired
    with every later block.
    """
    component_sizes = members.groupBy("pool", "component").agg(
        F.sum("load").alias("load"), F.max("load").alias("longest")
    )
    block_size = greatest(F.max("longest"), lit(block_bytes))
    layouts = component_sizes.groupBy("pool").agg(
        F.max(struct("load", "component"))["component"].alias("core"),
        ceil(F.max("load") / block_size).alias("inner"),
        ceil((F.sum("load") - F.max("load")) / block_size).alias("outer"),
    )
    in_core = col("component") == col("core")
    doc_hash = xxhash64("doc_id")
    n_core = col("inner")
    n_non_core = col("outer")
    block = when(in_core, n_non_core + pmod(doc_hash, n_core)).otherwise(
        pmod(doc_hash, n_non_core)
    )
    paired_blocks = sequence(
        lit(0), when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1
    )
    return (
        lookup(members, layouts, "pool", "inner")
        .withColumns({"in_core": in_core, "block": block})
        .withColumn("met", explode(paired_blocks))
        .filter(col("met") != col("block"))
        .withColumn("tile", struct(least("block", "met"), greatest("block", "met")))
        .select("pool", "tile", "doc_id", "component", "in_core", "text")
    )


def _find_tile_edges(
    tile: pa.Table, width: int, scheme: PartEnum, spanning: bool
) -> pa.Table:
    """Find edges between a tile's components. If ``spanning``, merge components as edges are found."""
    vocabulary: dict[bytes, int] = {}
    shingle_sets = [
        [
            vocabulary.setdefault(shingle, len(vocabulary))
            for shingle in exact_shingles(text, width)
        ]
        for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingle_ids = np.concatenate(shingle_sets).astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy().copy()
    edges, similarities = [], []
    for i in np.flatnonzero(~tile["in_core"].to_numpy() & (sizes > 0)):
        if (components == components[i]).all():
            break
        shingle_mask = np.zeros(len(vocabulary), bool)
        shingle_mask[shingle_sets[i]] = True
        overlaps = np.diff(lengths_to_offsets(shingle_mask[shingle_ids])[offsets])
        size_sums = sizes + sizes[i]
        for j in np.flatnonzero(
            scheme.reaches(overlaps, size_sums) & (components != components[i])
        ):
            if components[j] != components[i]:
                edges.append(sorted((doc_ids[i], doc_ids[j])))
                similarities.append(overlaps[j] / (size_sums[j] - overlaps[j]))
                if spanning:
                    components[components == components[j]] = components[i]
    source, target = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {"source": source, "target": target, "similarity": np.array(similarities)}
    )
