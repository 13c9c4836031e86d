"""Build an activity dimension by clustering activity texts by vocabulary and naming the clusters.

Adjacent words form a weighted co-occurrence graph. Starting from single words, each cluster merges
into its nearest neighbour if that neighbour is larger and their lift (observed over expected
co-occurrence) is high enough. Merging stops when no such pair remains. Each text is then assigned
to one cluster by a weighted vote of its words; words linked to other clusters carry less weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    floor,
    initcap,
    isnotnull,
    lead,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    try_divide,
    when,
)

from leadsieve.functions.text import extract_content_words, normalize_text
from leadsieve.operators.graphs import relabel
from leadsieve.operators.joins import lookup, anti_join_values
from leadsieve.operators.ranking import top_per_group
from leadsieve.session import materialize

# Clusters merge if their lift is at least ``resolution``. A lower value gives fewer groups, each
# covering at most about 1 / resolution of the texts. Small vocabularies cannot reach a high lift,
# so the default is RESOLUTION * vocab_size / (vocab_size + FEW_WORDS).
RESOLUTION, FEW_WORDS = 8.5, 40
# A word is boilerplate if its document frequency exceeds this share of documents plus this count.
BOILERPLATE_SHARE, BOILERPLATE_TEXTS = 0.06, 10
GROUP_NAME_WORDS = 3
FALLBACK_GROUP = "OTRAS ACTIVIDADES"

_TEXT_COLUMN = "actividad_economica"


def build_activity_dimension(
    register: DataFrame, resolution: float | None = None
) -> DataFrame:
    """Return each distinct non-empty activity text with its group name and a short label."""
    texts = materialize(
        register.filter(col(_TEXT_COLUMN) != "")
        .select(_TEXT_COLUMN)
        .distinct()
        .withColumn("wording", normalize_text(col(_TEXT_COLUMN)))
        .withColumn("document", sha2("wording", 256))
    )
    terms = materialize(
        _extract_informative_terms(texts.select("document", "wording").distinct())
    )
    edges = _materialize_edges(_build_cooccurrence_edges(terms))
    word_groups = terms.select("word", col("word").alias("group")).distinct()
    for merges in _cluster_words(edges, resolution):
        word_groups = relabel(word_groups, "group", merges)
    word_groups = materialize(word_groups)
    terms = lookup(terms, word_groups, "word")

    ordered_words = sort_array(collect_list(struct("at", "word")))["word"]
    weighted_terms = lookup(
        terms, _compute_intra_group_shares(edges, word_groups), "word"
    )
    votes = weighted_terms.groupBy("document", "group").agg(
        F.sum("loyalty").alias("votes"),
        F.min("at").alias("first"),
        initcap(array_join(array_distinct(ordered_words), " ")).alias(
            "descripcion_corta"
        ),
    )
    assignments = top_per_group(votes, ["document"], [desc("votes"), "first"], 1)
    named_assignments = lookup(assignments, _build_group_names(terms), "group")
    return lookup(texts, named_assignments, "document").select(
        _TEXT_COLUMN,
        coalesce("tipo_actividad", lit(FALLBACK_GROUP)).alias("tipo_actividad"),
        coalesce("descripcion_corta", initcap("wording")).alias("descripcion_corta"),
    )


def _extract_informative_terms(documents: DataFrame) -> DataFrame:
    """Return each non-boilerplate word occurrence with its position in the text."""
    occurrences = documents.select(
        "document",
        posexplode(extract_content_words(col("wording"))).alias("at", "word"),
    )
    max_doc_freq = BOILERPLATE_SHARE * documents.count() + BOILERPLATE_TEXTS
    doc_freqs = occurrences.groupBy("word").agg(
        count_distinct("document").alias("texts")
    )
    return lookup(
        occurrences, doc_freqs.filter(col("texts") > max_doc_freq), "word", "left_anti"
    )


def _build_cooccurrence_edges(terms: DataFrame) -> DataFrame:
    """Build bidirectional edges between adjacent words, giving each text the same total weight."""
    document_window = Window.partitionBy("document")
    bigrams = terms.select(
        "word",
        lead("word").over(document_window.orderBy("at")).alias("next"),
        # Integer weights make sums order-independent, so ties break deterministically.
        ceil(try_divide(lit(1000), count("*").over(document_window) - 1)).alias(
            "weight"
        ),
    ).filter(isnotnull("next"))
    bidirectional_edges = bigrams.union(bigrams.select("next", "word", "weight"))
    return bidirectional_edges.toDF("source", "target", "weight")


def _cluster_words(edges: DataFrame, resolution: float | None) -> list[DataFrame]:
    """Cluster words by lift and return each iteration's merges as ``node`` and ``into`` columns."""
    total_weight, vocab_size = edges.agg(
        F.sum("weight"), count_distinct("source")
    ).first()
    if resolution is None:
        resolution = RESOLUTION * vocab_size / (vocab_size + FEW_WORDS)
    merge_history = []
    while total_weight:
        volumes = edges.groupBy("source").agg(
            F.sum("weight").cast("double").alias("volume")
        )
        edges_with_volumes = lookup(edges, volumes, "source")
        edges_with_volumes = lookup(
            edges_with_volumes, volumes.toDF("target", "other"), "target"
        )
        lift = col("weight") * float(total_weight) / (col("volume") * col("other"))
        is_target_larger = (
            struct("volume", "source") < struct("other", "target")
        ).alias("joins")
        merge_candidates = (
            edges_with_volumes.filter(
                (col("source") != col("target")) & (lift >= resolution)
            )
            .groupBy(col("source").alias("node"))
            .agg(
                F.max(struct(lift, "other", "target", is_target_larger)).alias(
                    "closest"
                )
            )
            .filter("closest.joins")
            .select("node", col("closest.target").alias("into"))
        )
        merges = materialize(
            anti_join_values(merge_candidates, "into", merge_candidates.select("node"))
        )
        if merges.isEmpty():
            break
        merge_history.append(merges)
        edges = _materialize_edges(
            relabel(relabel(edges, "source", merges), "target", merges)
        )
    return merge_history


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )


def _compute_intra_group_shares(edges: DataFrame, word_groups: DataFrame) -> DataFrame:
    """Compute the share of each word's edge weight within its own group, in thousandths."""
    edges_with_groups = lookup(edges, word_groups.toDF("source", "own"), "source")
    edges_with_groups = lookup(
        edges_with_groups, word_groups.toDF("target", "other"), "target"
    )
    intra_group_weight = F.sum(when(col("own") == col("other"), col("weight")))
    intra_group_share = floor(1000 * intra_group_weight / F.sum("weight")).alias(
        "loyalty"
    )
    return edges_with_groups.groupBy(col("source").alias("word")).agg(intra_group_share)


def _build_group_names(terms: DataFrame) -> DataFrame:
    """Name groups by their top words by document frequency; disjoint groups give unique names."""
    doc_freqs = terms.groupBy("group", "word").agg(
        count_distinct("document").alias("texts")
    )
    top_words = top_per_group(
        doc_freqs, ["group"], [desc("texts"), "word"], GROUP_NAME_WORDS
    )
    ordered_words = sort_array(collect_list(struct("puesto", "word")))["word"]
    return top_words.groupBy("group").agg(
        array_join(ordered_words, ", ").alias("tipo_actividad")
    )
