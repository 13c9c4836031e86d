"""Jobs for the text operators. Each reads a directory of tables and returns a result per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
)

from leadsieve.llm.bpe import BytePairCodec
from leadsieve.llm.columns import assign_fold
from leadsieve.llm.corpus import read_repartitioned, read_table
from leadsieve.llm.decontamination import find_leaks
from leadsieve.llm.jaccard import find_near_duplicate_groups
from leadsieve.llm.language_model import score_texts
from leadsieve.llm.main_text import extract_main_text
from leadsieve.llm.quality import ACCEPT_THRESHOLD, QualityClassifier
from leadsieve.llm.repeats import find_repeats
from leadsieve.llm.urls import ALLOW, BLOCK, Rule, classify_urls, extract_path
from leadsieve.operators.joins import lookup

VOCABULARY_FILE = "word_bpe_49k.json"
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one fifth of the labels for evaluation."""
    docs = read_repartitioned(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = assign_fold(5) == 0
    classifier = QualityClassifier(docs, labels.filter(~is_held_out))
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), classifier.score("text").alias("score")
    ).withColumn("predicted", (col("score") >= ACCEPT_THRESHOLD).cast("int"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    docs = read_repartitioned(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=4, threshold=0.85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all repeated substrings of 200 bytes or more."""
    repeats = find_repeats(
        read_repartitioned(spark, data_dir, "documents").select("doc_id", "text"), 200
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return repeats.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("repeats.kept")).alias("n_removed"),
        size("repeats.spans").cast("bigint").alias("n_spans"),
        sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report its closest matching item."""
    docs = read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    closest_match = array_min(arrays_zip("leaks.edits", "leaks.item_id"))
    return leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        closest_match["item_id"].alias("item_id"),
        closest_match["edits"].alias("edits"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; count its tokens and hash its token ids and decoded text."""
    codec = BytePairCodec.named(spark, VOCABULARY_FILE, tokenizer_dir)
    docs = read_repartitioned(spark, data_dir, "documents")
    serialized_ids = array_join(col("coded.ids").cast("array<string>"), " ")
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out one seventh from training."""
    scores = score_texts(
        read_repartitioned(spark, data_dir, "documents"),
        is_training=assign_fold(7) != 2,
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return scores.select(
        "doc_id", (~col("is_training")).alias("held_out"), *metric_cols
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_repartitioned(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL using ``URL_RULES``, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    page_labels = label_pages(pages, read_table(spark, data_dir, "labels"))
    return classify_urls(pages, page_labels, URL_RULES).select("page_id", "judgement.*")


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url`` and ``is_bad`` for pages whose path ends in the id of a labeled document.

    A page is bad if any label marks its document as toxic or low quality.
    """
    doc_id = regexp_extract(extract_path(col("url")), r"/(\d+)(/|\.html)?\z", 1)
    url_doc_ids = pages.select(
        "url", doc_id.try_cast("bigint").alias("doc_id")
    ).distinct()
    is_bad = bool_or((col("quality") == 0) | (col("toxic") == 1)).alias("is_bad")
    return lookup(
        url_doc_ids, labels.groupBy("doc_id").agg(is_bad), "doc_id", "inner"
    ).drop("doc_id")


JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        near_duplicate_components,
        repeated_passages,
        benchmark_leaks,
        token_digests,
        language_model_scores,
        page_texts,
        url_verdicts,
    )
}
