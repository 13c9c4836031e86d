"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, tokenize.

Each stage takes a session, the previous stage's output and the input table directory. All stages
except the last preserve the input columns. Null and empty texts pass through every stage unless
the classifier rejects them, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size

from leadsieve.llm.bpe import BytePairCodec
from leadsieve.llm.corpus import read_repartitioned, read_table
from leadsieve.llm.decontamination import drop_contaminated
from leadsieve.llm.jaccard import drop_near_duplicates
from leadsieve.llm.jobs import VOCABULARY_FILE
from leadsieve.llm.quality import QualityClassifier
from leadsieve.llm.repeats import remove_repeats
from leadsieve.session import resolve_output_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``labels`` and drop the documents it rejects."""
    return QualityClassifier(docs, read_table(spark, sf_dir, "labels")).accepted(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and adjust ``n_chars`` if present."""
    if "n_chars" not in docs.columns:
        return remove_repeats(docs, min_bytes=200)
    length = coalesce(F.length("text"), lit(0))
    cleaned = remove_repeats(
        docs.withColumn("n_chars", col("n_chars") - length), min_bytes=200
    )
    return cleaned.withColumn("n_chars", col("n_chars") + length)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids`` and ``n_tokens``."""
    token_ids = BytePairCodec.named(spark, VOCABULARY_FILE).encode("text")
    encoded = docs.select("doc_id", token_ids.alias("token_ids"))
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage to ``out_dir/<stage>``."""
    folder = resolve_output_folder(spark, out_dir)
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (folder / name).store(stage(spark, docs, sf_dir))
    return docs
