"""Predict an activity's commercial group from its text.

The model is multinomial naive Bayes. It consists only of counts, so it is trained by aggregation,
has no vocabulary limit, and supports leave-one-out prediction by subtracting a document's counts.
Each labelled text is therefore scored without training on it or any text that normalizes to the
same value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    exp,
    explode,
    isnull,
    log,
    log1p,
    sha2,
    size,
    struct,
    when,
)

from leadsieve.functions.text import extract_content_words, normalize_text
from leadsieve.operators.joins import lookup
from leadsieve.session import materialize

SMOOTHING = 0.1

_TEXT_COLUMN = "actividad_economica"
# Sentinel token added once to every document, so its counts equal the class sizes.
_ANY_TEXT = ""


def predict_activity_types(activities: DataFrame, register: DataFrame) -> DataFrame:
    """Return each activity text with its known group (if any), predicted group and probability."""
    labelled_texts = activities.select(
        _TEXT_COLUMN, col("tipo_actividad").alias("tipo_conocido")
    )
    texts = materialize(
        labelled_texts.unionByName(
            register.select(_TEXT_COLUMN), allowMissingColumns=True
        )
        .filter(col(_TEXT_COLUMN) != "")
        .groupBy(_TEXT_COLUMN)
        .agg(F.min("tipo_conocido").alias("tipo_conocido"))
        .withColumn("wording", normalize_text(col(_TEXT_COLUMN)))
        .withColumn(
            "document", sha2(concat_ws("|", "wording", isnull("tipo_conocido")), 256)
        )
    )
    words = array_append(
        array_distinct(extract_content_words(col("wording"))), _ANY_TEXT
    )
    documents = texts.groupBy("document", "wording").agg(
        collect_set("tipo_conocido").alias("labels")
    )
    occurrences = documents.select(
        "document", "labels", size(words).alias("length"), explode(words).alias("word")
    )
    return lookup(texts, _predict(materialize(occurrences)), "document").select(
        _TEXT_COLUMN, "tipo_conocido", "tipo_predicho", "confianza"
    )


def _predict(occurrences: DataFrame) -> DataFrame:
    counts = (
        occurrences.select("word", "length", explode("labels").alias("label"))
        .groupBy("word", "label")
        .agg(count("*").alias("texts"), F.sum("length").alias("words"))
    )
    vocab_size = occurrences.agg(count_distinct("word")).first()[0]

    has_label = array_contains("labels", col("label")).cast("int")
    doc_count = col("texts") - has_label
    word_count = col("words") - has_label * col("length")
    # Fold the likelihood denominator into the prior so words unseen in a class add 0 and need no row.
    base_score = log(doc_count) - (col("length") - 1) * log(
        word_count + SMOOTHING * vocab_size
    )
    term_score = when(col("word") == _ANY_TEXT, base_score).otherwise(
        log1p(doc_count / SMOOTHING)
    )
    scores = (
        lookup(occurrences, counts, "word", "inner")
        .groupBy("document", "label")
        .agg(
            when(F.max(doc_count) > 0, F.sum(term_score))
            .otherwise(-1e300)
            .alias("score")
        )
    )
    score_gap = F.max("score").over(Window.partitionBy("document")) - col("score")
    return (
        scores.withColumn("behind", score_gap)
        .groupBy("document")
        .agg(
            F.min(struct("behind", "label"))["label"].alias("tipo_predicho"),
            (1 / F.sum(exp(-col("behind")))).alias("confianza"),
        )
    )
