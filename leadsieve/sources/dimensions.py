"""Readers for the two manually maintained CSV dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from leadsieve import schemas
from leadsieve.operators.joins import lookup
from leadsieve.sources.delimited import read_delimited
from leadsieve.sources.location import Location


class OverlappingGroups(ValueError):
    """Raised when the dimension has a duplicate activity key, which would cause join fan-out."""


def read_activity_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Read the activity dimension; ``valida`` is false where the activity or its group is empty."""
    df = read_delimited(Location(spark, path), schemas.ACTIVITIES.names)
    has_activity = col("actividad_economica").isNotNull()
    duplicate = (
        df.filter(has_activity)
        .groupBy("actividad_economica")
        .count()
        .filter("count > 1")
        .first()
    )
    if duplicate:
        raise OverlappingGroups(f"{path}: {duplicate[0]!r} occurs {duplicate[1]} times")
    return df.withColumn("valida", has_activity & col("tipo_actividad").isNotNull())


def read_category_taxonomy(
    spark: SparkSession,
    path: str,
    header: Sequence[str] = tuple(schemas.TAXONOMY.names),
) -> DataFrame:
    """Read the distinct (category, subcategory) pairs; ``header`` gives the source column names.

    ``veces`` is the row count per pair; ``ambigua`` flags subcategories under multiple categories.
    """
    df = read_delimited(Location(spark, path), header).toDF(*schemas.TAXONOMY.names)
    pair_counts = df.groupBy(df.columns).agg(count("*").alias("veces"))
    ambiguity_flags = pair_counts.groupBy("subcategoria").agg(
        (count("*") > 1).alias("ambigua")
    )
    return lookup(pair_counts, ambiguity_flags, "subcategoria").fillna(
        {"ambigua": False}
    )
