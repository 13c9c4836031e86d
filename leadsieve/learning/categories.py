"""Classify establishments into the commercial taxonomy, with which they share no join key.

Subcategories are first matched against the activity text, falling back to the trade name. These
matches are then used to learn keywords for each main category. The keywords disambiguate
subcategories that appear under several main categories, and classify unmatched establishments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from leadsieve.functions.aggregates import min_row
from leadsieve.functions.text import extract_content_words, stem_plural, normalize_text
from leadsieve.operators.consolidation import SITE_KEY
from leadsieve.operators.joins import lookup
from leadsieve.session import materialize

# A word is a keyword for a main category if more than this fraction, and at least this number, of
# the establishments that use it match one of the category's subcategories.
CLUE_SHARE, CLUE_SUPPORT = 0.6, 3
# A subcategory listed under at least this many main categories is treated as a catch-all.
CATCH_ALL_PARENTS = 3

_MAIN = "categoria_principal"
_SUB = "subcategoria"
_ACTIVITY = "actividad_economica"
_SIGN = "nombre_fantasia_comercial"


def assign_categories(registry_df: DataFrame, taxonomy_df: DataFrame) -> DataFrame:
    """Return one row per establishment with its taxonomy entry and match type (``criterio``).

    ``criterio`` is ``actividad`` or ``nombre`` when that text matches the subcategory, and
    ``indicio`` when the trade name only suggests a main category. ``sin_evidencia`` rows get the
    taxonomy entry with a null subcategory, if there is one.
    """
    entries_df = materialize(taxonomy_df.distinct())
    cleaned_df = registry_df.withColumns(
        {c: nullif(c, lit("")) for c in (_ACTIVITY, _SIGN)}
    )
    sites_df = cleaned_df.groupBy(*SITE_KEY).agg(min_row(_ACTIVITY, _SIGN).alias("row"))
    sites_df = sites_df.select(*SITE_KEY, f"row.{_ACTIVITY}", f"row.{_SIGN}")
    for text_col, match_col in ((_ACTIVITY, "by_activity"), (_SIGN, "by_sign")):
        matches_df = _match_subcategories(
            registry_df.select(text_col).distinct(), text_col, entries_df
        )
        sites_df = lookup(
            sites_df, matches_df.withColumnRenamed("options", match_col), text_col
        )
    sites_df = materialize(
        sites_df.withColumn("options", coalesce("by_activity", "by_sign"))
    )

    activities_df = sites_df.groupBy(_ACTIVITY, "options").agg(
        count("*").alias("sites")
    )
    activity_hints_df = _infer_category_hints(
        activities_df, [_ACTIVITY], _ACTIVITY
    ).toDF(_ACTIVITY, "activity_hint")
    name_hints_df = _infer_category_hints(
        sites_df.withColumn("sites", lit(1)), SITE_KEY, _SIGN
    )
    hinted_df = lookup(
        sites_df.join(name_hints_df, list(SITE_KEY), "left"),
        activity_hints_df,
        _ACTIVITY,
    )

    def first_match_in(category_col: str) -> Column:
        return get(
            F.filter("options", lambda entry: entry[_MAIN] == col(category_col)), 0
        )

    uncategorized = (
        entries_df.filter(isnull(_SUB)).agg(F.min(struct(_MAIN, _SUB))).scalar()
    )
    best_match = coalesce(
        first_match_in("hint"), first_match_in("activity_hint"), get("options", 0)
    )
    entry = coalesce(best_match, "usual", uncategorized)
    criterion = (
        when(isnotnull("by_activity"), "actividad")
        .when(isnotnull("by_sign"), "nombre")
        .when(isnotnull("usual"), "indicio")
        .otherwise("sin_evidencia")
    )
    return (
        lookup(hinted_df, _get_default_subcategories(entries_df, sites_df), "hint")
        .select(
            *SITE_KEY,
            _ACTIVITY,
            _SIGN,
            entry.alias("entry"),
            criterion.alias("criterio"),
        )
        .select(*SITE_KEY, _ACTIVITY, _SIGN, "entry.*", "criterio")
    )


def _explode_stems(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per distinct content word of a text, with its ``stem`` and index (``at``)."""
    words = array_distinct(extract_content_words(normalize_text(col(text_col))))
    words_df = df.withColumn("words", words).withColumn("size", size("words"))
    # With a plain explode, Spark would tokenize each text again to filter out empty arrays early.
    exploded_df = words_df.select(
        *df.columns, "size", posexplode_outer("words").alias("at", "stem")
    )
    return exploded_df.withColumn("stem", stem_plural(col("stem")))


def _match_subcategories(
    texts_df: DataFrame, text_col: str, entries_df: DataFrame
) -> DataFrame:
    """Return each text's best entries, ranked by subcategory word coverage, then earliest match."""
    subcategory_stems_df = _explode_stems(entries_df, _SUB).drop("at")
    matches_df = (
        lookup(
            _explode_stems(texts_df, text_col).drop("size"),
            subcategory_stems_df,
            "stem",
            "inner",
        )
        .groupBy(text_col, _MAIN, _SUB)
        .agg((count("*") / F.max("size")).alias("share"), F.min("at").alias("at"))
        .filter(col("share") > 0.5)
    )
    rank = F.rank().over(Window.partitionBy(text_col).orderBy(desc("share"), "at"))
    best_matches_df = matches_df.withColumn("place", rank).filter(col("place") == 1)
    candidates = sort_array(collect_list(struct(_MAIN, _SUB)))
    return best_matches_df.groupBy(text_col).agg(candidates.alias("options"))


def _infer_category_hints(
    df: DataFrame, key_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return the main category (``hint``) with the highest keyword score for each key.

    Earlier words get more weight because a text names its main business first.
    """
    main_categories = array_distinct(col("options")[_MAIN]).alias("mains")
    stems_df = materialize(
        _explode_stems(df, text_col).select(
            *key_cols, "sites", main_categories, "at", "stem"
        )
    )
    stem_counts_df = stems_df.groupBy("stem").agg(F.sum("sites").alias("users"))
    support_df = (
        stems_df.withColumn("hint", explode("mains"))
        .groupBy("stem", "hint")
        .agg(F.sum("sites").alias("support"))
    )
    confidence = col("support") / col("users")
    keywords_df = lookup(support_df, stem_counts_df, "stem").filter(
        (col("support") >= CLUE_SUPPORT) & (confidence > CLUE_SHARE)
    )
    return (
        lookup(stems_df, keywords_df, "stem", "inner")
        .groupBy(*key_cols, "hint")
        .agg(F.sum(floor(1000 * confidence / (1 + col("at")))).alias("weight"))
        .groupBy(*key_cols)
        .agg(F.max(struct("weight", "hint"))["hint"].alias("hint"))
    )


def _get_default_subcategories(entries_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return each main category's catch-all subcategory, falling back to its most frequent one."""
    counts_df = sites_df.groupBy(get("options", 0).alias("usual")).agg(
        count("*").alias("uses")
    )
    is_catch_all = count("*").over(Window.partitionBy(_SUB)) >= CATCH_ALL_PARENTS
    candidates_df = entries_df.select(
        struct(_MAIN, _SUB).alias("usual"), is_catch_all.alias("catch_all")
    )
    return (
        candidates_df.join(counts_df, "usual", "left")
        .groupBy(col("usual")[_MAIN].alias("hint"))
        .agg(F.max(struct("catch_all", "uses", "usual"))["usual"].alias("usual"))
    )
