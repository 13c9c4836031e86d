"""Exact Jaccard similarity join on the word sets of names.

Company names are short and share many frequent words, so even the number of matching pairs can be
quadratic. Short names are therefore never compared pairwise: two match if and only if they share a
large enough word subset, and counting names per subset gives both the best match and, by
inclusion-exclusion, the number of matches.

This count does not apply to the few names that are long or whose owner has several names. For
those, near-duplicates are grouped and matching owners are enumerated: by subsets when both names
are short, and otherwise by prefix filtering on the rarest words (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", WWW 2008).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    factorial,
    get,
    greatest,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    upper,
    when,
)

from leadsieve.operators.joins import lookup
from leadsieve.session import materialize

MIN_SIMILARITY = Fraction(3, 5)
# Names with up to this many words are matched by their subsets.
MAX_SHORT_WORDS = 8
# A word is rare if it occurs in at most this many reference names. Neither limit affects results.
MAX_RARE_USES = 32


def word_set(name: Column) -> Column:
    """Tokenize a name into sorted, distinct, uppercase words; ``S.A.`` becomes ``SA``."""
    normalized = replace(upper(name), lit("."), lit(""))
    words = regexp_extract_all(normalized, lit(r"[\p{L}\p{Nd}]+"), 0)
    return sort_array(array_distinct(words))


def match_names(
    query_df: DataFrame,
    reference_df: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    max_short_words: int = MAX_SHORT_WORDS,
    max_rare_uses: int = MAX_RARE_USES,
) -> DataFrame:
    """Find the owners of reference names with at least ``threshold`` similarity to each query.

    ``query_df`` has a ``word_set`` in ``words``; ``reference_df`` has ``owner`` and ``words``. Each
    query row gets the number of matching owners (``candidates``) and the ``owner`` and
    ``similarity`` of the best match. Ties go to the smallest ``owner``.
    """
    size = F.size("words")
    queries = query_df.filter(size > 0).select("words").distinct()
    queries = materialize(queries.withColumn("plain", size <= max_short_words))
    names = reference_df.filter(size > 0).select("owner", "words").distinct()
    name_counts = names.groupBy("owner").agg(F.count("*").alias("spellings"))
    is_single_short_name = (size <= max_short_words) & (col("spellings") == 1)
    names = materialize(
        lookup(names, name_counts, "owner").select(
            "owner", "words", is_single_short_name.alias("plain")
        )
    )

    subset_matches = _match_by_subsets(
        queries.filter("plain"), names.filter("plain"), threshold, max_short_words
    )
    # Remaining cases: all queries against non-``plain`` names, long queries against ``plain`` ones.
    lane_key = explode(array_distinct(array(lit(False), ~col("plain"))))
    can_match_long_query = size >= _ceil_fraction(threshold, lit(max_short_words + 1))
    word_matches = _match_by_words(
        queries.select("words", lane_key.alias("lane")),
        names.filter(~col("plain") | can_match_long_query).withColumnRenamed(
            "plain", "lane"
        ),
        threshold,
        max_short_words,
        max_rare_uses,
    )
    # The two strategies cover disjoint owners for each query, so their counts can be summed.
    matches = _select_best_match(subset_matches.unionByName(word_matches), "words")
    return lookup(query_df, matches, "words").fillna({"candidates": 0})


def _ceil_fraction(fraction: Fraction, count: Column) -> Column:
    """Compute ``ceil(fraction * count)`` using integer arithmetic."""
    scaled = count * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator)).cast("int")


def _min_overlap(threshold: Fraction, total_size: Column) -> Column:
    return _ceil_fraction(threshold / (1 + threshold), total_size)


def _explode_subsets(
    names: DataFrame, words_col: str, threshold: Fraction, max_words: int
) -> DataFrame:
    """Return one row per ``subset`` of a name's words that is large enough to produce a match."""
    size, mask = F.size(words_col), col("mask")
    masks = sequence(lit(0), call_function("shiftleft", lit(1), size) - 1)
    subset_words = [
        when(mask.bitwiseAND(1 << i) != 0, get(words_col, i)) for i in range(max_words)
    ]
    return (
        names.filter(size > 0)
        .withColumn("mask", explode(masks))
        .filter(bit_count(mask) >= _ceil_fraction(threshold, size))
        .withColumns(
            {"subset": concat_ws(" ", *subset_words), "shared": bit_count(mask)}
        )
    )


def _match_by_subsets(
    queries: DataFrame, names: DataFrame, threshold: Fraction, max_words: int
) -> DataFrame:
    subset_index = (
        _explode_subsets(names, "words", threshold, max_words)
        .groupBy("subset", F.size("words").alias("name_size"))
        .agg(F.count("*").alias("holders"), F.min("owner").alias("owner"))
    )
    overlap = col("shared")
    total_size = F.size("words") + col("name_size")
    min_overlap = _min_overlap(threshold, total_size)
    # Inclusion-exclusion: a name can contain many of a query's subsets. Weighting k-word subsets by
    # (-1)^(k - min_overlap) * C(k - 1, min_overlap - 1) counts each matching name exactly once.
    excess = overlap - min_overlap
    binomial = factorial(overlap - 1) / (factorial(min_overlap - 1) * factorial(excess))
    weight = when(excess % 2 == 0, binomial).otherwise(-binomial).cast("bigint")
    return (
        lookup(
            _explode_subsets(queries, "words", threshold, max_words),
            subset_index,
            "subset",
            "inner",
        )
        .filter(excess >= 0)
        .select(
            "words",
            "owner",
            (overlap / (total_size - overlap)).alias("similarity"),
            (weight * col("holders")).alias("candidates"),
        )
    )


def _match_by_words(
    queries: DataFrame,
    names: DataFrame,
    threshold: Fraction,
    max_words: int,
    max_rare_uses: int,
) -> DataFrame:
    """Match queries and names of any length, using ``lane`` as a blocking key.

    Those that share a rare word are joined directly, which yields few pairs per word. For the rest,
    only the common words and the length matter, so near-duplicates are compared once per signature
    (``kind``).
    """
    word_counts = names.select(explode("words").alias("word")).groupBy("word").count()
    common_words = materialize(word_counts.filter(col("count") > max_rare_uses))
    queries, names = (
        materialize(_with_signature(df, common_words)) for df in (queries, names)
    )
    names = names.withColumnsRenamed({"words": "name_words", "size": "name_size"})

    def explode_rare_words(words_col: str) -> Column:
        return explode(array_except(words_col, "core")).alias("word")

    pairs = lookup(
        queries.select("words", "size", "kind", "lane", explode_rare_words("words")),
        names.select(
            "name_words", "name_size", "owner", "lane", explode_rare_words("name_words")
        ),
        ["word", "lane"],
        "inner",
    )
    pairs = _verified(pairs, _overlap("words", "name_words"), threshold)
    pairs = pairs.groupBy("words", "kind", "owner").agg(
        F.max("similarity").alias("similarity")
    )

    signatures = queries.select("kind", "lane", "size", "core").distinct()
    signature_matches = materialize(
        _match_owners_by_subsets(signatures, names, threshold, max_words)
        .union(_match_owners_by_rarest_words(signatures, names, threshold, max_words))
        .groupBy("kind", "owner")
        .agg(F.max("similarity").alias("similarity"))
    )
    already_counted = signature_matches.select(
        "kind", "owner", lit(0).alias("candidates")
    )
    pairs = lookup(pairs, already_counted, ["kind", "owner"]).fillna({"candidates": 1})
    best_matches = _select_best_match(
        signature_matches.withColumn("candidates", lit(1)), "kind"
    )
    query_matches = lookup(
        queries.select("words", "kind").distinct(), best_matches, "kind", "inner"
    )
    return pairs.unionByName(query_matches).drop("kind")


def _with_signature(names: DataFrame, common_words: DataFrame) -> DataFrame:
    """Add ``size``, the common words (``core``, rarest first) and a digest of both (``kind``)."""
    keyed = names.withColumn("digest", _digest(col("words")))
    words = keyed.select("digest", explode("words").alias("word"))
    common_words_by_name = (
        lookup(words, common_words, "word", "inner")
        .groupBy("digest")
        .agg(sort_array(collect_set(struct("count", "word")))["word"].alias("core"))
    )
    return (
        lookup(keyed, common_words_by_name, "digest")
        .withColumns({"core": coalesce("core", array()), "size": F.size("words")})
        .withColumn("kind", _digest(col("size"), col("core")))
        .drop("digest")
    )


def _match_owners_by_subsets(
    signatures: DataFrame, names: DataFrame, threshold: Fraction, max_words: int
) -> DataFrame:
    """Find owners whose short names match a short query signature on common words alone.

    Subsets are deduplicated per owner, since several of its names may contain the same one.
    """
    query_subsets = _explode_subsets(
        signatures.filter(col("size") <= max_words), "core", threshold, max_words
    )
    name_subsets = _explode_subsets(
        names.filter(col("name_size") <= max_words), "core", threshold, max_words
    )
    subset_index = name_subsets.select(
        "subset", "lane", "name_size", "owner"
    ).distinct()
    pairs = lookup(query_subsets, subset_index, ["subset", "lane"], "inner")
    return _verified(pairs, col("shared"), threshold).select(
        "kind", "owner", "similarity"
    )


def _match_owners_by_rarest_words(
    signatures: DataFrame, names: DataFrame, threshold: Fraction, max_words: int
) -> DataFrame:
    """Find owners that match a query signature on common words alone when either name is long."""

    def explode_prefix(
        df: DataFrame, size_col: str, words_col: str, is_query: bool
    ) -> DataFrame:
        """Explode the rarest words. Matching names must share one; the shorter name needs fewer."""
        is_shorter = col("query_is_shorter") == is_query
        min_overlap = when(
            is_shorter, _min_overlap(threshold, 2 * col(size_col))
        ).otherwise(_ceil_fraction(threshold, col(size_col)))
        prefix = F.slice(
            words_col, 1, greatest(F.size(words_col) - min_overlap + 1, lit(0))
        )
        return (
            df.filter(
                F.size(words_col) >= _ceil_fraction(threshold, lit(max_words + 1))
            )
            .withColumn("query_is_shorter", explode(lit([True, False])))
            .filter(is_shorter | (col(size_col) > max_words))
            .withColumn("word", explode(prefix))
        )

    names = names.withColumnsRenamed({"kind": "name_kind", "core": "name_core"})
    name_signatures = names.select(
        "name_kind", "lane", "name_size", "name_core"
    ).distinct()
    pairs = lookup(
        explode_prefix(signatures, "size", "core", is_query=True),
        explode_prefix(name_signatures, "name_size", "name_core", is_query=False),
        ["word", "lane", "query_is_shorter"],
        "inner",
    )
    matches = _verified(pairs, _overlap("core", "name_core"), threshold)
    matches = matches.select("kind", "name_kind", "lane", "similarity").distinct()
    owners = names.select("name_kind", "lane", "owner").distinct()
    owner_matches = lookup(matches, owners, ["name_kind", "lane"], "inner")
    return owner_matches.select("kind", "owner", "similarity")


def _overlap(left_col: str, right_col: str) -> Column:
    return F.size(array_intersect(left_col, right_col))


def _verified(pairs: DataFrame, overlap: Column, threshold: Fraction) -> DataFrame:
    """Keep the candidate pairs that meet the threshold and add their Jaccard ``similarity``."""
    total_size = col("size") + col("name_size")
    matches = pairs.filter(overlap >= _min_overlap(threshold, total_size))
    return matches.withColumn("similarity", overlap / (total_size - overlap))


def _select_best_match(matches: DataFrame, key: str) -> DataFrame:
    return matches.groupBy(key).agg(
        F.min(struct(-col("similarity"), "owner"))["owner"].alias("owner"),
        F.max("similarity").alias("similarity"),
        F.sum("candidates").alias("candidates"),
    )


def _digest(*parts: Column) -> Column:
    return unhex(sha2(concat_ws(" ", *parts), 256))
