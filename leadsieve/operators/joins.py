"""Equi-joins that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, expr, isnotnull

from leadsieve.session import materialize

# Rows per key that one task can join without becoming a straggler. Does not affect results.
MAX_MATCHES_PER_KEY = 10_000

_HASH_BIT_COLUMN = "_key_bit"
_INTEGRAL_TYPES = {"tinyint", "smallint", "int", "bigint"}


def drop_null_keys(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column; unlike ``dropna``, this pushes down to the scan."""
    return rows.filter(reduce(operator.and_, map(isnotnull, key_cols)))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    large: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, with ``table``.

    Spark broadcasts ``table`` if its estimated size is small enough. Otherwise adaptive query
    execution (AQE) splits skewed partitions across tasks, but only if both sides come directly
    from a shuffle and no downstream step relies on the join's partitioning. An aggregate on the
    same key, before or after the join, silently disables this. Adding a redundant hash bit to the
    join key forces dedicated shuffles, which AQE is always free to split.

    A ``large`` table, such as one with a row per taxpayer, is never broadcast. Spark estimates size
    as a fraction of the compressed files, so it can mistake millions of keys from a wide table for
    a few megabytes and load them all on the driver and every executor.

    Raises:
        TypeError: if a key column differs in type between the sides, other than in integer width.
    """
    key_cols = [on] if isinstance(on, str) else list(on)
    hash_bit = _key_hash_bit(rows, table, key_cols)
    aliases = {name: f"_other_{name}" for name in (*key_cols, _HASH_BIT_COLUMN)}
    right = table.withColumn(_HASH_BIT_COLUMN, hash_bit).withColumnsRenamed(aliases)
    if large:
        right = right.hint("merge")
    eq_op = "<=>" if nulls_match else "="
    condition = expr(
        " AND ".join(f"`{name}` {eq_op} `{alias}`" for name, alias in aliases.items())
    )
    return (
        rows.withColumn(_HASH_BIT_COLUMN, hash_bit)
        .join(right, condition, how)
        .drop(_HASH_BIT_COLUMN, *aliases.values())
    )


def _key_hash_bit(rows: DataFrame, table: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return one bit of the join key's hash. Equal values hash equally only if types match too."""
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    key_exprs = []
    for name in key_cols:
        if left_types[name] == right_types[name]:
            key_exprs.append(f"`{name}`")
        elif {left_types[name], right_types[name]} <= _INTEGRAL_TYPES:
            key_exprs.append(f"bigint(`{name}`)")
        else:
            raise TypeError(
                f"cannot join on {name}: it is {left_types[name]} and {right_types[name]}"
            )
    return expr(f"hash({', '.join(key_exprs)}) & 1")


def left_join_null_safe(
    rows: DataFrame, table: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Left-join two aggregates that are unique on ``key_cols``, using null-safe equality."""
    aliases = {name: f"_other_{name}" for name in key_cols}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def among(
    rows: DataFrame, column: str, values: DataFrame, large: bool = False
) -> DataFrame:
    """Semi-join: keep rows whose ``column`` is in the single-column DataFrame ``values``."""
    return lookup(
        rows, values.toDF(column).distinct(), column, "left_semi", large=large
    )


def anti_join_values(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` is null or not in the single-column DataFrame ``values``."""
    return lookup(rows, values.toDF(column).distinct(), column, "left_anti")


def find_hot_keys(
    rows: DataFrame, key_cols: Sequence[str], size_expr: Column, threshold: int
) -> DataFrame | None:
    """Materialize the non-null keys whose aggregate ``size_expr`` exceeds ``threshold``.

    Return ``None`` if there are no such keys.
    """
    key_sizes = (
        drop_null_keys(rows, key_cols).groupBy(*key_cols).agg(size_expr.alias("_size"))
    )
    observation = Observation()
    hot_keys = key_sizes.filter(col("_size") > threshold).select(*key_cols)
    materialized = materialize(hot_keys.observe(observation, count("*").alias("keys")))
    return materialized if observation.get["keys"] else None


def split_off_hot_keys(
    rows: DataFrame, key_cols: Sequence[str], size_expr: Column, threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular rows and hot-key rows; the latter is ``None`` if no key is hot."""
    hot_keys = find_hot_keys(rows, key_cols, size_expr, threshold)
    return (rows, None) if hot_keys is None else _split(rows, hot_keys)


def left_join_skewed(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    max_matches: int = MAX_MATCHES_PER_KEY,
) -> DataFrame:
    """Left-join ``rows`` with a ``table`` whose keys may also be skewed.

    Spark can split skewed partitions on both sides of an inner join, but only on the left side of
    a left join. Keys with more than ``max_matches`` rows in ``table`` therefore use a separate
    inner join, which drops no rows because those keys always have a match.
    """
    hot_keys = find_hot_keys(table, on, count("*"), max_matches)
    if hot_keys is None:
        return lookup(rows, table, on)
    regular_rows, hot_rows = _split(rows, hot_keys)
    regular_table, hot_table = _split(table, hot_keys)
    regular_joined = lookup(regular_rows, regular_table, on)
    return regular_joined.unionByName(lookup(hot_rows, hot_table, on, "inner"))


def _split(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(unmatched, matched)`` against ``keys``."""
    on = keys.columns
    return lookup(rows, keys, on, "left_anti"), lookup(rows, keys, on, "left_semi")
