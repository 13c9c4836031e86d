"""Distributed stable average for series that are too large for a single task.

The distinct values of a series are ranked across the cluster, with prefix counts and sums, and
grouped into a tree of blocks. A *cell* represents all runs that start in one block (the head) and
end in another (the tail). A branch-and-bound search descends the tree, splitting each cell by
sub-block and pruning cells that cannot contain a stable run or improve on a known one. The search
is exact: the longest run is never pruned. It takes O(log n) iterations for the longest series.

Range sums in the tree are differences of prefix sums, which for doubles can differ in the last
digits from a sequential sum. Pruning therefore allows for the worst-case rounding error. The
remaining candidates are then summed in ascending order and tested, exactly as for a short series.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    greatest,
    inline,
    isnull,
    least,
    lit,
    nvl,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
)

from leadsieve.functions.stability import (
    ROUNDING_MARGIN,
    StabilityTest,
    is_stable,
    max_spread_ratio,
)
from leadsieve.operators.joins import lookup
from leadsieve.operators.ordered_sums import SLICE_VALUES, with_ordered_totals
from leadsieve.operators.ranking import get_max_count, with_prefix_sums
from leadsieve.session import materialize

# A block has 2**_BRANCH_BITS sub-blocks. The root's larger fan-out saves most series an iteration.
_BRANCH_BITS, _ROOT_BITS = 6, 9
_SEARCH_KEY = ["series", "tolerancia"]
# Several times the maximum relative error of one double-precision operation.
_ROUNDING_EPSILON = 2.0**-50


def find_longest_stable_runs(
    values: DataFrame,
    tolerances: Sequence[float],
    stability_test: StabilityTest = is_stable,
    slice_values: int = SLICE_VALUES,
) -> DataFrame:
    """Find the longest stable run for each series and tolerance.

    ``values`` has the columns ``series``, a non-null ``value`` and its frequency, ``copies``.
    The result has ``series``, ``tolerancia``, the series' ``size``, and the ``length`` and
    ``average`` defined by ``leadsieve.functions.stability.longest_stable_run``.
    """
    value_counts = values.groupBy("series", "value").agg(
        F.sum("copies").alias("copies")
    )
    ranked = materialize(
        with_prefix_sums(
            value_counts.withColumn("mass", greatest("value", lit(0)) * col("copies")),
            "series",
            "value",
            rank=lit(1),
            count_before=col("copies"),
            total_before=col("mass"),
        )
    )
    sizes = materialize(
        ranked.groupBy("series").agg(
            F.sum("copies").alias("size"), F.max("rank").alias("last")
        )
    )
    max_rank = get_max_count(sizes, "last")
    top_level = max(max_rank.bit_length() - _ROOT_BITS, 0)
    levels = [*range(top_level, 0, -_BRANCH_BITS), 0]
    tree = materialize(_build_block_tree(ranked, levels))
    exploded_tolerances = explode(lit(list(tolerances))).alias("tolerancia")

    roots = tree.filter(col("level") == top_level).select(
        "series",
        exploded_tolerances,
        col("blocks").alias("heads"),
        col("blocks").alias("tails"),
    )
    cells = _split_and_prune_cells(roots)
    for level in levels[1:]:
        cells = _split_and_prune_cells(
            _with_sub_blocks(cells, tree.filter(col("level") == level))
        )

    runs = _select_candidate_runs(cells)
    if dict(values.dtypes)["value"] == "double":
        runs = with_ordered_totals(runs.drop("total"), ranked, max_rank, slice_values)
    total, length = col("total"), col("length")
    sort_key = _run_sort_key().withField("average", total.cast("double") / length)
    stable_runs = runs.filter(
        stability_test(col("low"), col("high"), total, length, col("tolerancia"))
    )
    best_runs = stable_runs.groupBy(_SEARCH_KEY).agg(F.max(sort_key).alias("best"))

    medians = _get_upper_medians(ranked, sizes).select("*", exploded_tolerances)
    return medians.join(best_runs, _SEARCH_KEY, "left").select(
        *_SEARCH_KEY,
        "size",
        coalesce("best.length", lit(0)).alias("length"),
        coalesce("best.average", "middle").alias("average"),
    )


def _get_upper_medians(ranked: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return the size and upper median of each series."""
    offset = shiftright("size", 1) - col("count_before")
    return (
        lookup(ranked, sizes, "series")
        .filter((offset >= 0) & (offset < col("copies")))
        .select("series", "size", col("value").cast("double").alias("middle"))
    )


def _build_block_tree(ranked: DataFrame, levels: list[int]) -> DataFrame:
    """Summarize blocks of ``2**level`` values at each level, grouped by parent block.

    Non-positive values are excluded because a stable run cannot contain them.
    """

    def get_block_id(level: int) -> Column:
        return shiftright("rank", level)

    block_keys = [
        struct(lit(level), get_block_id(level), get_block_id(parent_level))
        for parent_level, level in pairwise([levels[0] + _ROOT_BITS, *levels])
    ]
    blocks = (
        ranked.filter(col("value") > 0)
        .select("*", inline(array(*block_keys)).alias("level", "block", "parent"))
        .groupBy("series", "level", "parent", "block")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.max("rank").alias("rank"),
            F.min("count_before").alias("count_before"),
            F.min("total_before").alias("total_before"),
            F.max(col("count_before") + col("copies")).alias("count_after"),
            F.max(col("total_before") + col("mass")).alias("total_after"),
        )
    )
    summary = struct(*blocks.drop("series", "level", "parent").columns)
    return blocks.groupBy("series", "level", "parent").agg(
        collect_list(summary).alias("blocks")
    )


def _range_sum_and_count(
    head_boundary: str, tail_boundary: str
) -> tuple[Column, Column]:
    """Return the sum and count of a cell's values between the given head and tail boundaries."""
    total = col(f"tail.total_{tail_boundary}") - col(f"head.total_{head_boundary}")
    count = col(f"tail.count_{tail_boundary}") - col(f"head.count_{head_boundary}")
    return total, count


def _rounding_error_bound(length: Column) -> Column:
    """Bound the relative rounding error in the mean of a run that ends in the tail block.

    Summing the run takes one addition per occurrence. The prefix sums take one per distinct value,
    but their error also scales with everything that precedes the run.
    """
    num_additions = col("tail.count_after")
    return _ROUNDING_EPSILON * (
        8 + num_additions + (col("tail.rank") + 2) * (num_additions / length)
    )


def _is_stable_within_error(total: Column, length: Column, error_sign: int) -> Column:
    """Check whether a cell's run is definitely (``error_sign`` of -1) or possibly (1) stable."""
    tolerance = col("tolerancia") + error_sign * _rounding_error_bound(length)
    return is_stable(*_cell_value_bounds(), total.cast("double"), length, tolerance)


def _cell_value_bounds() -> tuple[Column, Column]:
    return col("head.low").cast("double"), col("tail.high").cast("double")


def _run_sort_key() -> Column:
    """Return a sort key that ranks longer runs higher and breaks ties by earliest start."""
    return struct("length", (-col("first")).alias("earliness"))


def _with_sub_blocks(cells: DataFrame, level_blocks: DataFrame) -> DataFrame:
    """Add the sub-blocks of each cell's two blocks, as ``heads`` and ``tails``.

    Cells are small but expensive to split, so they are repartitioned across the cluster. All
    subsequent joins and explodes are outer, which stops Spark from broadcasting the cells instead.
    """
    cells = cells.repartition(
        int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    for side in ("head", "tail"):
        cells = lookup(
            cells.withColumn("parent", col(f"{side}.block")),
            level_blocks.select("series", "parent", col("blocks").alias(f"{side}s")),
            ["series", "parent"],
        )
    return cells


def _split(cells: DataFrame) -> DataFrame:
    """Explode each cell into the sub-cells that could contain a stable run."""
    sub_cells = (
        cells.withColumn("head", explode_outer("heads"))
        .withColumn("tail", explode_outer("tails"))
        .drop("heads", "tails", "parent")
    )

    # The mean of a sorted run is monotonic in both endpoints, so the extreme endpoints bound it.
    max_start = col("head.high")
    min_end = col("tail.low")
    total, count = _range_sum_and_count("before", "before")
    min_mean = (
        (total + min_end).cast("double")
        / (count + 1)
        * (1 - _rounding_error_bound(count + 1))
    )
    total, count = _range_sum_and_count("after", "after")
    max_mean = (
        (total + max_start).cast("double")
        / (count + 1)
        * (1 + _rounding_error_bound(count + 1))
    )
    tolerance = col("tolerancia")
    is_feasible = (
        (min_end <= max_start * max_spread_ratio(tolerance))
        & (min_mean * (1 - tolerance) <= max_start * ROUNDING_MARGIN)
        & (min_end <= max_mean * (1 + tolerance) * ROUNDING_MARGIN)
    )
    return sub_cells.filter(when(col("head.block") <= col("tail.block"), is_feasible))


def _split_and_prune_cells(cells: DataFrame) -> DataFrame:
    """Materialize sub-cells, pruning those whose longest run is shorter than a known stable run.

    Nearly all sub-cells are pruned, so computing them twice is cheaper than materializing them all.
    """
    total, length = _range_sum_and_count("before", "after")
    is_proven_stable = _is_stable_within_error(total, length, -1)
    lower_bounds = (
        _split(cells)
        .groupBy(_SEARCH_KEY)
        .agg(F.max(when(is_proven_stable, length)).alias("known"))
    )
    sub_cells = _split(lookup(cells, materialize(lower_bounds), _SEARCH_KEY))
    return materialize(sub_cells.filter(length >= nvl("known", lit(0))).drop("known"))


def _select_candidate_runs(cells: DataFrame) -> DataFrame:
    """Return each search's best provably stable run and all better runs that may be stable.

    Each head and tail is now a single value, so only the number of duplicates to trim from each
    end is undecided. In exact arithmetic, the longest run trims one end only, just enough to bring
    the mean within tolerance of the other end; that run is the baseline for the other candidates.
    """
    zero = lit(0).cast("bigint")
    strict_bounds = _TrimBounds(-1)
    cuts = [(zero, zero)]
    for margin in range(4):
        cuts += [
            (strict_bounds.least_head(zero) + margin, zero),
            (zero, strict_bounds.least_tail() + margin),
        ]
    cut_options = array(
        *[struct(a.alias("head_cut"), b.alias("tail_cut")) for a, b in cuts]
    )
    proven_runs = _get_trimmed_stable_runs(cells.select("*", inline(cut_options)), -1)
    proven_runs = materialize(
        proven_runs.groupBy(_SEARCH_KEY).agg(F.max(_run_sort_key()).alias("proven"))
    )

    relaxed_bounds = _TrimBounds(1)
    tail_cut = col("tail_cut")
    max_total_cut = _range_sum_and_count("before", "after")[1] - coalesce(
        "proven.length", lit(2)
    )
    max_tail_cut = least(
        relaxed_bounds.most_tail(), max_total_cut - relaxed_bounds.least_head(zero)
    )
    max_head_cut = least(relaxed_bounds.most_head(tail_cut), max_total_cut - tail_cut)

    def explode_range(low: Column, high: Column) -> Column:
        return explode(when(low <= high, sequence(low, high)))

    candidate_cuts = (
        lookup(cells, proven_runs, _SEARCH_KEY)
        .withColumn(
            "tail_cut", explode_range(relaxed_bounds.least_tail(), max_tail_cut)
        )
        .withColumn(
            "head_cut", explode_range(relaxed_bounds.least_head(tail_cut), max_head_cut)
        )
    )
    candidate_runs = _get_trimmed_stable_runs(candidate_cuts, 1).filter(
        isnull("proven") | (_run_sort_key() >= col("proven"))
    )
    return candidate_runs.select(
        *_SEARCH_KEY, "head.low", "tail.high", "first", "length", "total"
    )


def _get_trimmed_stable_runs(cells: DataFrame, error_sign: int) -> DataFrame:
    """Trim ``head_cut`` and ``tail_cut`` values from each cell and keep the stable runs."""
    head_cut = col("head_cut")
    tail_cut = col("tail_cut")
    total, length = _range_sum_and_count("before", "after")
    total = total - col("head.low") * head_cut - col("tail.high") * tail_cut
    length = length - head_cut - tail_cut
    is_valid_run = (
        (head_cut < _copy_count("head"))
        & (tail_cut < _copy_count("tail"))
        & (length > 1)
    )
    return cells.filter(
        when(is_valid_run, _is_stable_within_error(total, length, error_sign))
    ).withColumns(
        {"first": col("head.count_before") + head_cut, "length": length, "total": total}
    )


def _copy_count(side: str) -> Column:
    return col(f"{side}.count_after") - col(f"{side}.count_before")


class _TrimBounds:
    """Bounds on the duplicates a stable run trims from each end of a cell, each widened by one.

    Trimming a head value moves the mean towards the tail and away from the head; trimming a tail
    value does the opposite. Both stability constraints are linear in the number of trimmed values.
    """

    def __init__(self, error_sign: int) -> None:
        total, length = _range_sum_and_count("before", "after")
        (low, high), total = _cell_value_bounds(), total.cast("double")
        min_length = coalesce("proven.length", lit(2)) if error_sign > 0 else length
        tolerance = col("tolerancia") + error_sign * _rounding_error_bound(min_length)
        # Tail constraint: its violation, the gain per head cut and the loss per tail cut.
        self._short = high * length - total * (1 + tolerance)
        self._head_gain = high - low * (1 + tolerance)
        self._tail_loss = high * tolerance
        # Head constraint: its violation, the gain per tail cut and the loss per head cut.
        self._over = total * (1 - tolerance) - low * length
        self._tail_gain = high * (1 - tolerance) - low
        self._head_loss = low * tolerance

    def least_head(self, tail_cut: Column) -> Column:
        min_cut = (self._short + tail_cut * self._tail_loss) / self._head_gain
        return self._clamped(
            when(self._head_gain > 0, min_cut - 1).otherwise(0), "head"
        )

    def least_tail(self) -> Column:
        min_cut = self._over / self._tail_gain
        return self._clamped(
            when(self._tail_gain > 0, min_cut - 1).otherwise(0), "tail"
        )

    def most_head(self, tail_cut: Column) -> Column:
        max_cut = try_divide(tail_cut * self._tail_gain - self._over, self._head_loss)
        return self._clamped(when(self._tail_gain > 0, max_cut + 1), "head")

    def most_tail(self) -> Column:
        max_cut = try_divide(
            _copy_count("head") * self._head_gain - self._short, self._tail_loss
        )
        return self._clamped(when(self._head_gain > 0, max_cut + 1), "tail")

    @staticmethod
    def _clamped(cut: Column, side: str) -> Column:
        """Clamp ``cut`` to an integer from 0 to the side's count; null maps to the full count."""
        return greatest(least(cut, _copy_count(side)), lit(0)).cast("bigint")
