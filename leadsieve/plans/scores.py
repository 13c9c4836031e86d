"""Jobs for analyzing establishment scoring; most read directly from the billing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadsieve.operators import histories
from leadsieve.operators.establishments import (
    compute_activity_medians,
    compute_uncorrected_incomes,
)
from leadsieve.operators.scoring import ESTABLISHMENT, MEASURES, score_histories
from leadsieve.operators.taxpayers import with_trade_name
from leadsieve.plans.funnel import open_funnel
from leadsieve.rules import DEFAULT_RULES, Rules
from leadsieve.session import resolve_output_folder
from leadsieve.sources.tables import Tables


def _compute_scores(
    spark: SparkSession, data_dir: str, rules: Rules, all_averages: bool = False
) -> DataFrame:
    history_df = histories.filter_history_rows(
        Tables(spark, data_dir).billing, rules.months
    )
    return score_histories(history_df, rules, all_averages=all_averages)


def stable_average(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each establishment's average monthly invoice count, amount and ticket size.

    To exclude outliers, each average uses the largest stable subset of values, as defined in
    ``leadsieve.functions.stability``. Nulls are ignored and rows are not deduplicated.
    """
    scores = _compute_scores(spark, data_dir, rules, all_averages=True)
    return scores.select(ESTABLISHMENT, *MEASURES.values())


def establishment_precision(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score each billing history from 0 (unusable) to 3 (complete and stable).

    ``calidad`` depends only on the values; ``precision`` also reflects whether every month has a
    row. The levels are defined in ``leadsieve.operators.scoring``.
    """
    scores = _compute_scores(spark, data_dir, rules)
    return scores.select(ESTABLISHMENT, "num_periodos", "calidad", "precision")


def establishment_income(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each establishment's income, replacing low monthly outliers with a typical amount.

    A low month more often reflects incomplete reporting than lower sales. High outliers are kept,
    missing months are not imputed, and unusable histories get no estimate here.
    """
    scores = _compute_scores(spark, data_dir, rules)
    return scores.select(
        ESTABLISHMENT, "precision", "ingreso_estimado", "meses_corregidos"
    )


def low_month_corrections(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the months corrected in the income estimate, with original and corrected amounts.

    Lets an analyst audit the upward corrections row by row.
    """
    return histories.find_corrected_months(Tables(spark, data_dir).billing, rules)


def tolerance_sweep(
    spark: SparkSession,
    data_dir: str,
    percentages: Sequence[int] = histories.SWEEP_PERCENTAGES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score the same histories at several tolerances for sensitivity analysis.

    Returns establishment count, corrected months and income per tolerance and precision level.
    """
    return histories.sweep_tolerances(
        Tables(spark, data_dir).billing, percentages, rules
    )


def missing_month_gaps(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each run of consecutive missing months in the billing histories.

    ``tipo`` distinguishes a business that opened late (``inicio``) or stopped billing (``fin``)
    from one with a gap in the middle of its history (``intermedio``).
    """
    return histories.find_month_gaps(Tables(spark, data_dir).billing, rules.months)


def stable_completeness_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Split establishments by completeness, using a threshold derived from the data.

    ``celdas`` counts an establishment's (month, measure) pairs with a non-null, non-zero value. The
    two subsets are written to ``base_seleccionados`` and ``base_descartados``.
    """
    flagged_df = histories.split_by_completeness(
        Tables(spark, data_dir).billing, rules.months
    )
    folder = resolve_output_folder(spark, out_dir)
    is_selected = col("seleccionado")
    selected_df = (folder / "base_seleccionados").store(flagged_df.filter(is_selected))
    return selected_df.union(
        (folder / "base_descartados").store(flagged_df.filter(~is_selected))
    )


def activity_median_income(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each activity's median monthly income, used to impute unusable histories.

    Includes the counts of complete histories behind the median and of establishments imputed with
    it. ``usa_global`` flags activities with no complete history, which use the global median.
    """
    return compute_activity_medians(open_funnel(spark, data_dir, rules).scored, rules)


def income_pair(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each establishment's uncorrected income, as reported and as ticket * invoice count.

    The two should match; a discrepancy means the ticket size is inconsistent with the billed
    amount. Rows have the same multiplicity as in the consolidated base.
    """
    return compute_uncorrected_incomes(open_funnel(spark, data_dir, rules).billed_rows)


def commercial_name(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive each taxpayer's trade name from the most frequent words in its establishment names.

    Customers know a business by its trade name rather than its legal name. Only uppercase words
    not in ``rules.stop_words`` are counted; if there are none, the name is empty.
    """
    register = Tables(spark, data_dir).register
    sort_columns = ["numero_establecimiento", "nombre_fantasia_comercial"]
    return with_trade_name(
        register.select("numero_ruc").distinct(), register, sort_columns, rules
    )
