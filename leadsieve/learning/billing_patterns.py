"""Next-month forecasting and seasonality clustering for monthly billing."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    array_prepend,
    avg,
    coalesce,
    col,
    count,
    exists,
    exp,
    get,
    isnotnull,
    lit,
    log,
    posexplode_outer,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from leadsieve.functions.arrays import array_median, array_sum
from leadsieve.operators.histories import filter_history_rows
from leadsieve.operators.joins import lookup
from leadsieve.operators.scoring import ESTABLISHMENT
from leadsieve.rules import BILLING_MONTHS, Months
from leadsieve.session import run_concurrently, materialize

# Weight, in backtest samples, of a rule's overall error when estimating its error for a segment.
PRIOR_TRIALS = 50
# Median absolute deviations of log amounts that separate flat, steady and volatile histories.
VOLATILITY_THRESHOLDS = (0.005, 0.08)

NUM_SEASONAL_CLUSTERS = 6
# K-means can converge to a poor local optimum, so keep the best of several initializations.
KMEANS_STARTS = 3


def collect_monthly_amounts(billing: DataFrame, months: Months) -> DataFrame:
    """Collect an array of each establishment's maximum positive amount per month, null if none."""
    amount = col("total_facturas")
    monthly_maxima = [
        F.max(when(col("periodo") == month, amount)) for month in months.labels
    ]
    positive_billing = filter_history_rows(billing, months).filter(amount > 0)
    return positive_billing.groupBy(ESTABLISHMENT).agg(
        array(*monthly_maxima).alias("amounts")
    )


def forecast_last_month(
    billing: DataFrame, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Forecast each establishment's amount for the final month from the preceding months.

    Several simple rules are backtested on the previous month, and the rule with the lowest error
    is selected for each history segment (``kind``). Segment errors are shrunk towards each rule's
    overall error, more strongly for segments with fewer samples.
    """
    history_length = len(months) - 1
    series = materialize(
        collect_monthly_amounts(billing, Months(months.shifted(-1).first, months.last))
    )

    def build_forecasts(start: int) -> DataFrame:
        history = F.slice("amounts", start + 1, history_length)
        histories = series.withColumns(
            {"history": history, "actual": get("amounts", start + history_length)}
        )
        return _with_candidate_forecasts(histories.filter(exists("history", isnotnull)))

    exploded_forecasts = posexplode_outer("guesses").alias("rule", "guess")
    backtest = (
        build_forecasts(0)
        .filter(isnotnull("actual"))
        .select("kind", "actual", exploded_forecasts)
    )
    error = F.abs(col("guess") - log("actual"))
    rule_window = Window.partitionBy("rule")
    overall_error = F.sum("error").over(rule_window) / F.sum("trials").over(rule_window)
    smoothed_error = (col("error") + PRIOR_TRIALS * overall_error) / (
        col("trials") + PRIOR_TRIALS
    )
    best_rules = (
        backtest.groupBy("kind", "rule")
        .agg(F.sum(error).alias("error"), count(error).alias("trials"))
        .withColumn("error", F.round(smoothed_error, 9))
        .groupBy("kind")
        .agg(F.min(struct("error", "rule"))["rule"].alias("rule"))
    )
    observed_amounts = array_compact("history")
    return lookup(build_forecasts(1), materialize(best_rules), "kind").select(
        ESTABLISHMENT,
        size(observed_amounts).alias("meses_historia"),
        (array_sum(observed_amounts) / size(observed_amounts)).alias(
            "promedio_historia"
        ),
        col("actual").alias("monto_real"),
        exp(get("guesses", coalesce("rule", lit(0)))).alias("monto_predicho"),
    )


def _with_candidate_forecasts(histories: DataFrame) -> DataFrame:
    """Add each history's segment (``kind``) and each rule's forecast of the next log amount.

    The first rule is the default and takes the median of the other rules' forecasts.
    """

    def lag_log_amount(num_months: int) -> Column:
        return try_element_at("logs", lit(-num_months))

    level = col("level")
    last_year = coalesce(lag_log_amount(12), level)
    base_forecasts = array(
        level,
        try_element_at(array_compact("logs"), lit(-1)),
        coalesce(array_median(array(*map(lag_log_amount, (1, 2, 3)))), level),
        last_year,
        last_year + coalesce(lag_log_amount(1) - lag_log_amount(13), lit(0.0)),
    )
    volatility = array_median(transform("logs", lambda value: F.abs(value - level)))
    volatility_bucket = size(
        F.filter(
            lit(list(VOLATILITY_THRESHOLDS)),
            lambda threshold: threshold < col("volatility"),
        )
    )
    return (
        histories.withColumn("logs", transform("history", lambda amount: log(amount)))
        .withColumn("level", array_median(col("logs")))
        .withColumns({"simple": base_forecasts, "volatility": volatility})
        .withColumn("guesses", array_prepend("simple", array_median(col("simple"))))
        .withColumn(
            "kind", 2 * volatility_bucket + lag_log_amount(12).isNotNull().cast("int")
        )
    )


def cluster_by_seasonality(
    billing: DataFrame, year: int = 2025, num_clusters: int = NUM_SEASONAL_CLUSTERS
) -> DataFrame:
    """Cluster establishments that billed in every month by their monthly shares of annual billing.

    The result includes the peak month, cluster (``grupo``) and twelve monthly shares (``perfil``).
    """
    amounts = col("amounts")
    profiles = materialize(
        collect_monthly_amounts(billing, Months(f"{year}/01", f"{year}/12"))
        .withColumn("year", array_sum(amounts))
        .filter(isnotnull("year"))
        .select(
            ESTABLISHMENT,
            array_position(amounts, array_max(amounts)).cast("int").alias("mes_pico"),
            transform(amounts, lambda amount: amount / col("year")).alias("perfil"),
        )
    )
    # Cast to single precision so profiles that differ only by rounding error compare equal.
    features = col("perfil").cast("array<float>")
    # KMeans fails without k distinct initial centroids. Cap k at the number of distinct profiles,
    # estimated cheaply with a short hash, and allow enough init steps to find them one at a time.
    k = profiles.select(F.hash(features) % 1024).distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.withColumn("grupo", lit(0))
    training_data = profiles.withColumn("features", array_to_vector(features))
    estimators = [
        KMeans(k=k, initSteps=k - 1, seed=seed, tol=1e-3)
        for seed in range(KMEANS_STARTS)
    ]
    models = run_concurrently(
        billing.sparkSession,
        [partial(estimator.fit, training_data) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_data).select(
        *profiles.columns, col("prediction").alias("grupo")
    )


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Compute the size and centroid of each cluster from ``cluster_by_seasonality``."""
    centroid = array(*[avg(col("perfil")[month]) for month in range(12)])
    return clustered.groupBy("grupo").agg(
        count("*").alias("establecimientos"), centroid.alias("perfil_medio")
    )


def with_centroid_distance(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Replace each profile with its Euclidean distance to its cluster centroid."""
    squared_diffs = zip_with(
        "perfil", "perfil_medio", lambda share, mean: (share - mean) ** 2
    )
    return lookup(clustered, centroids, "grupo").select(
        ESTABLISHMENT,
        "mes_pico",
        "grupo",
        sqrt(array_sum(squared_diffs)).alias("distancia"),
    )
