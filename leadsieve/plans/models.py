"""Machine learning jobs. Prediction jobs report their error on held-out data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, isnull, lit, log

from leadsieve.learning import activity_groups, billing_patterns, incomes
from leadsieve.learning.activity_types import predict_activity_types
from leadsieve.learning.categories import assign_categories
from leadsieve.operators.quantiles import exact_quantiles
from leadsieve.plans.funnel import open_funnel
from leadsieve.rules import BILLING_MONTHS, DEFAULT_RULES, Months, Rules
from leadsieve.session import resolve_output_folder
from leadsieve.sources.delimited import write_delimited
from leadsieve.sources.tables import Tables


def _mean_log_error(predicted: Column | str, actual: str) -> Column:
    return avg(F.abs(log(predicted) - log(actual)))


def classify_activity_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a commercial group for every activity description; export the unlabelled ones to CSV.

    Labelled descriptions are predicted with their label held out, which gives the reported
    accuracy.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    predictions_df = (folder / "actividades_clasificadas").store(
        predict_activity_types(tables.activities, tables.register)
    )
    is_correct = (col("tipo_predicho") == col("tipo_conocido")).cast("int")
    held_out_count, accuracy = predictions_df.agg(
        count(is_correct), avg(is_correct)
    ).first()
    folder.report(
        "actividades_clasificadas", textos_evaluados=held_out_count, exactitud=accuracy
    )
    proposals_df = predictions_df.filter(isnull("tipo_conocido")).drop("tipo_conocido")
    write_delimited(proposals_df, folder / "actividades_propuestas")
    return predictions_df


def group_activities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resolution: float | None = None,
) -> DataFrame:
    """Build a draft activity dimension from the register alone, as a CSV that the loader accepts.

    Each description is assigned to exactly one group, named after its most frequent words. A lower
    ``resolution`` gives fewer groups; the default is derived from the vocabulary size.
    """
    folder = resolve_output_folder(spark, out_dir)
    dimension_df = (folder / "actividades_agrupadas").store(
        activity_groups.build_activity_dimension(
            Tables(spark, data_dir).register, resolution
        )
    )
    write_delimited(dimension_df, folder / "actividades_agrupadas_csv")
    return dimension_df


def map_activities_to_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every registered establishment to a category and subcategory of the taxonomy.

    ``criterio`` indicates the match strength: a direct match on the activity or trade name, a weak
    match, or no evidence.
    """
    tables = Tables(spark, data_dir)
    return assign_categories(tables.register, tables.taxonomy)


def predict_taxpayer_income(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict income from register, payroll and balances for all taxpayers, with or without billing.

    The model is trained on taxpayers whose histories are all usable. Its error is reported
    alongside that of a median baseline.
    """
    funnel = open_funnel(spark, data_dir, rules)
    folder = resolve_output_folder(spark, out_dir)
    tables = funnel.tables
    features_df = incomes.build_taxpayer_features(
        tables.register, tables.payroll, tables.balances, tables.activities
    )
    predictions_df = (folder / "ingresos_predichos").store(
        incomes.predict_incomes(
            features_df, incomes.get_reliable_incomes(funnel.scored)
        )
    )
    labelled_df = predictions_df.filter(isnotnull("ingreso_conocido")).withColumn(
        "all", lit(True)
    )
    median_df = exact_quantiles(
        labelled_df, ["all"], "ingreso_conocido", {"median": 0.5}
    )
    metrics_df = labelled_df.withColumn(
        "median", median_df.select("median").scalar()
    ).agg(
        count("*").alias("ingresos_conocidos"),
        _mean_log_error("ingreso_predicho", "ingreso_conocido").alias("error_modelo"),
        _mean_log_error("median", "ingreso_conocido").alias("error_mediana"),
    )
    folder.report("ingresos_predichos", **metrics_df.first().asDict())
    return predictions_df


def forecast_monthly_billing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Months = BILLING_MONTHS,
) -> DataFrame:
    """Forecast each establishment's amount for the last month, for use until that month is loaded.

    The forecast uses only earlier months. Where the actual amount is known, the error is reported
    alongside that of a historical mean baseline.
    """
    folder = resolve_output_folder(spark, out_dir)
    forecasts_df = (folder / "pronosticos").store(
        billing_patterns.forecast_last_month(Tables(spark, data_dir).billing, months)
    )
    metrics_df = forecasts_df.agg(
        count("monto_real").alias("montos_reales"),
        _mean_log_error("monto_predicho", "monto_real").alias("error_modelo"),
        _mean_log_error("promedio_historia", "monto_real").alias("error_promedio"),
    )
    folder.report("pronosticos", **metrics_df.first().asDict())
    return forecasts_df


def cluster_billing_seasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2025
) -> DataFrame:
    """Cluster billing histories by seasonality; one far from every centroid is a potential anomaly.

    Only establishments that billed in all twelve months are included, and clustering is
    scale-invariant. The centroids are written to ``perfiles_estacionales``.
    """
    clustered_df = billing_patterns.cluster_by_seasonality(
        Tables(spark, data_dir).billing, year
    )
    target = resolve_output_folder(spark, out_dir) / "perfiles_estacionales"
    centroids_df = target.store(billing_patterns.compute_centroids(clustered_df))
    return billing_patterns.with_centroid_distance(clustered_df, centroids_df)
