"""Estimate taxpayer income without billing data, using ridge regression on log income.

Taxpayers are assigned to folds by a hash of their RUC, and each fold is predicted by a model
trained on the others. Errors on known incomes are therefore out-of-sample estimates of the errors
on unknown ones.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    upper,
    when,
    xxhash64,
)

from leadsieve.functions.aggregates import deterministic_sum
from leadsieve.operators.joins import lookup
from leadsieve.rules import REVENUE_ACCOUNT, SUSPENDED
from leadsieve.session import run_concurrently, materialize

NUM_FOLDS = 4
RIDGE_PENALTY = 0.02
NUM_HASHED_FEATURES = 512
# Predictions are clipped to between one dollar and e**30 dollars.
MAX_LOG_INCOME = 30.0

_CATEGORICAL_FEATURES = (
    "tipo_contribuyente",
    "clase_contribuyente",
    "categoria",
    "obligado_llevar_contabilidad",
    "agente_retencion",
    "contribuyente_especial",
)
_SIZE_FEATURES = ("premises", "staff", "revenue", "other_accounts")


def get_reliable_incomes(scored_df: DataFrame) -> DataFrame:
    """Return positive income totals per taxpayer, excluding taxpayers with any unusable history."""
    return (
        scored_df.groupBy("numero_ruc")
        .agg(
            deterministic_sum(col("ingreso_estimado")).alias("ingreso_conocido"),
            F.min("precision").alias("worst"),
        )
        .filter((col("worst") > 0) & (col("ingreso_conocido") > 0))
        .drop("worst")
    )


def build_taxpayer_features(
    registry_df: DataFrame,
    payroll_df: DataFrame,
    balances_df: DataFrame,
    activities_df: DataFrame,
) -> DataFrame:
    """Build the non-billing features of each taxpayer that is not suspended."""
    taxpayers_df = (
        registry_df.filter(col("estado_contribuyente") != SUSPENDED)
        .groupBy("numero_ruc")
        .agg(
            count_distinct("numero_establecimiento").alias("premises"),
            *[
                F.max(name).alias(name)
                for name in (*_CATEGORICAL_FEATURES, "actividad_economica")
            ],
        )
    )
    headcount_df = payroll_df.groupBy(col("ruc_empleador").alias("numero_ruc")).agg(
        count_distinct("cedula_afiliado").alias("staff")
    )
    is_revenue = upper("cuenta") == REVENUE_ACCOUNT
    accounts_df = balances_df.groupBy(col("ruc").alias("numero_ruc")).agg(
        F.max(when(is_revenue, col("valor"))).alias("revenue"),
        F.max(when(~is_revenue, col("valor"))).alias("other_accounts"),
    )
    features_df = taxpayers_df.join(headcount_df, "numero_ruc", "left").join(
        accounts_df, "numero_ruc", "left"
    )
    return lookup(features_df, activities_df, "actividad_economica").select(
        "numero_ruc", *_CATEGORICAL_FEATURES, "tipo_actividad", *_SIZE_FEATURES
    )


def predict_incomes(features_df: DataFrame, known_incomes_df: DataFrame) -> DataFrame:
    """Return the known (if any) and predicted income per row of ``build_taxpayer_features``."""
    fold = pmod(xxhash64("numero_ruc"), NUM_FOLDS)
    examples = materialize(
        features_df.join(known_incomes_df, "numero_ruc", "left").withColumn(
            "fold", fold
        )
    )

    numeric_cols = {f"log_{name}": _log_or_zero(name) for name in _SIZE_FEATURES}
    numeric_cols |= {
        f"has_{name}": isnotnull(log(name)).cast("double") for name in _SIZE_FEATURES
    }
    hasher = FeatureHasher(
        inputCols=[*numeric_cols, *_CATEGORICAL_FEATURES, "tipo_actividad"],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    labelled_df = examples.withColumns(
        {**numeric_cols, "label": log("ingreso_conocido")}
    )
    encoded_df = hasher.transform(labelled_df)
    fold_tasks = [
        partial(_predict_fold, encoded_df, fold_id) for fold_id in range(NUM_FOLDS)
    ]
    predictions_df = reduce(
        DataFrame.union, run_concurrently(features_df.sparkSession, fold_tasks)
    )
    clipped_log_income = least(greatest("prediction", lit(0.0)), lit(MAX_LOG_INCOME))
    income = exp(clipped_log_income).alias("ingreso_predicho")
    return predictions_df.select("numero_ruc", "ingreso_conocido", income)


def _log_or_zero(col_name: str) -> Column:
    return coalesce(log(col_name), lit(0.0))


def _predict_fold(examples: DataFrame, fold: int) -> DataFrame:
    holdout_df = examples.filter(col("fold") == fold)
    train_df = examples.filter((col("fold") != fold) & isnotnull("label"))
    if train_df.isEmpty():
        return holdout_df.withColumn("prediction", col("log_revenue"))
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(train_df)
    return model.transform(holdout_df)
