"""Streaming jobs over billing loads. State holds one entry per key and analysed month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from leadsieve.functions.months import in_months
from leadsieve.operators.changes import billing_version
from leadsieve.operators.joins import drop_null_keys
from leadsieve.operators.scoring import ESTABLISHMENT, MEASURES, score_arrays
from leadsieve.rules import DEFAULT_RULES, Rules
from leadsieve.schemas import DOUBLE, LEVEL, LONG, TEXT, TIMESTAMP, schema_of
from leadsieve.sources.location import Location
from leadsieve.streaming.base import AggregateJob

# Cumulative billing, in dollars, at which a taxpayer is classified as small, medium and large.
SIZE_THRESHOLDS = (500_000, 1_000_000, 5_000_000)


class LiveScores(AggregateJob):
    """Rescores the establishments in each batch using the latest billing version of each month."""

    key = (ESTABLISHMENT,)
    schema = schema_of(
        id_establecimiento=LONG,
        num_periodos=LONG,
        precision=LEVEL,
        ingreso_estimado=DOUBLE,
        ultima_carga=TIMESTAMP,
    )

    def __init__(self, folder: Location, rules: Rules = DEFAULT_RULES) -> None:
        super().__init__(folder)
        self.rules = rules

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        latest_versions = [
            F.max(when(col("periodo") == month, col("version")))
            for month in self.rules.months.labels
        ]
        months = col("months")
        history_df = (
            stream_df.filter(in_months(self.rules.months) & isnotnull(ESTABLISHMENT))
            .withColumn("version", billing_version())
            .groupBy(ESTABLISHMENT)
            .agg(array_compact(array(*latest_versions)).alias("months"))
            .select(
                ESTABLISHMENT,
                size(months).cast("bigint").alias("num_periodos"),
                array_max(months["cargado_en"]).alias("ultima_carga"),
                *[
                    sort_array(array_compact(months[name])).alias(name)
                    for name in MEASURES
                ],
            )
        )
        return score_arrays(history_df, self.rules).select(self.schema.names)


class BandSignals(AggregateJob):
    """Emits a signal for the first month a taxpayer's cumulative billing reaches each threshold.

    A taxpayer's signals are stored in one row, so late data can update or retract any of them.
    """

    key = ("numero_ruc",)
    schema = schema_of(
        numero_ruc=LONG,
        senales=ArrayType(schema_of(umbral=LONG, periodo=TEXT, acumulado=DOUBLE)),
    )

    def __init__(
        self,
        folder: Location,
        thresholds: Sequence[int] = SIZE_THRESHOLDS,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(folder)
        self.thresholds = thresholds
        self.months = rules.months

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        amount = col("amount")
        running_totals = [
            struct(
                lit(month).alias("periodo"),
                F.sum(when(col("periodo") <= month, amount)).alias("acumulado"),
            )
            for month in self.months.labels
        ]
        totals_df = (
            drop_null_keys(
                stream_df.filter(in_months(self.months)),
                ["numero_ruc", "total_facturas"],
            )
            .withColumn("amount", col("total_facturas").cast("decimal(28,2)"))
            .groupBy("numero_ruc")
            .agg(
                array(*running_totals).alias("running"),
                F.sum(greatest(amount, lit(0))).alias("gross"),
            )
        )
        signals = flatten(
            array(*map(_first_threshold_crossing, self.thresholds))
        ).alias("senales")
        # Gross billing never decreases, so taxpayers filtered out here have no signals to retract.
        return totals_df.filter(col("gross") >= min(self.thresholds)).select(
            "numero_ruc", signals
        )

    def read(self) -> DataFrame:
        return super().read().select("numero_ruc", inline("senales"))


def _first_threshold_crossing(threshold: int) -> Column:
    """Return an array with the signal for the first month to reach ``threshold``, empty if none."""
    qualifying_months = F.filter(
        "running", lambda month: month["acumulado"] >= threshold
    )
    return transform(
        F.slice(qualifying_months, 1, 1),
        lambda month: struct(
            lit(threshold).cast("bigint").alias("umbral"),
            month["periodo"].alias("periodo"),
            month["acumulado"].cast("double").alias("acumulado"),
        ),
    )
