"""Row versioning and change data capture between table snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, struct, when

from leadsieve import schemas

BILLING_KEY = ("id_establecimiento", "periodo")


def billing_version() -> Column:
    """Return a struct that orders billing rows by load time, with other fields as tiebreakers."""
    return struct(
        "cargado_en",
        "total_facturas",
        "numero_facturas",
        "ticket_promedio",
        "numero_ruc",
        "codigo_establecimiento",
    )


def get_latest_billing(loads: DataFrame) -> DataFrame:
    """Return the latest billing record for each establishment and month."""
    latest = loads.groupBy(*BILLING_KEY).agg(F.max(billing_version()).alias("version"))
    return latest.select(*BILLING_KEY, "version.*").select(schemas.BILLING_LOADS.names)


def compute_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return each unique key's old (``anterior``) and new (``nuevo``) row and its change type."""
    before = old.select(key, struct(*old.columns).alias("anterior"))
    after = new.select(key, struct(*old.columns).alias("nuevo"))
    change_type = when(isnull("anterior"), "alta").when(isnull("nuevo"), "baja")
    return before.join(after, key, "full").withColumn(
        "cambio", change_type.otherwise("permanece")
    )


def apply_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Idempotently apply the inserts, updates and deletes from ``compute_changes``."""
    unchanged = target.join(changes, key, "left_anti")
    return unchanged.unionByName(changes.filter(isnotnull("nuevo")).select("nuevo.*"))
