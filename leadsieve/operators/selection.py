"""Commercial filters that select leads from taxpayers, and their exclusion reasons."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from leadsieve import schemas
from leadsieve.functions.aggregates import ratio_or_zero
from leadsieve.functions.keys import parse_key
from leadsieve.operators.extraction import is_not_suspended
from leadsieve.rules import (
    COMPANY,
    DEFAULT_RULES,
    NATURAL_PERSON,
    SMALL_BUSINESS_REGIME,
    Rules,
)

SELECTED = "seleccionado"

# Funnel stages as (name, row grain, exclusion reasons).
FUNNEL_STAGES = (
    ("consolidada", None, ("suspendido",)),
    ("activos", "establecimiento", ("sin_facturacion",)),
    ("procesada", "establecimiento", ("sin_establecimiento_activo",)),
    (
        "filtrada",
        "numero_ruc",
        ("persona_no_rimpe", "ingreso_fuera_de_banda", "tipo_desconocido"),
    ),
    ("presentar", "numero_ruc", ("actividad_excluida",)),
    ("contactabilidad", "numero_ruc", ("sin_contacto",)),
)


def is_person() -> Column:
    """Whether the taxpayer is a natural person."""
    return col("tipo_contribuyente").eqNullSafe(NATURAL_PERSON)


def is_company() -> Column:
    """Whether the taxpayer is a company."""
    return col("tipo_contribuyente").eqNullSafe(COMPANY)


def is_small_business() -> Column:
    """Whether the taxpayer is in the small-business tax regime."""
    return col("clase_contribuyente").eqNullSafe(SMALL_BUSINESS_REGIME)


def in_income_band(income: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Whether an income falls in one of the configured bands; never null."""
    in_any = reduce(
        operator.or_, [income.between(b.low, b.high) for b in rules.income_bands]
    )
    return income.isNotNull() & in_any


def size_segment(income: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the income's band name, or ``menor``, ``mayor`` or ``brecha`` (between two bands)."""
    bands = rules.income_bands
    segment = when(income < min(band.low for band in bands), "menor")
    for band in bands:
        segment = segment.when(income.between(band.low, band.high), band.name)
    return segment.when(income > max(band.high for band in bands), "mayor").otherwise(
        "brecha"
    )


def _in_segment(rules: Rules) -> Column:
    in_band = in_income_band(col("ingreso_estimado"), rules)
    return (is_person() & is_small_business()) | (is_company() & in_band)


def _is_excluded(rules: Rules) -> Column:
    group = col("tipo_actividad")
    return group.isNotNull() & group.isin(*rules.excluded_groups)


def mark_listed(taxpayers: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``en_lista``: whether each taxpayer (one row each) is in the single-column ``keys``."""
    listed = keys.toDF("numero_ruc").distinct().withColumn("en_lista", lit(True))
    return taxpayers.join(listed, "numero_ruc", "left").fillna({"en_lista": False})


def _with_reachable_flag(taxpayers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``reachable``. Persons are reachable by their own ID; companies need a contact record."""
    flagged = mark_listed(taxpayers, contacts.select(contact_key()))
    is_reachable = is_person() | (is_company() & col("en_lista"))
    return flagged.withColumn("reachable", is_reachable).drop("en_lista")


def contact_key() -> Column:
    """Parse the taxpayer key of a contact record; null if missing or invalid."""
    return parse_key(col("numero_ruc"))


def filter_commercial_segment(
    taxpayers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep natural persons in the small-business regime and companies in an income band."""
    return taxpayers.filter(_in_segment(rules))


def drop_excluded_groups(segment: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop taxpayers in the excluded activity groups. Unclassified taxpayers are kept."""
    return segment.filter(~_is_excluded(rules))


def to_leads(segment: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop excluded groups and apply the lead schema, with glossary entries as column comments."""
    renames = {name: f"{name}_2025" for name in ("ticket_promedio", "ingreso_estimado")}
    return (
        drop_excluded_groups(segment, rules)
        .withColumnsRenamed(renames)
        .to(schemas.LEAD_BASE)
    )


def filter_contactable(leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Keep the leads that can be contacted."""
    return _with_reachable_flag(leads, contacts).filter("reachable").drop("reachable")


def with_tier(
    leads: DataFrame, register: DataFrame, accepted_tiers: Sequence[str]
) -> DataFrame:
    """Add ``categoria``, each lead's first non-empty tier in establishment number order.

    ``seleccionado`` is true for all companies and for natural persons in ``accepted_tiers``.
    """
    first_tier = F.min(struct("numero_establecimiento", "categoria"))[
        "categoria"
    ].alias("categoria")
    tiers = (
        register.filter(col("categoria") != "").groupBy("numero_ruc").agg(first_tier)
    )
    is_accepted = col("categoria").isin(list(accepted_tiers)).eqNullSafe(True)
    is_selected = is_company() | (is_person() & is_accepted)
    return leads.join(tiers, "numero_ruc", "left").withColumn(
        "seleccionado", is_selected
    )


def get_lead_representatives(leads: DataFrame, segment: DataFrame) -> DataFrame:
    """Return the RUC and representative ID of every lead."""
    return segment.join(leads, "numero_ruc", "left_semi").select(
        schemas.CONTACT_PREVIEW.names
    )


def verdicts(
    register: DataFrame,
    taxpayers: DataFrame,
    contacts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return each registered taxpayer's first exclusion reason, or ``SELECTED``, as ``motivo``.

    The result includes estimated income and the ``taxpayers`` columns listed in ``also``.
    """
    segment_reason = (
        when(is_person(), "persona_no_rimpe")
        .when(is_company(), "ingreso_fuera_de_banda")
        .otherwise("tipo_desconocido")
    )
    commercial_reason = (
        when(~_in_segment(rules), segment_reason)
        .when(_is_excluded(rules), "actividad_excluida")
        .when(~col("reachable"), "sin_contacto")
        .otherwise(SELECTED)
    )
    classified = _with_reachable_flag(taxpayers, contacts).withColumn(
        "commercial", commercial_reason
    )
    registered = register.groupBy("numero_ruc").agg(
        bool_or(is_not_suspended(rules.ignore_case)).alias("in_good_standing")
    )
    inactive_reason = when(col("in_good_standing"), "sin_establecimiento_activo")
    reason = coalesce("commercial", inactive_reason, lit("suspendido"))
    return registered.join(classified, "numero_ruc", "left").select(
        "numero_ruc", reason.alias("motivo"), "ingreso_estimado", *also
    )


def funnel_counts(classified: DataFrame, billing: DataFrame) -> DataFrame:
    """Count the taxpayers remaining after each stage, from ``verdicts`` output and billing rows.

    A taxpayer can have billing but no establishment if all its establishment IDs first appeared
    under another taxpayer.
    """
    billed_keys = billing.select("numero_ruc").distinct().withColumn("bills", lit(True))
    has_no_billing = (col("motivo") == "sin_establecimiento_activo") & isnull("bills")
    reason = when(has_no_billing, "sin_facturacion").otherwise(col("motivo"))

    stages, cumulative_reasons = [], []
    for order, (stage, entity, stage_reasons) in enumerate(FUNNEL_STAGES, start=1):
        cumulative_reasons += stage_reasons
        stages.append(
            struct(
                lit(order).alias("orden"),
                lit(stage).alias("etapa"),
                lit(entity).cast("string").alias("entidad"),
                count_if(~reason.isin(cumulative_reasons)).alias("rucs"),
            )
        )
    return (
        classified.join(billed_keys, "numero_ruc", "left")
        .agg(array(*stages).alias("stages"))
        .select(inline("stages"), col("stages")[0]["rucs"].alias("entered"))
        .withColumn("porcentaje", ratio_or_zero(100 * col("rucs"), col("entered")))
        .drop("entered")
    )
