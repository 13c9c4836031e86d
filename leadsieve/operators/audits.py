"""Data quality checks and reconciliations that find invalid data and explain missing records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    posexplode,
    trim,
    upper,
    when,
)

from leadsieve.functions.aggregates import sum_or_zero
from leadsieve.functions.keys import parse_key
from leadsieve.operators.consolidation import SITE_KEY, prepare_billing
from leadsieve.operators.extraction import is_not_suspended
from leadsieve.operators.joins import drop_null_keys, lookup, anti_join_values
from leadsieve.operators.selection import (
    in_income_band,
    is_company,
    is_person,
    is_small_business,
)
from leadsieve.operators.summaries import aggregate_metrics
from leadsieve.rules import DEFAULT_RULES, Rules

# Two incomes match if they differ by less than a cent.
INCOME_TOLERANCE = 0.01

# Maps each output match flag to the taxpayer attribute compared across the two registers.
COMPARED_COLUMNS = {
    "coincide_estado": "estado_contribuyente",
    "coincide_clase": "clase_contribuyente",
    "coincide_tipo": "tipo_contribuyente",
    "coincide_actividad": "actividad_economica",
}


def run_integrity_checks(
    processed: DataFrame,
    uncorrected_incomes: DataFrame,
    segment: DataFrame,
    activities: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per check with its violation count. All checks run even if some fail."""
    income = col("ingreso_estimado")
    duplicate_count = count_if(col("count") > 1)
    has_valid_period_count = col("num_periodos").between(1, len(rules.months))
    in_band = in_income_band(income, rules)
    checks = [
        (
            processed.groupBy("id_establecimiento").count(),
            {"id_repetido": duplicate_count},
        ),
        (
            processed,
            {
                "precision_invalida": count_if(~col("precision").between(0, 3)),
                "ingreso_negativo": count_if(income < 0),
                "periodos_fuera_de_rango": count_if(~has_valid_period_count),
            },
        ),
        (
            find_unclassified_activities(processed, activities),
            {"actividad_sin_clasificar": count("*")},
        ),
        (
            uncorrected_incomes,
            {"reportado_negativo": count_if(col("ingreso_reportado") < 0)},
        ),
        (
            segment,
            {
                "persona_no_rimpe": count_if(is_person() & ~is_small_business()),
                "sociedad_fuera_de_banda": count_if(is_company() & ~in_band),
                "base_vacia": (count("*") == 0).cast("bigint"),
            },
        ),
        (
            activities.groupBy("actividad_economica").count(),
            {"actividad_repetida": duplicate_count},
        ),
        (
            activities,
            {"tipo_vacio": count_if(coalesce("tipo_actividad", lit("")) == "")},
        ),
    ]
    results = [
        aggregate_metrics(df, metrics, "control", "violaciones")
        for df, metrics in checks
    ]
    return reduce(DataFrame.union, results).withColumn(
        "aprobado", col("violaciones") == 0
    )


def explain_income_differences(establishments: DataFrame) -> DataFrame:
    """Classify why each estimate differs from the reported income; ``descuadre`` marks a defect."""
    estimated = col("ingreso_estimado")
    reported = col("ingreso_reportado")
    precision = col("precision")
    status = (
        when(estimated.isNull(), "sin_estimado")
        .when(F.abs(estimated - reported) < INCOME_TOLERANCE, "cuadra")
        .when(precision == 0, "imputado")
        .when(precision.isin(1, 2) & (estimated > reported), "corregido")
        .otherwise("descuadre")
    )
    return establishments.select(
        "id_establecimiento", precision, estimated, reported, status.alias("estado")
    )


def find_missing_small_businesses(
    processed: DataFrame, segment: DataFrame
) -> DataFrame:
    """Find small-business establishments whose taxpayer is not a natural person in the segment."""
    persons = segment.filter(is_person()).select("numero_ruc")
    return anti_join_values(
        processed.filter(is_small_business()), "numero_ruc", persons
    ).select(
        "id_establecimiento", "numero_ruc", "clase_contribuyente", "tipo_contribuyente"
    )


def find_unclassified_activities(
    processed: DataFrame, activities: DataFrame
) -> DataFrame:
    """Find activities missing from the dimension table, with the affected counts and income."""
    return (
        anti_join_values(
            processed, "actividad_economica", activities.select("actividad_economica")
        )
        .groupBy("actividad_economica")
        .agg(
            count("*").alias("establecimientos"),
            count_distinct("numero_ruc").alias("rucs"),
            sum_or_zero("ingreso_estimado").alias("ingreso_estimado"),
        )
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find duplicate non-null keys, with their total (``filas``) and distinct row counts."""
    return (
        drop_null_keys(df, key)
        .groupBy(df.columns)
        .count()
        .groupBy(*key)
        .agg(F.sum("count").alias("filas"), count("*").alias("versiones"))
        .filter(col("filas") > 1)
    )


def find_fanout_keys(
    general_info: DataFrame, billing: DataFrame, balances: DataFrame
) -> DataFrame:
    """Find the duplicate keys in each extract that cause join fan-out in the consolidated base."""
    sources = {
        "facturacion": (prepare_billing(billing), [*SITE_KEY, "periodo"]),
        "informacion_general": (general_info, SITE_KEY),
        "balances": (balances.withColumnRenamed("ruc", "numero_ruc"), ["numero_ruc"]),
    }
    duplicates = [
        find_duplicate_keys(df, key).select(lit(name).alias("fuente"), "*")
        for name, (df, key) in sources.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), duplicates)


def find_orphan_billing(
    billing: DataFrame, register: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Find billing rows excluded from the processed base, each with the first applicable reason."""
    sites = register.groupBy(
        "numero_ruc", col("numero_establecimiento").alias("codigo_establecimiento")
    ).agg(bool_or(is_not_suspended(ignore_case).eqNullSafe(True)).alias("usable"))
    taxpayers = (
        register.select("numero_ruc").distinct().withColumn("registered", lit(True))
    )

    joined = lookup(
        billing, sites, ["numero_ruc", "codigo_establecimiento"], large=True
    )
    orphans = joined.filter(
        ~col("usable").eqNullSafe(True) | isnull("id_establecimiento")
    )
    reason = (
        when(isnull("numero_ruc") | isnull("codigo_establecimiento"), "clave_nula")
        .when(isnull("registered"), "ruc_desconocido")
        .when(isnull("usable"), "establecimiento_desconocido")
        .when(~col("usable"), "suspendido")
        .otherwise("sin_id")
    )
    return lookup(orphans, taxpayers, "numero_ruc", large=True).select(
        "numero_ruc",
        "codigo_establecimiento",
        "id_establecimiento",
        "periodo",
        "total_facturas",
        reason.alias("motivo"),
    )


def find_multi_site_ids(billing: DataFrame) -> DataFrame:
    """Find ids that bill under multiple sites, with the period range and amount for each site."""
    site_totals = (
        drop_null_keys(
            billing, ["id_establecimiento", "numero_ruc", "codigo_establecimiento"]
        )
        .groupBy("id_establecimiento", "numero_ruc", "codigo_establecimiento")
        .agg(
            F.min("periodo").alias("desde"),
            F.max("periodo").alias("hasta"),
            sum_or_zero("total_facturas").alias("monto"),
        )
    )
    multi_site_ids = (
        site_totals.groupBy("id_establecimiento").count().filter(col("count") > 1)
    )
    return lookup(site_totals, multi_site_ids, "id_establecimiento", "left_semi")


def profile_key_lists(
    key_lists: DataFrame,
    source_keys: Mapping[str, DataFrame],
    known_keys: Mapping[str, DataFrame],
) -> DataFrame:
    """Count each list's total, unparseable and duplicate lines, and distinct and unmatched keys.

    For each list name, ``source_keys`` holds the column its extract filters on, and ``known_keys``
    the keys of that kind in any table. ``sin_filas`` counts keys missing from the former, and
    ``desconocidas`` those missing from both. Both counts are null for a list that no extract uses.
    """
    key, line_count = col("clave"), col("count")
    tagged_keys = [
        keys.toDF("clave").withColumns({"lista": lit(name), "selects": lit(in_source)})
        for keys_by_list, in_source in ((source_keys, True), (known_keys, False))
        for name, keys in keys_by_list.items()
    ]
    grouped_keys = reduce(DataFrame.union, tagged_keys).groupBy("lista", "clave")
    key_counts = key_lists.groupBy(
        "lista", parse_key(col("valor")).alias("clave")
    ).count()

    def count_keys_where(condition: Column) -> Column:
        return when(
            col("lista").isin(*source_keys), count_if(key.isNotNull() & condition)
        )

    return (
        key_counts.join(
            grouped_keys.agg(bool_or("selects").alias("selects")),
            ["lista", "clave"],
            "left",
        )
        .groupBy("lista")
        .agg(
            F.sum(line_count).alias("lineas"),
            sum_or_zero(when(key.isNull(), line_count)).alias("ilegibles"),
            sum_or_zero(when(key.isNotNull(), line_count - 1)).alias("repetidas"),
            count(key).alias("claves"),
            count_keys_where(isnull("selects")).alias("desconocidas"),
            count_keys_where(~col("selects").eqNullSafe(True)).alias("sin_filas"),
        )
    )


def compare_registers(register: DataFrame, cadastre: DataFrame) -> DataFrame:
    """Report which registers contain each taxpayer, and which attributes match in any row pair.

    Attributes are grouped by value rather than joined pairwise, which avoids a many-to-many
    fan-out when a taxpayer has many rows on both sides.
    """

    def unpivot_attributes(df: DataFrame, is_register: bool) -> DataFrame:
        values = array(*[upper(trim(column)) for column in COMPARED_COLUMNS.values()])
        source_flag = lit(is_register).alias("is_register")
        return df.select(
            "numero_ruc", posexplode(values).alias("fact", "value"), source_flag
        )

    attribute_values = (
        unpivot_attributes(register, True)
        .union(unpivot_attributes(cadastre, False))
        .groupBy("numero_ruc", "fact", "value")
        .agg(
            bool_or("is_register").alias("in_register"),
            bool_or(~col("is_register")).alias("in_cadastre"),
        )
    )
    in_register = bool_or("in_register")
    in_cadastre = bool_or("in_cadastre")
    presence = (
        when(~in_cadastre, "solo_registro")
        .when(~in_register, "solo_catastro")
        .otherwise("ambos")
    )
    in_both = in_register & in_cadastre
    is_match = col("in_register") & col("in_cadastre") & (col("value") != "")
    match_flags = [
        when(in_both, count_if(is_match & (col("fact") == index)) > 0).alias(name)
        for index, name in enumerate(COMPARED_COLUMNS)
    ]
    return attribute_values.groupBy("numero_ruc").agg(
        presence.alias("presencia"), *match_flags
    )
