"""Per-taxpayer profiles for the sales and withholding teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    lower,
    rint,
    sort_array,
    struct,
    trim,
    when,
)

from leadsieve.functions.keys import parse_key
from leadsieve.functions.months import count_months, month_bitmask
from leadsieve.operators.extraction import listed_sales
from leadsieve.operators.joins import among, lookup
from leadsieve.operators.selection import contact_key
from leadsieve.rules import BILLING_MONTHS, Months

MAX_PHONE = 10**15
_CONTACT_COLUMN_PAIRS = (
    ("telefono", "email"),
    ("telefono_representante", "email_representante"),
)

PAYROLL_CONTACTS = ("telefono", "telefono_representante", "email_representante")

# Maps each tax flag's cadastre column (S or N) to its register column (SI or NO).
TAX_FLAGS = {
    "agente_retencion": "agente_retencion",
    "especial": "contribuyente_especial",
    "obligado": "obligado_llevar_contabilidad",
}


def clean_phone(number: Column) -> Column:
    """Cast a phone number from double to bigint; null unless it is an integer in range."""
    is_valid = number.between(1, MAX_PHONE) & (number == rint(number))
    return when(is_valid, number.try_cast("bigint"))


def clean_email(email: Column) -> Column:
    """Trim and lowercase an email; null unless it has exactly one ``@`` with text on both sides."""
    normalized = lower(trim(email))
    return when(normalized.rlike(r"\A[^@]+@[^@]+\z"), normalized)


def build_contact_sheet(leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return every lead with sorted arrays of its distinct valid phone numbers and emails."""
    contact_structs = [
        struct(
            clean_phone(col(phone)).alias("phone"),
            clean_email(col(email)).alias("mail"),
        )
        for phone, email in _CONTACT_COLUMN_PAIRS
    ]
    contacts_by_lead = (
        contacts.select(
            contact_key().alias("numero_ruc"), inline(array(*contact_structs))
        )
        .transform(among, "numero_ruc", leads.select("numero_ruc"))
        .groupBy("numero_ruc")
        .agg(
            collect_set("phone").alias("telefonos"),
            collect_set("mail").alias("correos"),
        )
    )
    return leads.join(contacts_by_lead, "numero_ruc", "left").select(
        "numero_ruc",
        "razon_social",
        "nombre_comercial",
        sort_array(coalesce("telefonos", array())).alias("telefonos"),
        sort_array(coalesce("correos", array())).alias("correos"),
    )


def with_payroll_contacts(taxpayers: DataFrame, payroll: DataFrame) -> DataFrame:
    """Add each taxpayer's branch phone and its representative's phone and email from payroll.

    Each column independently takes the most frequent valid value; ties go to the smallest value.
    """

    def phone_or_null(column: str) -> Column:
        return when(col(column).rlike("[1-9]"), col(column))

    person_id = parse_key(col("cedula_afiliado")).alias("person")
    sources = [
        (
            "numero_ruc",
            col("ruc_empleador").alias("numero_ruc"),
            phone_or_null("telefono_sucursal"),
        ),
        ("person", person_id, phone_or_null("telefono_afiliado")),
        ("person", person_id, clean_email(col("email_afiliado"))),
    ]
    representative_id = parse_key(col("cedula_representante_legal"))
    enriched = keyed = taxpayers.withColumn("person", representative_id)
    for name, (key, key_expr, value) in zip(PAYROLL_CONTACTS, sources, strict=True):
        valid = among(
            payroll.select(key_expr, value.alias(name)).dropna(), key, keyed.select(key)
        )
        most_frequent = F.min(struct(-col("count"), name))[name].alias(name)
        modes = valid.groupBy(key, name).count().groupBy(key).agg(most_frequent)
        enriched = lookup(enriched, modes, key)
    return enriched.drop("person")


def get_tax_conditions(register: DataFrame, cadastre: DataFrame) -> DataFrame:
    """Return each taxpayer's highest-priority tax flag (``condicion``) across both sources."""
    flags = register.select(
        "numero_ruc",
        *[(col(column) == "SI").alias(flag) for flag, column in TAX_FLAGS.items()],
    ).union(cadastre.select("numero_ruc", *[col(flag) == "S" for flag in TAX_FLAGS]))
    priority_order = ("especial", "agente_retencion", "obligado")
    labels = (when(bool_or(flag), flag) for flag in priority_order)
    return flags.groupBy("numero_ruc").agg(
        coalesce(*labels, lit("otro")).alias("condicion")
    )


def get_withholding_status(
    keys: DataFrame,
    register: DataFrame,
    cadastre: DataFrame,
    billing: DataFrame,
    months: Months = BILLING_MONTHS,
) -> DataFrame:
    """Return tax flags from either source, open establishment count and sales for each key."""
    is_open = col("estado_establecimiento") == "ABIERTO"
    register_summary = (
        among(register, "numero_ruc", keys)
        .groupBy("numero_ruc")
        .agg(
            count_distinct(when(is_open, col("numero_establecimiento"))).alias("open"),
            *[
                bool_or(col(column) == "SI").alias(f"r_{flag}")
                for flag, column in TAX_FLAGS.items()
            ],
        )
    )
    cadastre_summary = (
        among(cadastre, "numero_ruc", keys)
        .groupBy("numero_ruc")
        .agg(
            count("*").alias("entries"),
            *[bool_or(col(flag) == "S").alias(f"c_{flag}") for flag in TAX_FLAGS],
        )
    )
    sales_summary = (
        listed_sales(billing, keys, months)
        .groupBy("numero_ruc")
        .agg(
            count_months(month_bitmask(months)).cast("bigint").alias("meses"),
            F.sum("total_facturas").alias("total_monto"),
        )
    )
    taxpayers = keys.toDF("numero_ruc").distinct()
    for summary in (register_summary, cadastre_summary, sales_summary):
        taxpayers = taxpayers.join(summary, "numero_ruc", "left")
    return taxpayers.select(
        "numero_ruc",
        isnotnull("open").alias("en_registro"),
        isnotnull("entries").alias("en_catastro"),
        *[
            (col(f"r_{flag}") | col(f"c_{flag}")).eqNullSafe(True).alias(flag)
            for flag in TAX_FLAGS
        ],
        coalesce("open", lit(0)).alias("establecimientos_abiertos"),
        coalesce("meses", lit(0)).alias("meses"),
        "total_monto",
    )
