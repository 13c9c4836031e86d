"""Build the extracts from the raw tables. Values pass through unchanged and unvalidated."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, translate

from leadsieve import schemas
from leadsieve.functions.aggregates import min_row
from leadsieve.functions.months import in_months
from leadsieve.operators.joins import among, lookup
from leadsieve.rules import (
    BILLING_MONTHS,
    INVOICE_MONTHS,
    REVENUE_ACCOUNT,
    SUSPENDED,
    Months,
)

# Register columns that classify a taxpayer rather than identify it.
REGISTER_ATTRIBUTES = (
    "cod_estado_contribuyente",
    "estado_contribuyente",
    "cod_estado_establecimiento",
    "estado_establecimiento",
    "actividad_economica",
    "cod_tipo_contribuyente",
    "tipo_contribuyente",
    "cod_clase_contribuyente",
    "clase_contribuyente",
    "categoria",
    "obligado_llevar_contabilidad",
    "agente_retencion",
    "contribuyente_especial",
)

CONTACT_DETAILS = (
    "direccion_completa",
    "email",
    "telefono",
    "telefono_representante",
    "email_representante",
)
_REPRESENTATIVE_ID = "cedula_representante_legal"


def filter_billing_by_months(
    billing: DataFrame, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Return the billing summaries for the given months."""
    return billing.filter(in_months(months)).select(schemas.BILLING.names)


def listed_sales(
    billing: DataFrame, keys: DataFrame, months: Months = BILLING_MONTHS
) -> DataFrame:
    """Return the billing summaries for the given months and the taxpayers in ``keys``."""
    return among(filter_billing_by_months(billing, months), "numero_ruc", keys)


def is_not_suspended(ignore_case: bool = False) -> Column:
    """Return whether a register row is not suspended, or null if its status is null."""
    return _label("estado_contribuyente", ignore_case) != SUSPENDED


def general_info(register: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Select names, class, type and activity from register rows known not to be suspended."""
    return register.filter(is_not_suspended(ignore_case)).select(
        schemas.GENERAL_INFO.names
    )


def filter_revenue_accounts(
    balances: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return the financial statement rows for the revenue account."""
    return balances.filter(_label("cuenta", ignore_case) == REVENUE_ACCOUNT)


def get_register_attributes(register: DataFrame) -> DataFrame:
    """Return the distinct combinations of categorical attributes in the register."""
    return register.select(*REGISTER_ATTRIBUTES).distinct()


def get_cadastre_attributes(cadastre: DataFrame) -> DataFrame:
    """Return the distinct combinations of categorical attributes in the cadastre."""
    return cadastre.drop("numero_ruc").distinct()


def filter_invoices_by_source_month(
    invoices: DataFrame, months: Months = INVOICE_MONTHS
) -> DataFrame:
    """Return the invoices from the given months' source tables, regardless of invoice date."""
    table_names = [f"facturas_{month.replace('/', '_')}" for month in months.labels]
    return invoices.filter(col("tabla_origen").isin(table_names))


def listed_invoices(invoices: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the listed establishments' invoices, cast to the backup schema. Supports streaming."""
    return among(invoices, "id_establecimiento", keys).select(
        "dia",
        "mes",
        "anio",
        "numero_comprobante",
        "codigo_establecimiento",
        "tipo_id_comprador",
        "id_comprador",
        col("id_establecimiento").cast("string"),
        col("ruc_vendedor").cast("string"),
        col("total").cast("float"),
        "tabla_origen",
    )


def get_representatives_by_keys(
    register: DataFrame, payroll: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return each listed employer's lowest-id legal representative that is on any payroll."""
    employers = payroll.select("ruc_empleador").distinct()
    listed_employers = employers.join(
        keys.toDF("ruc_empleador"), "ruc_empleador", "left_semi"
    )
    return (
        register.withColumnRenamed(
            "identificacion_representante_legal", _REPRESENTATIVE_ID
        )
        .transform(among, "numero_ruc", listed_employers)
        .transform(
            among, _REPRESENTATIVE_ID, payroll.select("cedula_afiliado"), large=True
        )
        .groupBy("numero_ruc")
        .agg(min_row(_REPRESENTATIVE_ID, "direccion_completa").alias("chosen"))
        .select(
            "chosen.direccion_completa", "numero_ruc", f"chosen.{_REPRESENTATIVE_ID}"
        )
    )


def get_employer_contacts(register: DataFrame, payroll: DataFrame) -> DataFrame:
    """Return one contact record for each employer whose legal representative is on any payroll.

    All values come from the same candidate record; candidates with non-null values are preferred.
    """
    best_contact = min_row(
        "telefono_representante",
        "email_representante",
        "direccion_completa",
        _REPRESENTATIVE_ID,
        "telefono",
    )
    return (
        _build_contact_candidates(register, payroll)
        .groupBy("numero_ruc", "email")
        .agg(best_contact.alias("chosen"))
        .select(
            "chosen.direccion_completa",
            "numero_ruc",
            "email",
            f"chosen.{_REPRESENTATIVE_ID}",
            "chosen.telefono",
            "chosen.telefono_representante",
            "chosen.email_representante",
        )
    )


def get_contact_availability(register: DataFrame, payroll: DataFrame) -> DataFrame:
    """For each employer in ``get_employer_contacts``, flag the fields any candidate populates."""
    candidates = _build_contact_candidates(register, payroll)
    return (
        candidates.withColumn("email_representante", col("any_email"))
        .groupBy("numero_ruc")
        .agg(*[bool_or(isnotnull(name)).alias(name) for name in CONTACT_DETAILS])
    )


def _label(column: str, ignore_case: bool) -> Column:
    if ignore_case:
        return translate(column, string.ascii_lowercase, string.ascii_uppercase)
    return col(column)


def _taxpayer_representative_pairs(register: DataFrame) -> DataFrame:
    """Return the distinct taxpayer and legal representative pairs, with one address each."""
    representative = col("identificacion_representante_legal")
    return (
        register.filter(representative.isNotNull())
        .groupBy("numero_ruc", representative.alias(_REPRESENTATIVE_ID))
        .agg(F.min("direccion_completa").alias("direccion_completa"))
    )


def _build_contact_candidates(register: DataFrame, payroll: DataFrame) -> DataFrame:
    """Build one candidate contact record per employer and representative.

    Joining the raw tables would fan out across an employer's staff, its establishments and its
    representative's jobs, so each side is first aggregated to one row per key.
    """
    employer_phones = payroll.groupBy(col("ruc_empleador").alias("numero_ruc")).agg(
        F.min("telefono_sucursal").alias("telefono")
    )
    contact = min_row("telefono_afiliado", "email_afiliado")
    employee_contacts = payroll.groupBy(
        col("cedula_afiliado").alias(_REPRESENTATIVE_ID)
    ).agg(
        contact["telefono_afiliado"].alias("telefono_representante"),
        contact["email_afiliado"].alias("email_representante"),
        F.min("email_afiliado").alias("any_email"),
    )
    employers = lookup(
        _taxpayer_representative_pairs(register), employer_phones, "numero_ruc", "inner"
    )
    return lookup(employers, employee_contacts, _REPRESENTATIVE_ID, "inner").withColumn(
        "email", lit("")
    )
