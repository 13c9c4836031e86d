"""Jobs that filter, enrich and export the lead base, and compare it under alternative rules."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if

from leadsieve.operators import consolidation, profiles, selection
from leadsieve.plans.funnel import Funnel, open_funnel
from leadsieve.plans.reports import write_lead_sheet
from leadsieve.plans.stages import CONTACTABLE
from leadsieve.rules import DEFAULT_RULES, LOWEST_TIER, Rules
from leadsieve.session import run_concurrently, materialize, resolve_output_folder
from leadsieve.sources.delimited import read_spreadsheet, write_spreadsheet


def rimpe_tier_leads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tiers: tuple[str, ...] = (LOWEST_TIER,),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Select the leads that are companies, or natural persons in the given small-business tiers.

    Returns every lead with its tier and a ``seleccionado`` flag. Selected leads are written to
    ``base_por_categoria`` and their counts per activity to a CSV; the final base is not modified.
    """
    funnel = open_funnel(spark, data_dir, rules)
    folder = resolve_output_folder(spark, out_dir)
    flagged_df = materialize(
        selection.with_tier(funnel.leads, funnel.tables.register, tiers)
    )
    selected_df = flagged_df.filter("seleccionado").drop("seleccionado")
    (folder / "base_por_categoria").write(selected_df)
    activity_counts_df = selected_df.groupBy("actividad_economica").agg(
        count("*").alias("rucs")
    )
    write_spreadsheet(activity_counts_df, folder / "base_por_categoria_actividades")
    lead_cols = (
        "numero_ruc",
        "tipo_contribuyente",
        "actividad_economica",
        "ingreso_estimado_2025",
    )
    return flagged_df.select(*lead_cols, "categoria", "seleccionado")


def enrich_lead_contacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich every presented taxpayer with phone numbers and email from the payroll table.

    This covers natural persons and companies missing from the contact list. The result is written
    to ``contactos_enriquecidos``, and the report counts how many of each gain a contact.
    """
    funnel = open_funnel(spark, data_dir, rules)
    folder = resolve_output_folder(spark, out_dir)
    presented_df = selection.drop_excluded_groups(funnel.segment, rules).select(
        "numero_ruc", "tipo_contribuyente", "cedula_representante_legal"
    )
    contact_keys_df = funnel.tables.contacts.select(selection.contact_key())
    flagged_df = selection.mark_listed(presented_df, contact_keys_df).withColumnRenamed(
        "en_lista", "en_contactos"
    )
    enriched_df = profiles.with_payroll_contacts(
        materialize(flagged_df), funnel.tables.payroll
    )
    stored_df = (folder / "contactos_enriquecidos").store(enriched_df)
    has_new_contact = (
        ~col("en_contactos") & coalesce(*profiles.PAYROLL_CONTACTS).isNotNull()
    )
    metrics_df = stored_df.agg(
        count_if(has_new_contact & selection.is_person()).alias(
            "personas_con_contacto_nuevo"
        ),
        count_if(has_new_contact & selection.is_company()).alias(
            "sociedades_con_contacto_nuevo"
        ),
    )
    folder.report("contactos_enriquecidos", **metrics_df.first().asDict())
    return stored_df


def export_leads_spreadsheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the final base as spreadsheet-compatible CSV and return its values as strings.

    Accents are preserved, taxpayer numbers display in full and amounts are given to the cent. The
    export overwrites ``exportacion/hoja``, and a copy of the source base is written alongside it.
    """
    export_folder = resolve_output_folder(spark, out_dir) / "exportacion"
    leads_df = (export_folder / CONTACTABLE).store(
        open_funnel(spark, data_dir, rules).leads
    )
    write_lead_sheet(leads_df, export_folder / "hoja")
    return read_spreadsheet(
        export_folder / "hoja", leads_df.columns, identifiers=["numero_ruc"]
    )


def case_blind_changes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Show what changes per taxpayer if the extract filters are case-insensitive, as in MySQL.

    The base is computed in both modes, each with its own scores and medians. ``_exacto`` columns hold
    the default case-sensitive results, and ``_insensible`` columns those with ``Rules.ignore_case``.
    """

    def compute_outcomes(ignore_case: bool, suffix: str) -> DataFrame:
        funnel = Funnel(spark, data_dir, replace(rules, ignore_case=ignore_case))
        row_counts_df = consolidation.count_rows_per_taxpayer(
            funnel.general_info, funnel.billing, funnel.balances
        )
        verdicts_df = selection.verdicts(
            funnel.tables.register,
            funnel.taxpayers,
            funnel.tables.contacts,
            funnel.rules,
            also=["valor_balance_2024"],
        )
        suffixed_cols = (
            f"{name}_{suffix}" for name in ("motivo", "ingreso", "balance", "filas")
        )
        outcomes_df = verdicts_df.join(row_counts_df, "numero_ruc", "left").fillna(
            {"filas": 0}
        )
        return outcomes_df.toDF("numero_ruc", *suffixed_cols)

    suffix_by_mode = {False: "exacto", True: "insensible"}
    sensitive_df, insensitive_df = run_concurrently(
        spark, [partial(compute_outcomes, *args) for args in suffix_by_mode.items()]
    )
    compared_cols = ("motivo", "filas", "ingreso", "balance")
    output_cols = (
        f"{name}_{suffix}"
        for name in compared_cols
        for suffix in suffix_by_mode.values()
    )
    return sensitive_df.join(insensitive_df, "numero_ruc").select(
        "numero_ruc", *output_cols
    )
