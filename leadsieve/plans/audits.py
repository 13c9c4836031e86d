"""Data quality jobs for the input tables and the output bases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from leadsieve.operators import audits, consolidation, extraction, sketches
from leadsieve.operators.establishments import compute_uncorrected_incomes
from leadsieve.operators.scoring import COPIES
from leadsieve.operators.selection import is_person, is_small_business
from leadsieve.operators.summaries import stratified_sample
from leadsieve.plans.build import BaseBuild
from leadsieve.plans.funnel import Funnel, open_funnel
from leadsieve.plans.stages import (
    CONSOLIDATED,
    FILTERED,
    PROCESSED,
    BuildStamp,
    read_base,
)
from leadsieve.rules import DEFAULT_RULES, Rules
from leadsieve.session import run_concurrently, materialize, resolve_output_folder
from leadsieve.sources.location import Location
from leadsieve.sources.tables import Tables


def check_stored_bases(
    folder: Location, activities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the integrity checks on the bases in a folder, failing fast on a schema mismatch."""
    billing_rows, _ = consolidation.split_consolidated(read_base(folder, CONSOLIDATED))
    processed = read_base(folder, PROCESSED)
    segment = read_base(folder, FILTERED)
    return audits.run_integrity_checks(
        processed, compute_uncorrected_incomes(billing_rows), segment, activities, rules
    )


def check_build(folder: Location) -> DataFrame:
    """Run ``check_stored_bases`` with the stored build's own activity dimension and rules."""
    stamp = BuildStamp.read(folder)
    if stamp is None:
        raise FileNotFoundError(f"there is no build in {folder.path}")
    stamp.require(folder, CONSOLIDATED, PROCESSED, FILTERED)
    return check_stored_bases(
        folder, Tables(folder.spark, stamp.data_dir).activities, stamp.rules
    )


def quality_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the violations of each integrity rule in the bases stored in ``out_dir``.

    An existing build is left unchanged and validated against its own rules; otherwise the bases
    are built first. Returns one row per rule, pass or fail, so one failure doesn't mask another.
    Raises ``SchemaMismatch`` if a base's columns differ from its declared schema.
    """
    build = BaseBuild(spark, data_dir, out_dir, rules)
    if BuildStamp.read(build.folder):
        return check_build(build.folder)
    build.run(until=FILTERED)
    return check_stored_bases(build.folder, build.funnel.tables.activities, rules)


def reconcile_income(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each establishment's estimated income with its reported income.

    ``estado`` indicates whether they match or the estimate is corrected, median-imputed or
    missing. ``descuadre`` is a discrepancy that no rule explains, which indicates a defect.
    """
    return audits.explain_income_differences(
        open_funnel(spark, data_dir, rules).establishments
    )


def lost_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find small-business establishments with no matching natural person in the segment.

    They belong to companies, or to taxpayers that inherited their class from another establishment.
    Reports the row counts before and after filtering.
    """
    funnel = open_funnel(spark, data_dir, rules)
    persons = materialize(
        funnel.segment.filter(is_person()).select("numero_ruc", "tipo_contribuyente")
    )
    missing = audits.find_missing_small_businesses(funnel.scored, persons)
    count_actions = [
        funnel.scored.filter(is_small_business()).count,
        persons.count,
        missing.count,
    ]
    metric_names = (
        "establecimientos_rimpe",
        "personas_naturales_filtradas",
        "perdidos",
    )
    metrics = dict(
        zip(metric_names, run_concurrently(spark, count_actions), strict=True)
    )
    resolve_output_folder(spark, out_dir).report("registros_perdidos", **metrics)
    return missing


def unclassified_activities(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List unclassified activity descriptions with the business volume of each.

    Descriptions are matched exactly, as in the lookup, so each spelling variant needs its own entry.
    """
    funnel = open_funnel(spark, data_dir, rules)
    return audits.find_unclassified_activities(
        funnel.establishments, funnel.tables.activities
    )


def join_key_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate join keys that make consolidation count a month more than once.

    ``versiones`` is 1 for exact duplicates and greater than 1 for conflicting source rows.
    """
    funnel = Funnel(spark, data_dir, rules)
    return audits.find_fanout_keys(funnel.general_info, funnel.billing, funnel.balances)


def orphan_billing(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the billing rows excluded from establishment scoring, with the reason for each.

    Consolidation silently drops these rows because their key is null or unregistered, their
    taxpayer is suspended, or they have no establishment id.
    """
    funnel = Funnel(spark, data_dir, rules)
    return audits.find_orphan_billing(
        funnel.billing, funnel.tables.register, rules.ignore_case
    )


def moved_establishments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find reassigned establishment ids, whose income is all attributed to their first owner.

    Returns one row per id and site it has billed under, with the months and amount billed.
    """
    return audits.find_multi_site_ids(Funnel(spark, data_dir, rules).billing)


def key_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed, duplicate and unmatched entries in each key list.

    Keyed extracts skip these entries, so run this audit first. ``sin_filas`` counts the keys
    missing from the column that the list's extract filters on. ``desconocidas`` counts those not
    found in any table as a key of that type, which are probably typos.
    """
    tables = Tables(spark, data_dir)
    taxpayer_ids = [
        table.select("numero_ruc") for table in (tables.cadastre, tables.billing)
    ]
    taxpayer_ids += [
        tables.payroll.select("ruc_empleador"),
        tables.balances.select("ruc"),
    ]
    taxpayer_ids += [
        tables.invoices.select("ruc_vendedor"),
        tables.register.select("numero_ruc"),
    ]
    taxpayer_ids = materialize(reduce(DataFrame.union, taxpayer_ids).distinct())
    establishment_ids = [
        table.select("id_establecimiento")
        for table in (tables.billing, tables.invoices)
    ]
    extract_keys = {
        "representantes": tables.payroll.select("ruc_empleador"),
        "ventas": extraction.filter_billing_by_months(tables.billing).select(
            "numero_ruc"
        ),
        "establecimientos": extraction.filter_invoices_by_source_month(
            tables.invoices
        ).select("id_establecimiento"),
    }
    known_keys = dict(
        zip(
            extract_keys,
            [taxpayer_ids, taxpayer_ids, DataFrame.union(*establishment_ids)],
        )
    )
    return audits.profile_key_lists(tables.key_lists, extract_keys, known_keys)


def representative_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each taxpayer's representative as declared, derived, unusable or unknown.

    A natural person with no declared representative represents themselves. A passport number can't
    be used as a personal id.
    """
    funnel = Funnel(spark, data_dir)
    return consolidation.get_representative_sources(
        funnel.general_info, funnel.representatives
    )


def register_vs_cadastre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the register and the cadastre for missing taxpayers and conflicting attributes.

    An attribute matches if any row in one source has the same value as any row in the other,
    ignoring case and padding.
    """
    tables = Tables(spark, data_dir)
    return audits.compare_registers(tables.register, tables.cadastre)


def review_sample(
    spark: SparkSession,
    data_dir: str,
    per_level: int = 25,
    seed: int = 0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sample up to ``per_level`` establishments from each precision level for manual review.

    The same ``seed`` gives the same sample. ``peso`` is the sampling weight, used to extrapolate
    findings to all establishments.
    """
    candidates = open_funnel(spark, data_dir, rules).establishments.select(
        "id_establecimiento", "numero_ruc", "precision", "ingreso_estimado"
    )
    return stratified_sample(
        candidates, "precision", "id_establecimiento", per_level, seed
    )


def approx_register_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and distinct values for every column of the raw register in one pass.

    Null and empty string counts are exact; distinct counts have an error of about 1%.
    """
    return sketches.profile_columns(Tables(spark, data_dir).register)


def approx_activity_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the p10, p50 and p90 monthly amounts per activity and overall.

    Each quantile is an observed amount with a rank error within 1%. Row counts are exact.
    """
    funnel = open_funnel(spark, data_dir, rules)
    activity_col = "actividad_economica"
    billing = consolidation.filter_identified_billing(funnel.billing)
    # A site's amounts count toward every activity it is registered with, so build the sketches
    # before the join fans out the rows.
    site_sketches = sketches.sketch_values(
        billing, consolidation.SITE_KEY, "total_facturas"
    )
    weighted = consolidation.with_copy_counts(
        site_sketches, funnel.general_info, funnel.balances, [activity_col]
    )
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return sketches.compute_sketch_quantiles(weighted, activity_col, COPIES, quantiles)
