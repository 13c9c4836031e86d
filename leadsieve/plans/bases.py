"""Jobs that write the bases, from the consolidated base to the final leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsieve.operators import selection
from leadsieve.plans.build import BaseBuild, write_filtered_base, write_processed_base
from leadsieve.plans.funnel import REPRESENTATIVES_LIST, Funnel, open_funnel
from leadsieve.plans.stages import CONSOLIDATED, CONTACTABLE, PRESENTED, PREVIEW, STAGES
from leadsieve.rules import DEFAULT_RULES, Rules
from leadsieve.session import materialize, resolve_output_folder
from leadsieve.sources.key_lists import write_key_file


def consolidated_base(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Back up register, billing, balances and representatives, and join them into one base.

    The grain is establishment and billing month; an establishment with no billing has one row with
    a null id. Duplicate join keys in any input cause fan-out; use ``join_key_audit`` to find them.
    """
    return BaseBuild(spark, data_dir, out_dir, rules).run(until=CONSOLIDATED)


def processed_base(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write one row per billing establishment with its precision level and estimated income.

    When the billing history is unusable, income is imputed with the activity median to avoid
    underestimating the taxpayer's size. Reports the number of imputed rows.
    """
    return write_processed_base(
        Funnel(spark, data_dir, rules).processed, resolve_output_folder(spark, out_dir)
    )


def taxpayer_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll establishments up to taxpayers, with trade name and activity group, without filtering.

    The sales team targets taxpayers rather than establishments. Incomes and invoice counts are
    summed, tickets are averaged, and precision is the mean establishment level rounded down.
    """
    return open_funnel(spark, data_dir, rules).taxpayers


def filtered_base(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the commercial segment: small-business persons and companies in an income band.

    The bands come from ``rules.income_bands`` and don't apply to persons. Reports the number of
    taxpayers kept and dropped.
    """
    funnel = Funnel(spark, data_dir, rules)
    folder = resolve_output_folder(spark, out_dir)
    return write_filtered_base(funnel.taxpayers, folder, rules)


def presented_base(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the segment in the presentation schema, without the excluded activity groups.

    The groups come from ``rules.excluded_groups``. Taxpayers with an unclassified activity are
    kept, since they aren't known to belong to an excluded group.
    """
    presented = Funnel(spark, data_dir, rules).presented
    return (resolve_output_folder(spark, out_dir) / PRESENTED).store(presented)


def presented_key_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the presented taxpayers as the key list for the next representatives extract.

    ``en_lista`` is false for taxpayers missing from the current list, whose representatives have
    therefore not been looked up yet.
    """
    funnel = open_funnel(spark, data_dir, rules)
    listed_keys = funnel.tables.keys(REPRESENTATIVES_LIST)
    keys = materialize(
        selection.mark_listed(funnel.presented.select("numero_ruc"), listed_keys)
    )
    target = resolve_output_folder(spark, out_dir) / f"{REPRESENTATIVES_LIST}.psv"
    write_key_file(keys, "numero_ruc", target)
    return keys


def contactable_base(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the main job: build and write every base from the raw tables and return the final leads.

    Natural persons are always contactable through their personal id. Companies are kept only if
    they are in the contact list. Use ``BaseBuild`` directly to resume a build or start from backups.
    """
    return BaseBuild(spark, data_dir, out_dir, rules).run(until=CONTACTABLE)


def contact_preview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write each final lead's taxpayer id and representative for contact enrichment.

    Companies with an unknown representative are still included.
    """
    funnel = Funnel(spark, data_dir, rules)
    leads = selection.filter_contactable(
        selection.drop_excluded_groups(funnel.segment, rules), funnel.tables.contacts
    )
    return (resolve_output_folder(spark, out_dir) / PREVIEW).store(
        leads.select(STAGES[PREVIEW].names)
    )
