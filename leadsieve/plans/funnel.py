"""The end-to-end pipeline from raw tables to leads, as DataFrames that are computed on demand."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from leadsieve import schemas
from leadsieve.operators import consolidation, extraction, selection
from leadsieve.operators.establishments import (
    impute_incomes,
    compute_uncorrected_incomes,
    score_establishments,
)
from leadsieve.operators.taxpayers import roll_up_to_taxpayers
from leadsieve.plans import stages
from leadsieve.rules import DEFAULT_RULES, Rules
from leadsieve.session import materialize
from leadsieve.sources.location import Location
from leadsieve.sources.tables import Tables

REPRESENTATIVES_LIST = "representantes"
# The source tables of the consolidated base, by their ``Tables`` attribute names.
EXTRACTED_TABLES = ("register", "billing", "balances", "payroll", "key_lists")


class Funnel:
    """The stages of the lead base for one folder of raw tables and one set of rules.

    This is the fast path used by reports: it never builds the full consolidated base and writes
    no stage outputs. Use ``leadsieve.plans.build.BaseBuild`` to write every stage.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.tables = Tables(spark, data_dir)
        self.rules = rules

    @cached_property
    def general_info(self) -> DataFrame:
        """The register rows of taxpayers that aren't suspended."""
        return extraction.general_info(self.tables.register, self.rules.ignore_case)

    @cached_property
    def billing(self) -> DataFrame:
        """The billing rows in the analysis period."""
        return extraction.filter_billing_by_months(
            self.tables.billing, self.rules.months
        )

    @cached_property
    def balances(self) -> DataFrame:
        """The revenue rows of the financial statements."""
        return extraction.filter_revenue_accounts(
            self.tables.balances, self.rules.ignore_case
        )

    @cached_property
    def representatives(self) -> DataFrame:
        """The legal representatives of the employers in the key list."""
        keys_df = self.tables.keys(REPRESENTATIVES_LIST)
        return extraction.get_representatives_by_keys(
            self.tables.register, self.tables.payroll, keys_df
        )

    @cached_property
    def extracts(self) -> consolidation.Extracts:
        """The input extracts of the consolidated base."""
        return consolidation.Extracts(
            self.general_info, self.billing, self.balances, self.representatives
        )

    @cached_property
    def billed_rows(self) -> DataFrame:
        """The consolidated rows with an establishment id, as weighted billing rows."""
        return consolidation.billed_rows(self.general_info, self.billing, self.balances)

    @cached_property
    def histories(self) -> DataFrame:
        """The ``billed_rows``, materialized because scoring reads them more than once."""
        return materialize(self.billed_rows)

    @cached_property
    def scored(self) -> DataFrame:
        """The attributes, scores and ``ingreso_reportado`` of each establishment with billing."""
        self.tables.open(*EXTRACTED_TABLES)
        profiles_df = consolidation.build_site_profiles(
            self.general_info, self.histories
        )
        return materialize(
            score_establishments(self.histories, profiles_df, self.rules)
        )

    @cached_property
    def establishments(self) -> DataFrame:
        """The ``scored`` establishments, with income imputed for unusable histories."""
        return impute_incomes(self.scored, self.rules)

    @cached_property
    def processed(self) -> DataFrame:
        """The processed base: the ``establishments`` with their representative and revenue."""
        enriched_df = consolidation.with_taxpayer_details(
            self.establishments, self.extracts
        )
        return enriched_df.select(schemas.PROCESSED_BASE.names)

    @cached_property
    def taxpayers(self) -> DataFrame:
        """All taxpayers with billing records."""
        totals_df = roll_up_to_taxpayers(
            self.establishments, self.tables.activities, self.rules
        )
        enriched_df = consolidation.with_taxpayer_details(
            totals_df, self.extracts, one_row_each=True
        )
        return enriched_df.select(schemas.TAXPAYER_BASE.names)

    @cached_property
    def segment(self) -> DataFrame:
        """The filtered base: the taxpayers in the commercial segment."""
        return selection.filter_commercial_segment(self.taxpayers, self.rules)

    @cached_property
    def presented(self) -> DataFrame:
        """The presented base: the segment without the excluded activity groups."""
        return selection.to_leads(self.segment, self.rules)

    @cached_property
    def leads(self) -> DataFrame:
        """The final base: the presented taxpayers who can be contacted."""
        return selection.filter_contactable(self.presented, self.tables.contacts)

    @cached_property
    def verdicts(self) -> DataFrame:
        """Every registered taxpayer with the filter that dropped it, if any."""
        return selection.verdicts(
            self.tables.register, self.taxpayers, self.tables.contacts, self.rules
        )


class StoredFunnel(Funnel):
    """A funnel that reads its stages from a build's output folder to avoid rescoring histories."""

    def __init__(self, folder: Location, stamp: stages.BuildStamp) -> None:
        super().__init__(folder.spark, stamp.data_dir, stamp.rules)
        self.folder = folder
        self.stamp = stamp

    @cached_property
    def extracts(self) -> consolidation.Extracts:
        backup_folder = Location(self.folder.spark, self.stamp.backups_dir)
        return stages.read_extracts(backup_folder, self.rules.months)

    @cached_property
    def general_info(self) -> DataFrame:
        return self.extracts.general_info

    @cached_property
    def billing(self) -> DataFrame:
        return self.extracts.billing

    @cached_property
    def balances(self) -> DataFrame:
        return self.extracts.balances

    @cached_property
    def representatives(self) -> DataFrame:
        return self.extracts.representatives

    @cached_property
    def histories(self) -> DataFrame:
        histories_df, _ = consolidation.split_consolidated(
            self._stage(stages.CONSOLIDATED)
        )
        return histories_df

    @cached_property
    def scored(self) -> DataFrame:
        unimputed_income = when(col("precision") > 0, col("ingreso_estimado"))
        return self.establishments.withColumn("ingreso_estimado", unimputed_income)

    @cached_property
    def establishments(self) -> DataFrame:
        reported_df = compute_uncorrected_incomes(self.histories).select(
            "id_establecimiento", "ingreso_reportado"
        )
        return self.processed.join(reported_df, "id_establecimiento", "left")

    @cached_property
    def processed(self) -> DataFrame:
        return self._stage(stages.PROCESSED)

    @cached_property
    def taxpayers(self) -> DataFrame:
        return roll_up_to_taxpayers(self.processed, self.tables.activities, self.rules)

    @cached_property
    def segment(self) -> DataFrame:
        return self._stage(stages.FILTERED)

    @cached_property
    def presented(self) -> DataFrame:
        return self._stage(stages.PRESENTED)

    @cached_property
    def leads(self) -> DataFrame:
        return self._stage(stages.CONTACTABLE)

    def _stage(self, stage: str) -> DataFrame:
        self.stamp.require(self.folder, stage)
        return stages.read_base(self.folder, stage)


def open_funnel(spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES) -> Funnel:
    """Return the funnel for a folder that contains either raw tables or build output.

    Raises:
        ValueError: if the folder contains only build output that was created with different rules.
    """
    funnel = Funnel(spark, path, rules)
    folder = funnel.tables.folder
    stamp = stages.BuildStamp.read(folder)
    if stamp is None or folder.names("*.parquet"):
        return funnel
    if stamp.rules != rules:
        raise ValueError(
            f"the build in {path} was made under other rules: {stamp.rules}"
        )
    return StoredFunnel(folder, stamp)
