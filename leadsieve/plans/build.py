"""The main pipeline from raw tables to final leads. Each stage is written so builds can resume."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from leadsieve.operators import consolidation, selection
from leadsieve.operators.establishments import impute_incomes, score_establishments
from leadsieve.operators.taxpayers import roll_up_to_taxpayers
from leadsieve.plans.funnel import EXTRACTED_TABLES, Funnel
from leadsieve.plans.stages import (
    CONSOLIDATED,
    CONTACTABLE,
    FILTERED,
    PRESENTED,
    PREVIEW,
    PROCESSED,
    STAGES,
    BuildStamp,
    read_base,
    read_extracts,
    write_extracts,
)
from leadsieve.rules import DEFAULT_RULES, Rules
from leadsieve.session import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)
from leadsieve.sources.location import Location


class BaseBuild:
    """Builds the stages in order into one folder, each from the stored output of upstream stages.

    Args:
        data_dir: the folder of raw tables.
        out_dir: the output folder for the stages; defaults to a new folder under the shared one.
        backups_dir: existing extracts to start from, such as those fetched from a database. If
            omitted, extracts are created from the raw tables and written to ``out_dir/backups``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        rules: Rules = DEFAULT_RULES,
        backups_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = resolve_output_folder(spark, out_dir)
        self.backups = (
            Location(spark, backups_dir) if backups_dir else self.folder / "backups"
        )
        self.funnel = Funnel(spark, data_dir, rules)
        self.rules = rules
        self.reused: list[str] = []
        self._makes_extracts = not backups_dir
        self._written: dict[str, DataFrame] = {}

    def run(self, until: str = PREVIEW, resume: bool = False) -> DataFrame:
        """Build all stages up to and including ``until`` and return that stage's output.

        With ``resume``, continue an interrupted build that used the same tables and rules.
        """
        builders = {
            CONSOLIDATED: self._consolidate,
            PROCESSED: self._process,
            FILTERED: self._filter,
            PRESENTED: self._present,
            CONTACTABLE: self._keep_contactable,
            PREVIEW: self._preview,
        }
        stages = _stages_until(until)
        self._check_inputs(stages)
        stamp = self._begin(resume)
        self.reused, self._written = [], {}
        for stage in stages:
            if not self._written and BuildStamp.read(self.folder / stage) == stamp:
                self.reused.append(stage)
            else:
                self._written[stage] = builders[stage]()
                stamp.write(self.folder / stage)
        return self.read(until)

    def read(self, stage: str) -> DataFrame:
        """Read a stage's stored output."""
        if stage in self._written:
            return self._written[stage]
        return read_base(self.folder, stage)

    def inventory(self, until: str = PREVIEW) -> DataFrame:
        """Return each stored stage's row and column counts, and whether the last run reused it."""

        def describe_stage(position: int, stage: str) -> tuple:
            stored_df = read_base(self.folder, stage)
            return (
                position,
                stage,
                stored_df.count(),
                len(stored_df.columns),
                stage in self.reused,
            )

        stages = enumerate(_stages_until(until), start=1)
        rows = run_concurrently(
            self.spark, [partial(describe_stage, *stage) for stage in stages]
        )
        schema = (
            "orden int, base string, filas bigint, columnas int, reutilizada boolean"
        )
        return create_small_dataframe(self.spark, rows, schema)

    def _check_inputs(self, stages: list[str]) -> None:
        inputs = {
            CONSOLIDATED: EXTRACTED_TABLES if self._makes_extracts else (),
            FILTERED: ("activities",),
            CONTACTABLE: ("contacts",),
        }
        self.funnel.tables.open(
            *[table for stage in stages for table in inputs.get(stage, ())]
        )

    def _begin(self, resume: bool) -> BuildStamp:
        stamp = BuildStamp(self.funnel.tables.folder.uri, self.backups.uri, self.rules)
        previous_stamp = BuildStamp.read(self.folder) if resume else None
        if previous_stamp and previous_stamp == replace(
            stamp, build_id=previous_stamp.build_id
        ):
            return previous_stamp
        stamp.write(self.folder)
        return stamp

    def _consolidate(self) -> DataFrame:
        if self._makes_extracts:
            write_extracts(self.funnel.extracts, self.backups)
        extracts = read_extracts(self.backups, self.rules.months)
        stored_df, malformed_count = _write_and_count(
            self.folder / CONSOLIDATED,
            consolidation.consolidate(extracts),
            consolidation.find_malformed_representatives(extracts.representatives),
        )
        self.folder.report(CONSOLIDATED, cedulas_no_numericas=malformed_count)
        return stored_df

    def _process(self) -> DataFrame:
        billing_rows, profiles = consolidation.split_consolidated(
            self.read(CONSOLIDATED)
        )
        scored = materialize(score_establishments(billing_rows, profiles, self.rules))
        return write_processed_base(impute_incomes(scored, self.rules), self.folder)

    def _filter(self) -> DataFrame:
        taxpayers = roll_up_to_taxpayers(
            self.read(PROCESSED), self.funnel.tables.activities, self.rules
        )
        return write_filtered_base(taxpayers, self.folder, self.rules)

    def _present(self) -> DataFrame:
        return (self.folder / PRESENTED).store(
            selection.to_leads(self.read(FILTERED), self.rules)
        )

    def _keep_contactable(self) -> DataFrame:
        contacts = self.funnel.tables.contacts
        stored_df, invalid_key_count = _write_and_count(
            self.folder / CONTACTABLE,
            selection.filter_contactable(self.read(PRESENTED), contacts),
            contacts.filter(selection.contact_key().isNull()),
        )
        self.folder.report(CONTACTABLE, contactos_sin_clave_numerica=invalid_key_count)
        return stored_df

    def _preview(self) -> DataFrame:
        preview = selection.get_lead_representatives(
            self.read(CONTACTABLE), self.read(FILTERED)
        )
        return (self.folder / PREVIEW).store(preview)


def write_processed_base(establishments: DataFrame, folder: Location) -> DataFrame:
    """Write the processed base and report the number of median-imputed incomes."""
    is_imputed = (col("precision") == 0) & isnotnull("ingreso_estimado")
    processed = establishments.select(STAGES[PROCESSED].names)
    stored_df, imputed_count = (folder / PROCESSED).store_counting(
        processed, is_imputed
    )
    folder.report(PROCESSED, ingresos_imputados=imputed_count)
    return stored_df


def write_filtered_base(
    taxpayers: DataFrame, folder: Location, rules: Rules
) -> DataFrame:
    """Write the commercial segment and report the number of taxpayers kept and dropped."""
    input_metrics = Observation()
    observed_df = taxpayers.observe(input_metrics, F.count("*").alias("rows"))
    stored_df, kept_count = (folder / FILTERED).store_counting(
        selection.filter_commercial_segment(observed_df, rules)
    )
    folder.report(
        FILTERED,
        rucs_conservados=kept_count,
        rucs_descartados=input_metrics.get["rows"] - kept_count,
    )
    return stored_df


def _write_and_count(
    target: Location, df_to_write: DataFrame, df_to_count: DataFrame
) -> tuple[DataFrame, int]:
    """Write ``df_to_write`` and concurrently count ``df_to_count`` for the stage's report."""
    stored_df, count = run_concurrently(
        target.spark, [partial(target.store, df_to_write), df_to_count.count]
    )
    return stored_df, count


def _stages_until(last_stage: str) -> list[str]:
    return list(STAGES)[: list(STAGES).index(last_stage) + 1]
