"""Persisted build artifacts: extracts, stage outputs and the stamp that identifies their build."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from leadsieve import schemas
from leadsieve.functions.months import in_months
from leadsieve.operators.consolidation import Extracts
from leadsieve.rules import BILLING_MONTHS, Months, Rules
from leadsieve.session import run_concurrently
from leadsieve.sources.backups import (
    label_by_month,
    read_extract,
    read_months,
    store_extract,
)
from leadsieve.sources.location import Location

CONSOLIDATED = "base_consolidada"
PROCESSED = "base_procesada"
FILTERED = "base_filtrada"
PRESENTED = "base_presentar"
CONTACTABLE = "base_presentar_contactabilidad"
PREVIEW = "previa_contactabilidad"

# Persisted stages and their schemas, in build order.
STAGES = {
    CONSOLIDATED: schemas.CONSOLIDATED_BASE,
    PROCESSED: schemas.PROCESSED_BASE,
    FILTERED: schemas.TAXPAYER_BASE,
    PRESENTED: schemas.LEAD_BASE,
    CONTACTABLE: schemas.LEAD_BASE,
    PREVIEW: schemas.CONTACT_PREVIEW,
}

_STAMP_FILE = "_CONSTRUCCION"


@dataclass(frozen=True)
class BuildStamp:
    """Metadata that identifies a build and records its inputs and rules.

    A build writes its stamp to the build directory on startup and to each stage on completion.
    A stage is valid only if its stamp matches the directory's, so partial writes and stale output
    from earlier builds are never treated as complete.
    """

    data_dir: str
    backups_dir: str
    rules: Rules
    build_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def read(cls, folder: Location) -> BuildStamp | None:
        """Read the stamp in ``folder``; return None if it is missing or only partially written."""
        try:
            fields = json.loads((folder / _STAMP_FILE).read_text())
        except (FileNotFoundError, json.JSONDecodeError):
            return None
        return cls(**{**fields, "rules": Rules.from_json(fields["rules"])})

    def write(self, folder: Location) -> None:
        """Write this stamp to ``folder`` as JSON."""
        (folder / _STAMP_FILE).write_text(
            json.dumps({**vars(self), "rules": self.rules.to_json()})
        )

    def require(self, folder: Location, *stages: str) -> None:
        """Raise ``FileNotFoundError`` unless this build wrote all of ``stages`` in ``folder``."""
        for stage in stages:
            if BuildStamp.read(folder / stage) != self:
                raise FileNotFoundError(
                    f"the build in {folder.path} has not written {stage}"
                )


def read_base(folder: Location, stage: str) -> DataFrame:
    """Read a stage, validating that it is complete and has exactly its declared columns."""
    return (folder / stage).read(STAGES[stage])


def write_extracts(extracts: Extracts, backups: Location) -> None:
    """Back up the four inputs of the consolidated base concurrently."""
    datasets = {
        "informacion_general": extracts.general_info,
        "facturacion": label_by_month(extracts.billing),
        "balances": extracts.balances,
        "cedula_representantes": extracts.representatives,
    }
    write_jobs = [
        partial(store_extract, df, backups / name) for name, df in datasets.items()
    ]
    run_concurrently(backups.spark, write_jobs)


def read_extracts(backups: Location, months: Months = BILLING_MONTHS) -> Extracts:
    """Read the four extracts by name, raising if an extract or a required column is missing.

    Billing outside ``months`` is filtered out, since it would overstate history completeness.
    """
    balance_types = schemas.get_column_types(
        schemas.BALANCES, "ruc", "nombre", "descripcion_rama", "valor"
    )
    read = partial(read_extract, backups)
    read_jobs = [
        partial(read, "informacion_general", schemas.GENERAL_INFO, "numero_ruc"),
        partial(read_months, backups, "facturacion"),
        partial(read, "balances", schemas.schema_of(**balance_types), "ruc"),
        partial(read, "cedula_representantes", schemas.REPRESENTATIVES, "numero_ruc"),
    ]
    general_info, billing, balances, representatives = run_concurrently(
        backups.spark, read_jobs
    )
    return Extracts(
        general_info, billing.filter(in_months(months)), balances, representatives
    )
