"""Configurable business rules for the lead base, with their defaults."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import astuple, dataclass
from typing import Any

# Values as they appear in the taxpayer register and the financial statements.
NATURAL_PERSON = "PERSONA NATURAL"
COMPANY = "SOCIEDAD"
SMALL_BUSINESS_REGIME = "RIMPE"
LOWEST_TIER = "NEGOCIO POPULAR"
SUSPENDED = "SUSPENDIDO"
REVENUE_ACCOUNT = "CUENTA_401"

# Activity groups that are of no commercial interest.
EXCLUDED_GROUPS = (
    "CONSTRUCCION",
    "SERVICIOS PROFESIONALES Y CIENTIFICOS",
    "ACTIVIDADES INMOBILIARIAS",
    "ASOCIACIONES Y ORGANIZACIONES",
    "ELECTRICIDAD, GAS Y AGUA",
    "ADMINISTRACION PUBLICA",
    "SERVICIOS ADMINISTRATIVOS Y DE APOYO",
    "ALQUILER DE BIENES",
    "MINERIA Y EXTRACCION",
    "GESTION DE RESIDUOS",
    "SERVICIOS PERSONALES",
    "SERVICIOS HOSPITALARIOS",
)

# Articles, legal entity suffixes and address terms, which do not distinguish a trade name.
NAME_STOP_WORDS = tuple(
    "DE LA EL LOS LAS DEL EN SAN SANTA MI SA CIA LTDA II III AV CALLE VIA KM NO NRO".split()
)


def _month_ordinal(label: str) -> int:
    if not re.fullmatch(r"[0-9]{4}/(0[1-9]|1[0-2])", label):
        raise ValueError(f"a month is written YYYY/MM, not {label!r}")
    return int(label[:4]) * 12 + int(label[5:]) - 1


def _label(ordinal: int) -> str:
    return f"{ordinal // 12:04d}/{ordinal % 12 + 1:02d}"


@dataclass(frozen=True)
class Months:
    """An inclusive range of calendar months in ``YYYY/MM`` format."""

    first: str
    last: str

    def __post_init__(self) -> None:
        if _month_ordinal(self.last) < _month_ordinal(self.first):
            raise ValueError(f"{self.first} to {self.last} holds no month")

    def __len__(self) -> int:
        return len(self.labels)

    @property
    def labels(self) -> list[str]:
        """All month labels in the range, in chronological order."""
        return [
            _label(month)
            for month in range(
                _month_ordinal(self.first), _month_ordinal(self.last) + 1
            )
        ]

    def shifted(self, offset: int) -> Months:
        """Return this range shifted forward by ``offset`` months."""
        return Months(
            _label(_month_ordinal(self.first) + offset),
            _label(_month_ordinal(self.last) + offset),
        )


@dataclass(frozen=True)
class IncomeBand:
    """A target company size, defined by an inclusive income range in dollars."""

    name: str
    low: int
    high: int


BILLING_MONTHS = Months("2025/01", "2026/02")
INVOICE_MONTHS = Months("2025/01", "2025/12")
INCOME_BANDS = (
    IncomeBand("pequena", 500_000, 990_000),
    IncomeBand("mediana", 1_000_000, 5_000_000),
)


@dataclass(frozen=True)
class Rules:
    """Configuration for lead scoring and selection.

    Attributes:
        months: the billing months to include; a complete history has one row for each.
        tolerance: the maximum deviation of stable values, as a fraction of their mean.
        income_bands: the company sizes that belong to the commercial segment.
        excluded_groups: activity groups dropped from the presented base.
        stop_words: words ignored when deriving a trade name.
        name_words: the maximum number of words in a derived trade name.
        ignore_case: whether the taxpayer status and revenue account filters are case-insensitive
            for A-Z, matching the default behavior of a MySQL source.
    """

    months: Months = BILLING_MONTHS
    tolerance: float = 0.2
    income_bands: tuple[IncomeBand, ...] = INCOME_BANDS
    excluded_groups: tuple[str, ...] = EXCLUDED_GROUPS
    stop_words: tuple[str, ...] = NAME_STOP_WORDS
    name_words: int = 3
    ignore_case: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.tolerance < 1:
            raise ValueError(
                f"the tolerance lies between 0 and 1, not at {self.tolerance}"
            )
        if not self.income_bands:
            raise ValueError("at least one income band is needed")
        # Normalize lists to tuples so equality checks against a stored build's rules work.
        for name in ("income_bands", "excluded_groups", "stop_words"):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    @classmethod
    def from_json(cls, config: Mapping[str, Any]) -> Rules:
        """Load rules from parsed JSON: months as ``[first, last]``, bands as ``[name, low, high]``."""
        fields = dict(config)
        if "months" in fields:
            fields["months"] = Months(*fields["months"])
        if "income_bands" in fields:
            fields["income_bands"] = [
                IncomeBand(*band) for band in fields["income_bands"]
            ]
        return cls(**fields)

    def to_json(self) -> dict[str, Any]:
        """Return a JSON-serializable dict in the format ``from_json`` accepts."""
        return dict(zip(vars(self), astuple(self), strict=True))


DEFAULT_RULES = Rules()
