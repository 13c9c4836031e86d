"""Classify URLs by explicit rules, falling back to their host's empirical-Bayes reputation.

The bad-page rate is estimated top-down: globally, per suffix, per registered domain, per host.
Each level's beta prior is centred on its parent's posterior mean, with a strength fitted to that
level's between-group variance. A host with few labelled pages is therefore shrunk towards its
domain, while one with many stays close to its observed rate. When counts are rolled up, each
group's counts are discounted using the same strength, so that one very large host cannot dominate
its domain. Only DataFrame functions are used.

Edge cases: a null URL, or one without ``://``, has an empty host and path and the global
reputation. Null outcomes are ignored, and duplicate outcomes are all counted. A host without
outcomes inherits its nearest known ancestor's prior; with no outcomes at all, nothing is blocked by
reputation. Every row gets a verdict, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
)

from leadsieve.llm.columns import ascii_lower, rename_and_replace, unique_column_name
from leadsieve.operators.joins import lookup
from leadsieve.session import materialize

ALLOW, BLOCK = "allow", "block"
LEVELS = ("suffix", "domain", "site")
# Common two-label public suffixes; for any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk co.uk gov.uk org.uk com.au com.br com.cn com.ec gob.ec co.in co.jp com.mx co.nz co.za "
    "blogspot.com github.io"
).split()
# Bounds on the prior strength, as an equivalent number of labelled pages.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the host: from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def compute_host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute the reputation of each ``host`` in ``pages`` and ``outcomes`` (``url``, ``is_bad``).

    ``bad_rate`` is the posterior mean of the host's bad-page rate, and ``bad_rate_floor`` is its
    lower bound at the given confidence, using Wilson's approximation of the beta quantile.
    """
    is_bad = col("is_bad").cast("boolean")
    urls = outcomes.select("url", is_bad).unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    counts = urls.groupBy(extract_host(col("url")).alias("host")).agg(
        count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )
    hosts = materialize(counts.withColumns(_host_hierarchy(col("host"), suffixes)))
    groups, levels = hosts, []
    for depth in range(len(LEVELS), 0, -1):
        groups = materialize(_sum_label_counts(groups, LEVELS[:depth]))
        strength = _estimate_prior_strength(groups, LEVELS[: depth - 1])
        levels.append((groups, LEVELS[: depth - 1], strength))
        discount = (strength + 1) / (col("labelled") + strength)
        groups = groups.withColumns(
            {name: col(name) * discount for name in ("labelled", "bad")}
        )

    global_rate = (col("bad") + 1) / (col("labelled") + 2)
    posteriors = _sum_label_counts(groups, ()).withColumn("bad_rate", global_rate)
    for groups, parent_key, strength in reversed(levels):
        priors = posteriors.select(*parent_key, col("bad_rate").alias("prior"))
        weight = col("labelled") + strength
        rate = (col("bad") + strength * col("prior")) / weight
        posteriors = _join_parents(groups, priors, parent_key).withColumns(
            {"weight": weight, "bad_rate": rate}
        )

    lower_bound = _lower_bound(col("bad_rate"), col("weight"), confidence).alias(
        "bad_rate_floor"
    )
    sites = posteriors.select("site", "labelled", "bad_rate", lower_bound)
    return lookup(hosts.select("host", "site", "domain"), sites, "site").drop("site")


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    output: str = "judgement",
) -> DataFrame:
    """Add the struct column ``output`` to ``pages``, replacing any column of that name.

    The struct holds the ``host`` and ``path``, the longest matching ``rule`` (ties go to the first
    one listed), the ``verdict``, and the host's reputation. If no rule matches, a page is blocked
    when the lower bound of its host's bad-page rate exceeds ``max_bad_rate``.
    """
    temp_name = unique_column_name(pages, "judgement")
    host_stats = col(temp_name)
    host = host_stats["host"]
    path = extract_path(col("url"))
    rule_name = lit(None).cast("string")
    verdict = when(host_stats["bad_rate_floor"] > max_bad_rate, BLOCK).otherwise(ALLOW)
    if rules:
        sorted_rules = sorted(rules, key=lambda r: -len(r.name))
        matches = (
            when(r.fits(host, path), lit([r.name, r.verdict])) for r in sorted_rules
        )
        best_match = coalesce(*matches)
        rule_name = best_match[0]
        verdict = coalesce(best_match[1], verdict)

    reputation = compute_host_reputation(pages, outcomes, confidence)
    fields = {"host": host, "path": path, "rule": rule_name, "verdict": verdict}
    fields |= {column: host_stats[column] for column in reputation.columns}
    hosts = reputation.select(struct("*").alias(temp_name))
    classified = pages.join(hosts, extract_host(col("url")) == host, "left").withColumn(
        temp_name, struct(*(value.alias(field) for field, value in fields.items()))
    )
    return rename_and_replace(classified, temp_name, output)


def _host_hierarchy(host: Column, suffixes: Collection[str]) -> dict[str, Column]:
    """Derive ``site`` (host without user, port or trailing dot), registered domain and suffix."""
    site = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    is_ip_address = site.rlike(r"\A(\[.*\]|\d+(\.\d+){3})\z")

    def trailing_labels(num_labels: int) -> Column:
        result = substring_index(site, ".", -num_labels)
        for extra_labels in sorted({suffix.count(".") for suffix in suffixes}):
            has_known_suffix = substring_index(site, ".", -1 - extra_labels).isin(
                list(suffixes)
            )
            extended = substring_index(site, ".", -num_labels - extra_labels)
            result = when(has_known_suffix, extended).otherwise(result)
        return result

    return {
        "site": site,
        "domain": when(is_ip_address, site).otherwise(trailing_labels(2)),
        "suffix": when(is_ip_address, "[address]").otherwise(trailing_labels(1)),
    }


def _sum_label_counts(groups: DataFrame, key: Sequence[str]) -> DataFrame:
    return groups.groupBy(*key).agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    )


def _join_parents(
    groups: DataFrame, parents: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join each group to its parent's columns. With an empty key, all groups share one parent."""
    if key:
        return lookup(groups, parents, key)
    root_values = parents.first().asDict()
    return groups.withColumns(
        {name: lit(value).cast("double") for name, value in root_values.items()}
    )


def _estimate_prior_strength(groups: DataFrame, parent_key: Sequence[str]) -> float:
    """Estimate beta-binomial prior strength from sibling overdispersion (method of moments)."""
    parent_totals = _sum_label_counts(groups, parent_key).toDF(
        *parent_key, "family_pages", "family_bad"
    )
    num_pages = col("labelled")
    parent_rate = try_divide("family_bad", "family_pages")
    binomial_variance = (
        parent_rate * (1 - parent_rate) * (1 - num_pages / col("family_pages"))
    )
    excess = F.sum(
        (col("bad") - num_pages * parent_rate) ** 2 / num_pages - binomial_variance
    )
    siblings = _join_parents(groups.filter(num_pages > 0), parent_totals, parent_key)
    excess, max_excess = siblings.agg(
        excess, F.sum((num_pages - 1) * binomial_variance)
    ).first()
    if not max_excess:
        return MIN_STRENGTH
    correlation = max(excess / max_excess, 1 / (MAX_STRENGTH + 1))
    return max(1 / correlation - 1, MIN_STRENGTH)


def _lower_bound(rate: Column, weight: Column, confidence: float) -> Column:
    z = NormalDist().inv_cdf(confidence)
    margin = z * sqrt(rate * (1 - rate) * weight + z**2 / 4)
    return (rate * weight + z**2 / 2 - margin) / (weight + z**2)
