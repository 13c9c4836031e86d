"""Tests for URL rule precedence and reputation shrinkage towards the domain. Hosts are synthetic."""

import re

import numpy as np
import pytest

from leadsieve.llm import jobs
from leadsieve.llm.urls import compute_host_reputation, classify_urls
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    TABLE_SCHEMAS,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows, get_sample_dir

LABELLED_PAGES_SCHEMA = "url string, is_bad boolean"
CASES = [
    (
        "ftp://WWW.Example.com/en/1?q#f",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.com/en/x", "example.com", "/en/x", "example.com/en/", "block"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://m.example.com/EN/", "m.example.com", "/EN/", "com/", "allow"),
    ("http://example.com?u=http://x.net/es/", "example.com", "", None, "allow"),
    ("x://É.net/fr/a\nb", "É.net", "/fr/a\nb", "net/fr/", "block"),
    ("://net/es/" + "x" * 100_000, "net", "/es/" + "x" * 100_000, "net/es/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_labelled_pages_df(spark, host_counts):
    """Build labelled pages from a mapping of host to (bad page count, total page count)."""
    rows = [
        (f"http://{host}/", n < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for n in range(n_pages)
    ]
    return make_df(spark, LABELLED_PAGES_SCHEMA, rows)


def make_pages_df(spark, urls):
    return make_df(spark, "page_id bigint, url string", enumerate(urls))


def test_url_rules_give_expected_verdicts(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [case[0] for case in CASES])
    )
    classified_df = classify_urls(
        pages_df, make_labelled_pages_df(spark, {}), jobs.URL_RULES, output="own"
    )
    assert [
        row[1:6]
        for row in collect_sorted_rows(classified_df.select("page_id", "url", "own.*"))
    ] == CASES
    assert set(collect_sorted_rows(classified_df, *CONFLICTING_COLUMNS)) == {
        tuple(CONFLICTING_COLUMNS)
    }


def collect_host_judgements(spark, host_counts, hosts):
    baseline_counts = {f"h{n}.spam.co.uk": (18 + n % 3, 20) for n in range(12)}
    baseline_counts |= {f"h{n}.fine{n % 4}.co.uk": (n % 3, 20) for n in range(24)}
    unlabelled_df = make_df(spark, LABELLED_PAGES_SCHEMA, [("http://x.uk", None)])
    labelled_df = make_labelled_pages_df(spark, baseline_counts | host_counts).union(
        unlabelled_df
    )
    classified_df = classify_urls(
        make_pages_df(spark, [f"http://{host}/" for host in hosts]), labelled_df
    )
    return [row.judgement for row in sorted(classified_df.collect())]


def test_hosts_with_few_labels_inherit_domain_verdict(spark):
    hosts = ["new.spam.co.uk", "unlucky.fine0.co.uk", "unknown.co.uk", "192.0.2.1"]
    actual = collect_host_judgements(spark, {"unlucky.fine0.co.uk": (1, 1)}, hosts)
    assert [row.verdict for row in actual] == ["block", "allow", "allow", "allow"]


def test_large_hosts_use_their_own_labels_without_skewing_domain_reputation(spark):
    host_counts = {"honest.spam.co.uk": (0, 200), "hacked.fine1.co.uk": (1900, 2000)}
    hosts = ["honest.spam.co.uk", "user@hacked.fine1.co.uk.:8080", "new.fine1.co.uk"]
    actual = collect_host_judgements(spark, host_counts, hosts)
    assert [row.verdict for row in actual] == ["allow", "block", "allow"]
    assert actual[2].bad_rate < 0.3


def test_posteriors_match_numpy_reference_and_outperform_raw_rates(spark):
    rng = np.random.default_rng(0)
    hosts = [f"h{n}.d{n % 12}.s{n % 3}" for n in range(240)]
    domain_means = rng.beta(2, 4, 12)[np.arange(240) % 12]
    true_rates = rng.beta(20 * domain_means, 20 - 20 * domain_means)
    page_counts = rng.integers(1, 12, 240)
    bad_counts = rng.binomial(page_counts, true_rates)

    k, n, levels = bad_counts, page_counts, []
    for n_parents in (12, 3, 1):
        parent = np.arange(len(n)) % n_parents
        parent_total = np.bincount(parent, n)[parent]
        mean = np.bincount(parent, k)[parent] / parent_total
        variance = mean * (1 - mean) * (1 - n / parent_total)
        correlation = ((k - n * mean) ** 2 / n - variance).sum() / (
            (n - 1) * variance
        ).sum()
        strength = np.clip(1 / max(correlation, 1e-9) - 1, 2, 1000)
        levels.append((k, n, parent, strength))
        k, n = (
            np.bincount(parent, counts * (strength + 1) / (n + strength))
            for counts in (k, n)
        )
    rates = (k + 1) / (n + 2)
    for k, n, parent, strength in reversed(levels):
        rates = (k + strength * rates[parent]) / (n + strength)

    labelled_df = make_labelled_pages_df(
        spark, dict(zip(hosts, zip(bad_counts.tolist(), page_counts.tolist())))
    )
    reputations = {
        row.host: row
        for row in compute_host_reputation(labelled_df, labelled_df).collect()
    }
    assert [reputations[host].bad_rate for host in hosts] == pytest.approx(rates)
    assert (
        np.mean((rates - true_rates) ** 2)
        < np.mean((bad_counts / page_counts - true_rates) ** 2) / 2
    )
    assert (
        0.88
        < np.mean(true_rates > [reputations[host].bad_rate_floor for host in hosts])
        < 0.99
    )


def test_labels_pages_by_document_id_in_url_path(spark):
    urls = [
        "http://a/en/1",
        "http://a/en/2.html?p=1",
        "http://a/3/",
        "http://a/" + "9" * 30,
        None,
    ]
    labels_df = make_df(
        spark, TABLE_SCHEMAS["labels"], [(1, 1, 0), (2, 1, 0), (2, 1, 1), (3, None, 0)]
    )
    labelled_df = jobs.label_pages(make_pages_df(spark, urls), labels_df)
    assert dict(collect_sorted_rows(labelled_df)) == dict(
        zip(urls, [False, True, None])
    )


def test_job_classifies_every_page_without_python_udfs(spark, capsys):
    verdicts_df = jobs.url_verdicts(spark, get_sample_dir("sf0.01"))
    assert verdicts_df.where("verdict in ('allow', 'block')").count() == 250
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
