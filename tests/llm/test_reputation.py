"""Tests for URL rules on handwritten cases and reputation scores against ground-truth rates."""

import random
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import assert_extra_columns_preserved, with_conflicting_columns
from tests.rows import NO_BROADCAST, create_df, collect_tuples
from tidebook.llm.queries import URL_RULES
from tidebook.llm.reputation import (
    beta_quantile,
    fit_reputation,
    classify_urls,
    score_hosts,
)
from tidebook.llm.urls import COMPOUND_SUFFIXES, parse_host

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, bad int"


def make_labelled_urls(host, num_bad, num_good):
    return [(f"http://{host}/", 1)] * num_bad + [(f"http://{host}/", 0)] * num_good


def test_parses_urls_and_applies_longest_matching_rule_without_labels(spark):
    # The URLs are synthetic test data.
    cases = {
        "https://WWW.Example.COM/en/A?q=/x": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/#top": ("m.example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?x=/en/": ("example.com", "", None),
        "x://net/es/1://b.com/": ("net", "/es/1://b.com/", "net/es/"),
        "http://É.net:80/fr/\n": ("É.net:80", "/fr/\n", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
        "http://a.net/fr/"
        + "x" * 200_000: ("a.net", "/fr/" + "x" * 200_000, "net/fr/"),
    }
    pages_df = create_df(spark, [(None, url) for url in cases] * 2, PAGES)
    empty_model = fit_reputation(create_df(spark, [("http://a.net/", None)], OUTCOMES))
    classified = classify_urls(
        with_conflicting_columns(pages_df, "host", "verdict"), empty_model, URL_RULES
    ).collect()
    assert len(classified) == 2 * len(cases)
    for row in classified:
        assert (row.host, row.path, row.rule) == cases[row.url]
        assert (row.verdict == "block") == (
            row.rule in ("example.com/en/", "net/es/", "net/fr/")
        )
        assert_extra_columns_preserved(row)
    assert classify_urls(create_df(spark, [], PAGES), empty_model).isEmpty()


def test_parse_host_extracts_site_domain_and_suffix(spark):
    cases = [
        ("", "", "", ""),
        ("10.0.0.1:80", "10.0.0.1", "10.0.0.1", ""),
        ("a.b.shop.co.uk", "a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost", "localhost"),
        ("me@www.shop.org.:8080", "www.shop.org", "shop.org", "org"),
    ]
    hosts_df = create_df(spark, [case[:1] for case in cases], "host string")
    assert (
        collect_tuples(hosts_df.withColumns(parse_host(col("host"), COMPOUND_SUFFIXES)))
        == cases
    )


def test_prior_dominates_only_for_hosts_with_few_labels(spark, configure):
    configure(NO_BROADCAST)
    outcomes = make_labelled_urls("huge.mixed.org", 3000, 10) + make_labelled_urls(
        "unlucky.fine0.org", 1, 0
    )
    for site in range(12):
        outcomes += make_labelled_urls(f"s{site}.spam.org", 19, 1) + make_labelled_urls(
            f"s{site}.mixed.org", 1, 19
        )
        for domain in range(4):
            outcomes += make_labelled_urls(f"s{site}.fine{domain}.org", 1, 19)
    expected = {
        "s0.spam.org": "block",
        "huge.mixed.org": "block",
        "s0.mixed.org": "allow",
        "new.mixed.org": "allow",
        "unlucky.fine0.org": "allow",
        "unknown.zz": "allow",
    }
    pages_df = create_df(
        spark, [(1, f"http://{host}/") for host in (*expected, "new.spam.org")], PAGES
    )
    classified = classify_urls(
        pages_df, fit_reputation(create_df(spark, outcomes, OUTCOMES))
    ).collect()
    assert {row.host: row.verdict for row in classified}.items() >= expected.items()
    rates = {row.host: row.bad_rate for row in classified}
    assert rates["new.spam.org"] > 0.8 and rates["new.mixed.org"] < 0.25
    assert all(0 <= row.bad_rate_bound < row.bad_rate for row in classified)


def test_model_recovers_prior_and_outperforms_raw_rates(spark):
    rng = random.Random(1)
    true_rates = {}
    raw_rates = {}
    outcomes = []
    for domain in range(40):
        mean = rng.uniform(0.1, 0.9)
        for site in range(25):
            host = f"s{site}.d{domain}.org"
            true_rates[host] = rng.betavariate(20 * mean, 20 * (1 - mean))
            num_bad = sum(rng.random() < true_rates[host] for _ in range(10))
            raw_rates[host] = num_bad / 10
            outcomes += make_labelled_urls(host, num_bad, 10 - num_bad)
    model = fit_reputation(create_df(spark, outcomes, OUTCOMES))
    assert model.levels[-1].strength == pytest.approx(20, rel=0.35)
    scores = score_hosts(
        create_df(spark, zip(true_rates), "host string"), model
    ).collect()
    squared_error = sum((row.bad_rate - true_rates[row.host]) ** 2 for row in scores)
    assert squared_error < 0.5 * sum(
        (raw_rates[host] - true_rates[host]) ** 2 for host in true_rates
    )
    coverage = np.mean([row.bad_rate_bound < true_rates[row.host] for row in scores])
    assert coverage == pytest.approx(0.95, abs=0.03)


@pytest.mark.parametrize(
    "alpha, beta", [(1, 1), (1, 400), (3, 7), (250, 2), (300, 500)]
)
def test_beta_quantile_matches_binomial_sum(alpha, beta):
    (x,), n = beta_quantile(np.array([alpha]), np.array([beta]), 0.05), alpha + beta - 1
    cdf = sum(comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(alpha, n + 1))
    assert cdf == pytest.approx(0.05, abs=5e-4)


def test_beta_quantile_handles_extreme_shape_parameters():
    quantiles = beta_quantile(np.array([0.2, 1, 1e10]), np.array([1, 0.01, 3e10]), 0.05)
    assert quantiles == pytest.approx([0.05**5, 1 - 0.95**100, 0.25], rel=0.02)
