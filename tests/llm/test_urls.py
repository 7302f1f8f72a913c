"""Tests for URL rules and host reputation. All URLs are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_by_id, create_df, with_conflicting_columns
from topicloom.llm.queries import URL_RULES
from topicloom.llm.urls import Rule, compute_host_reputation, classify_urls

OUTCOMES_SCHEMA = "url string, bad boolean"


def outcomes(host, bad, good=0, unlabelled=0):
    return [
        (f"http://{host}/", label)
        for label in [True] * bad + [False] * good + [None] * unlabelled
    ]


def test_parses_host_and_path_and_applies_rules(spark):
    expected = {
        "https://A.Example.NET/en/X?q=/de/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.com?x=http://b.net/": ("example.com", "", None, "allow"),
        "x://m.example.com/de/\n1": (
            "m.example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        "ftp://É.org/fr/"
        + "a" * 100_000: ("É.org", "/fr/" + "a" * 100_000, "org/fr/", "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "file:///net/": ("", "/net/", None, "allow"),
        **dict.fromkeys(["example.net/", "", None], ("", "", None, "allow")),
    }
    pages = create_df(spark, OUTCOMES_SCHEMA, [(url, None) for url in expected])
    classified = classify_urls(
        with_conflicting_columns(pages).withColumn("Host", F.lit(1)),
        compute_host_reputation(pages),
        URL_RULES,
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in classified.collect()
    } == expected


@pytest.mark.parametrize("exceptions", [False, True])
def test_host_rate_shrinkage_depends_on_within_domain_variance(spark, exceptions):
    spam_hosts = {
        f"{sub}.{domain}.co.uk" for sub in "abcd" for domain in ("spam", "junk")
    }
    rows = [
        row
        for i in range(30)
        for sub in "abc"
        for row in outcomes(f"{sub}.fine{i}.com", 2, 38)
    ]
    rows += [row for host in spam_hosts for row in outcomes(host, 38, 2)]
    rows += outcomes("new.spam.co.uk:8080", 0, unlabelled=1) + outcomes(
        "unlucky.fine0.com", 1
    )
    rows += outcomes("10.0.0.1", 0, 3)
    if exceptions:
        rows += outcomes("honest.junk.co.uk", 10, 2000) + outcomes(
            "hacked.fine1.com", 300, 20
        )
    pages = create_df(spark, OUTCOMES_SCHEMA, rows)
    reputation = compute_host_reputation(pages)
    hosts = collect_by_id(reputation, "host")
    assert hosts["new.spam.co.uk:8080"][1:3] == ("spam.co.uk", "co.uk") and hosts[
        "10.0.0.1"
    ][1:3] == ("10.0.0.1", "")
    assert (
        hosts["new.spam.co.uk:8080"].bad_rate
        > 0.7
        > hosts["unlucky.fine0.com"].bad_rate
    )
    classified = classify_urls(
        pages, reputation, [Rule("allow", "d.spam.co.uk")]
    ).collect()
    assert len(classified) == len(rows)
    # Outlier hosts weaken the domain prior, so an unlabelled host is not blocked on its domain alone.
    expected_blocked = spam_hosts - {"d.spam.co.uk"} | {
        "hacked.fine1.com" if exceptions else "new.spam.co.uk:8080"
    }
    assert {
        row.host for row in classified if row.verdict == "block"
    } == expected_blocked


def test_shrinkage_reduces_mse_and_lower_bounds_are_calibrated(spark):
    rng, true_rates, rows = random.Random(1), {}, []
    for domain in range(60):
        domain_rate = rng.betavariate(2, 4)
        for sub in range(10):
            rate = true_rates[host := f"h{sub}.d{domain}.com"] = rng.betavariate(
                20 * domain_rate, 20 * (1 - domain_rate)
            )
            rows += [
                (f"http://{host}/", rng.random() < rate)
                for _ in range(rng.randint(2, 15))
            ]
    reputation = compute_host_reputation(
        create_df(spark, OUTCOMES_SCHEMA, rows)
    ).collect()
    mse = np.mean([(row.bad_rate - true_rates[row.host]) ** 2 for row in reputation])
    assert mse < 0.4 * np.mean(
        [(row.bad / row.pages - true_rates[row.host]) ** 2 for row in reputation]
    )
    assert np.mean(
        [row.bad_rate_low <= true_rates[row.host] for row in reputation]
    ) == pytest.approx(0.93, abs=0.06)


def test_unlabelled_or_empty_input_blocks_nothing(spark):
    unlabelled = create_df(spark, OUTCOMES_SCHEMA, outcomes("a.com", 0, unlabelled=2))
    empty = create_df(spark, OUTCOMES_SCHEMA, [])
    assert [
        row[-3:-1]
        for row in classify_urls(
            unlabelled, compute_host_reputation(unlabelled)
        ).collect()
    ] == [("allow", 0.5)] * 2
    assert classify_urls(empty, compute_host_reputation(empty)).collect() == []
