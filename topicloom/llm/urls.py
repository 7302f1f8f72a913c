"""Classify pages by host reputation, using only built-in column functions.

A host's bad-page rate is modelled as a draw from a beta distribution centred on its registered domain's rate.
Domains are likewise centred on their public suffix, and suffixes on the global rate. The prior strength at each
level is estimated from the labels (empirical Bayes, by the method of moments). A host with few labels is thus shrunk
towards its domain's rate, while one with many stays close to its observed rate. A host is blocked if the lower
confidence bound on its rate exceeds a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.frames import set_aside, materialize

# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
COMPOUND_SUFFIXES = (
    *("ac.uk", "co.uk", "gov.uk", "org.uk"),
    *("co.in", "co.jp", "co.kr", "co.nz", "co.za"),
    *("com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "com.tw"),
)
# Prior strength limits, as page pseudo-counts. The default applies when no parent has two labelled children.
MIN_STRENGTH = 1.0
DEFAULT_STRENGTH = 4.0
MAX_STRENGTH = 1000.0

_HIERARCHY_LEVELS = ("host", "domain", "suffix", "everything")
_VERDICT_COLUMNS = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_low")


class Rule(NamedTuple):
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if none."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(
        F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), letters.upper(), letters),
        F.lit(""),
    )


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to a ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate each host's bad-page rate from ``outcomes``, which has a ``url`` and a ``bad`` flag (null: unlabelled).

    Returns ``host``, ``domain``, ``suffix``, the counts of labelled ``pages`` and ``bad`` pages, the posterior mean
    ``bad_rate``, and ``bad_rate_low``, a one-sided Wilson bound with the posterior's mean and variance. Rows are not
    deduplicated. URLs without a host are ignored. If there are no labels, every rate is 0.5.
    """
    by_host = (
        outcomes.select(url_host(F.col("url")).alias("host"), "bad")
        .where("host != ''")
        .groupBy("host")
    )
    counts = by_host.agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad"))
    level_df = materialize(_with_domain_hierarchy(counts, compound_suffixes), "hosts")

    # Bottom-up pass: a child's contribution to its parent is bounded by the prior strength, whatever its page count.
    child_levels = []
    for level_idx in range(1, len(_HIERARCHY_LEVELS)):
        strength = _estimate_prior_strength(level_df, _HIERARCHY_LEVELS[level_idx])
        weight = strength / (strength + F.col("pages"))
        level_df = level_df.withColumns(
            {"told_pages": weight * F.col("pages"), "told_bad": weight * F.col("bad")}
        )
        child_levels.append((level_df, _HIERARCHY_LEVELS[level_idx], strength))
        by_parent = level_df.groupBy(*_HIERARCHY_LEVELS[level_idx:])
        level_df = materialize(
            by_parent.agg(
                F.sum("told_pages").alias("pages"), F.sum("told_bad").alias("bad")
            ),
            "parents",
        )

    # Top-down pass: a child's prior is its parent's posterior minus the child's own contribution (leave-one-out).
    posterior_df = level_df.withColumns(
        {"all_pages": F.col("pages") + 1, "all_bad": F.col("bad") + 0.5}
    )
    for child_df, parent_col, strength in reversed(child_levels):
        parent_df = posterior_df.selectExpr(
            parent_col, "all_pages AS parent_pages", "all_bad AS parent_bad"
        )
        other_pages = F.col("parent_pages") - F.col("told_pages")
        prior_mean = (F.col("parent_bad") - F.col("told_bad")) / other_pages
        # The parent's rate is uncertain too, which widens the prior.
        effective_strength = strength * other_pages / (strength + other_pages + 1)
        posterior_cols = {
            "all_pages": F.col("pages") + effective_strength,
            "all_bad": F.col("bad") + effective_strength * prior_mean,
        }
        posterior_df = child_df.join(parent_df, parent_col).withColumns(posterior_cols)

    rate = F.col("all_bad") / F.col("all_pages")
    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / (F.col("all_pages") + 1)
    lower_bound = (
        rate + z2_over_n / 2 - F.sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4))
    ) / (1 + z2_over_n)
    return posterior_df.select(
        *_HIERARCHY_LEVELS[:-1],
        "pages",
        "bad",
        rate.alias("bad_rate"),
        lower_bound.alias("bad_rate_low"),
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low`` based on the ``url`` column.

    The longest matching rule applies, and ``block`` wins ties. If no rule matches, a page is blocked when its host's
    ``bad_rate_low`` exceeds ``max_bad_rate``. Null or hostless URLs and unrated hosts are allowed and have null rates.
    Existing columns of the same names are replaced.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    df, original_names = set_aside(pages, ("url",), _VERDICT_COLUMNS)
    df = df.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    # A materialized table has a known size, so Spark either broadcasts it or splits the partitions of skewed hosts.
    joined_df = df.join(
        materialize(
            reputation.select("host", "bad_rate", "bad_rate_low"), "reputation"
        ),
        "host",
        "left",
    )

    rule_verdicts = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            _verdict_struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    classified_df = joined_df.withColumn(
        "decision",
        F.coalesce(*rule_verdicts, _verdict_struct(F.lit(None), reputation_verdict)),
    )
    return (
        classified_df.select("*", "decision.*")
        .select(*original_names, *_VERDICT_COLUMNS)
        .toDF(*original_names.values(), *_VERDICT_COLUMNS)
    )


def _verdict_struct(rule: Column, verdict: Column) -> Column:
    return F.struct(rule.cast("string").alias("rule"), verdict.alias("verdict"))


def _with_domain_hierarchy(
    hosts: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """Add a column for each hierarchy level above the host, ignoring user info, ports and a trailing dot.

    An IP address is its own domain and has an empty suffix.
    """
    hostname = F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    is_ip_address = hostname.rlike(r"^([0-9.]+|\[.*\])$")
    n_suffix_labels = F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        is_known_suffix = F.substring_index(hostname, ".", -n_labels).isin(
            *compound_suffixes
        )
        n_suffix_labels = F.when(is_known_suffix, n_labels).otherwise(n_suffix_labels)
    parsed_df = hosts.withColumns(
        {"name": hostname, "is_address": is_ip_address, "labels": n_suffix_labels}
    )
    return parsed_df.selectExpr(
        *hosts.columns,
        "IF(is_address, name, substring_index(name, '.', -labels - 1)) AS domain",
        "IF(is_address, '', substring_index(name, '.', -labels)) AS suffix",
        "true AS everything",
    )


def _estimate_prior_strength(child_df: DataFrame, parent_col: str) -> float:
    """Estimate the prior strength, in pages, from the overdispersion of child rates within each parent."""
    # Weights saturate with the page count, so that one very large child cannot dominate the estimate (Kleinman, 1973).
    weighted_df = child_df.where("pages > 0").selectExpr(
        parent_col,
        "pages",
        "bad / pages AS own_rate",
        f"pages / (pages + {DEFAULT_STRENGTH}D) AS weight",
    )
    parent_stats = weighted_df.groupBy(parent_col).agg(
        F.expr("count(*) AS members"),
        F.expr(
            "sum(weight / pages) - sum(weight * weight / pages) / sum(weight) AS chance"
        ),
        F.expr("sum(weight) - sum(weight * weight) / sum(weight) AS mass"),
        F.expr("sum(weight * own_rate) / sum(weight) AS rate"),
        F.expr(
            "sum(weight * own_rate * own_rate) - pow(sum(weight * own_rate), 2) / sum(weight) AS scatter"
        ),
    )
    # Under a beta-binomial model, E[scatter] = rate (1 - rate) (chance + (mass - chance) / (strength + 1)).
    overdispersion, scale = (
        parent_stats.where("members > 1")
        .selectExpr(
            "sum(scatter - rate * (1 - rate) * chance)",
            "sum(rate * (1 - rate) * (mass - chance))",
        )
        .first()
    )
    if scale is None or scale <= 0:
        return DEFAULT_STRENGTH
    return (
        MAX_STRENGTH
        if overdispersion <= 0
        else min(max(scale / overdispersion - 1, MIN_STRENGTH), MAX_STRENGTH)
    )
