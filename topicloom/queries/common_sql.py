"""Shared fragments for the DuckDB reference SQL that defines the expected query results.

The SQL serves as documentation and is run only by the tests, never by the library. Each public function returns
common table expressions (CTEs).
"""

from __future__ import annotations


def _split_keywords_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, ',+') THEN [] ELSE string_split(rtrim({field}, ','), ',') END"


def records(name: str, table: str) -> str:
    """Build CTE ``name``: the table's distinct well-formed rows with ``field``, ``raw`` keywords and ``tokens``."""
    return rf"""
{name} AS (
    SELECT * EXCLUDE (stripped), {_split_keywords_sql("field")} AS raw, {_split_keywords_sql("stripped")} AS tokens
    FROM (
        SELECT DISTINCT *, string_split(rtrim(line, chr(2)), chr(2))[19] AS field,
               regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stripped
        FROM {table})
    WHERE field IS NOT NULL)"""


def tokens(name: str, table: str) -> str:
    """Extend ``records`` with CTE ``<name>_tokens``: ``record_id``, ``keyword``, unsigned ``hash``, ``term_bucket``."""
    return f"""{records(name, table)},
{name}_hashes AS (
    SELECT keyword,
           list_reduce(
               [0::BIGINT] || flatten([
                   CASE WHEN point < 65536 THEN [point] ELSE [55232 + point // 1024, 56320 + point % 1024] END
                   FOR point IN [unicode(letter)::BIGINT FOR letter IN regexp_extract_all(keyword, '(?s).')]]),
               lambda h, unit: (31 * h + unit) % 4294967296) AS hash
    FROM (SELECT DISTINCT unnest(tokens) AS keyword FROM {name})),
{name}_tokens AS (
    SELECT record_id, keyword, hash, (hash % 1048576)::INTEGER AS term_bucket
    FROM (SELECT record_id, unnest(tokens) AS keyword FROM {name}) JOIN {name}_hashes USING (keyword))"""


LOG = records("log", "bid_log")
FEED = records("feed", "bid_feed")
LOG_TOKENS = tokens("log", "bid_log")
FEED_TOKENS = tokens("feed", "bid_feed")

MODEL_CELLS_CTE = """
cells AS (
    SELECT model_name, term_bucket, (generate_subscripts(weights, 1) - 1)::INTEGER AS topic, unnest(weights) AS weight
    FROM model_terms)"""


def _digamma(x: str) -> str:
    recurrence = " ".join(f"- 1 / ({x} + {step})" for step in range(26))
    y = f"({x} + 26)"
    series = f"1 / (2 * {y}) + 1 / (12 * {y} ^ 2) - 1 / (120 * {y} ^ 4) + 1 / (252 * {y} ^ 6) - 1 / (240 * {y} ^ 8)"
    return f"(ln{y} - ({series}) {recurrence})"


def converged_flags_cte(name: str, source: str, model: str = "live") -> str:
    """Build recursive CTE ``name``: ``record_id`` and converged ``flags``. Requires ``tokens`` for ``source``."""
    return f"""
{name}_p AS (
    SELECT term_bucket, topic, alpha,
           (weight + beta - 1) / (sum(weight) OVER (PARTITION BY topic) + num_features * (beta - 1)) AS p
    FROM (SELECT *, generate_subscripts(weights, 1) AS topic, unnest(weights) AS weight
          FROM model_terms JOIN topic_models USING (model_name) WHERE model_name = '{model}')),
{name}_bags AS (
    SELECT record_id, alpha, list(n ORDER BY term_bucket) AS counts, list(p ORDER BY term_bucket) AS by_term
    FROM (SELECT record_id, term_bucket, count(*) AS n FROM {source}_tokens GROUP BY ALL)
    JOIN (SELECT term_bucket, alpha, list(p ORDER BY topic) AS p FROM {name}_p GROUP BY ALL) USING (term_bucket)
    GROUP BY ALL),
{name}_steps AS (
    SELECT *, [[p[k] FOR p IN by_term] FOR k IN generate_series(1, len(by_term[1]))] AS by_topic,
           [alpha FOR p IN by_term[1]] AS gammas, 1::DOUBLE AS change
    FROM {name}_bags
    UNION ALL
    SELECT record_id, alpha, counts, by_term, by_topic, updated, list_distance(gammas, updated) / list_sum(updated)
    FROM (
        SELECT *, [alpha + pair[1] * list_dot_product(pair[2], scales) FOR pair IN list_zip(appeal, by_topic)] updated
        FROM (
            SELECT *, [pair[1] / list_dot_product(pair[2], appeal) FOR pair IN list_zip(counts, by_term)] AS scales
            FROM (SELECT *, [exp{_digamma("g")} FOR g IN gammas] AS appeal FROM {name}_steps WHERE change > 1e-11)))),
{name} AS (
    SELECT record_id, coalesce(
        [(g / list_sum(gammas) >= 1 / len(gammas))::INTEGER FOR g IN gammas],
        (SELECT [1 FOR k IN range(num_topics)] FROM topic_models WHERE model_name = '{model}')) AS flags
    FROM {source} LEFT JOIN (SELECT * FROM {name}_steps WHERE change <= 1e-11) USING (record_id))"""


def two_pass_flags(name: str, source: str, model: str = "live") -> str:
    """Build recursive CTE ``name``: ``record_id`` and two-pass ``flags``. Requires ``tokens`` for ``source``."""
    return f"""
{name}_even AS (
    SELECT [1 / num_topics FOR k IN range(num_topics)] AS even FROM topic_models WHERE model_name = '{model}'),
{name}_bags AS (
    SELECT record_id, list(n ORDER BY term_bucket) AS counts, list(weights ORDER BY term_bucket) AS weights
    FROM (SELECT record_id, term_bucket, count(*) AS n FROM {source}_tokens GROUP BY ALL)
    LEFT JOIN (SELECT * FROM model_terms WHERE model_name = '{model}') USING (term_bucket)
    GROUP BY ALL),
{name}_visits AS (
    SELECT record_id, coalesce(counts, []) AS counts, weights, 0 AS visit,
           (SELECT even FROM {name}_even) AS gammas, []::DOUBLE[][] AS shares
    FROM {source} LEFT JOIN {name}_bags USING (record_id)
    UNION ALL
    SELECT record_id, counts, weights, visit + 1,
           list_transform(gammas, lambda g, k:
               g + counts[place] * (share[k] - coalesce(shares[place][k], 1 / len(gammas)))),
           list_append(shares, share)
    FROM (
        SELECT *, [o / list_sum(odds) FOR o IN odds] AS share
        FROM (
            SELECT *, [exp(l - list_max(logs)) FOR l IN logs] AS odds
            FROM (
                SELECT *, visit % len(counts) + 1 AS place, list_transform(gammas, lambda g, k:
                    CASE WHEN abs(g - round(least(g, 0))) <= 1e-9 THEN '-inf'::DOUBLE
                         ELSE {_digamma("g")} + coalesce(ln(nullif(weights[visit % len(counts) + 1][k], 0)), -100)
                    END) AS logs
                FROM {name}_visits WHERE visit < 2 * len(counts) AND list_min(gammas) >= -6 - 1e-9)))),
{name} AS (
    SELECT record_id, [(visit < 2 * len(counts) OR g >= 1 / len(gammas) - 1e-9)::INTEGER FOR g IN gammas] AS flags
    FROM {name}_visits WHERE visit = 2 * len(counts) OR list_min(gammas) < -6 - 1e-9)"""
