"""DuckDB reference SQL for the exact queries in ``keywords``."""

from topicloom.queries.common_sql import FEED, FEED_TOKENS, LOG, LOG_TOKENS

KEYWORD_COUNTS = f"WITH {LOG} SELECT keyword, count(*) AS n FROM (SELECT unnest(raw) AS keyword FROM log) GROUP BY ALL"

VOCABULARY = f"WITH {LOG} SELECT DISTINCT unnest(raw) AS keyword FROM log"

VOCABULARY_SIZE = f"""
WITH {LOG_TOKENS}
SELECT (SELECT count(*) FROM bid_log) AS n_lines,
       (SELECT count(*) FROM log) AS n_records,
       count(*) AS n_tokens,
       count(DISTINCT keyword) AS n_keywords,
       (SELECT count(DISTINCT piece) FROM (SELECT unnest(raw) AS piece FROM log)) AS n_raw_keywords,
       count(DISTINCT term_bucket) AS n_buckets
FROM log_tokens
"""

WRITE_DICTIONARY = f"""
WITH {FEED}
SELECT keyword, count(*) AS n, '(' || keyword || ',' || count(*) || ')' AS entry
FROM (SELECT unnest(raw) AS keyword FROM feed) GROUP BY keyword
"""

BUILD_DICTIONARY = (
    f"SELECT *, '(' || keyword || ',' || n || ')' AS entry FROM ({KEYWORD_COUNTS})"
)

MERGE_DICTIONARY = f"""
WITH {LOG}, {FEED}
SELECT keyword, count(*) AS n, count(day) AS n_added, CASE WHEN count(day) = count(*) THEN min(day) END AS added_on
FROM (
    SELECT unnest(raw) AS keyword, NULL::DATE AS day FROM log
    UNION ALL
    SELECT unnest(raw), received_at::DATE FROM feed)
GROUP BY keyword
"""

HASH_COLLISIONS = f"""
WITH {LOG_TOKENS}
SELECT keyword, term_bucket, count(*) AS n,
       count(*) OVER (PARTITION BY term_bucket) AS bucket_keywords,
       (sum(count(*)) OVER (PARTITION BY term_bucket))::BIGINT AS bucket_tokens
FROM log_tokens GROUP BY keyword, term_bucket
QUALIFY bucket_keywords > 1
"""

HASH_WIDTH_SWEEP = f"""
WITH {LOG_TOKENS},
widths AS (SELECT unnest([12, 14, 16, 18, 20, 22, 24]) AS hash_bits),
buckets AS (
    SELECT hash_bits, count(DISTINCT keyword) AS keywords, count(*) AS tokens
    FROM (SELECT *, unnest((SELECT list(hash_bits) FROM widths)) AS hash_bits FROM log_tokens)
    GROUP BY hash_bits, hash % (1 << hash_bits))
SELECT hash_bits, count(keywords) AS n_buckets,
       coalesce(sum(keywords) FILTER (keywords > 1), 0)::BIGINT AS n_colliding_keywords,
       coalesce(sum(tokens) FILTER (keywords > 1), 0)::BIGINT AS n_colliding_tokens,
       coalesce(max(keywords), 0) AS max_keywords
FROM widths LEFT JOIN buckets USING (hash_bits) GROUP BY hash_bits
"""

VOCABULARY_DRIFT = f"""
WITH {LOG_TOKENS}, {FEED_TOKENS},
before AS (SELECT keyword, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM log_tokens GROUP BY keyword),
after AS (SELECT keyword, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM feed_tokens GROUP BY keyword)
SELECT keyword, coalesce(before.n, 0) AS n_log, coalesce(after.n, 0) AS n_feed,
       CASE WHEN before.n IS NULL THEN 'new' WHEN after.n IS NULL THEN 'gone' ELSE 'kept' END AS status,
       after.share / before.share AS share_ratio
FROM before FULL JOIN after USING (keyword)
"""
