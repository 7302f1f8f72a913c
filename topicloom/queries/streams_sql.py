"""DuckDB reference SQL for the output of the streaming jobs once all available input is processed."""

from topicloom.queries.common_sql import (
    FEED,
    FEED_TOKENS,
    converged_flags_cte,
    two_pass_flags,
)

STREAM_PREDICT_AND_ENRICH = f"""
WITH RECURSIVE {FEED_TOKENS}, {two_pass_flags("scored", "feed")}
SELECT record_id, line || chr(2) || array_to_string(flags, ',') AS enriched_line FROM feed JOIN scored USING (record_id)
"""

STREAM_TOPIC_CLICKS = f"""
WITH RECURSIVE {FEED_TOKENS}, {converged_flags_cte("scored", "feed")},
clicked AS (
    SELECT DISTINCT record_id, logged_at::DATE AS logged_day
    FROM feed JOIN ad_outcomes AS report USING (record_id)
    WHERE outcome = 'click'
      AND feed.received_at <= logged_at + INTERVAL 2 HOUR
      AND report.received_at <= happened_at + INTERVAL 2 HOUR
      AND happened_at BETWEEN logged_at AND logged_at + INTERVAL 30 MINUTE)
SELECT logged_day, topic::INTEGER AS topic, count(*) AS n_clicked
FROM (
    SELECT logged_day, generate_subscripts(flags, 1) - 1 AS topic, unnest(flags) AS flag
    FROM clicked JOIN scored USING (record_id))
WHERE flag = 1 GROUP BY ALL
"""

STREAM_DICTIONARY = f"""
WITH {FEED}
SELECT keyword, count(*) AS n, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM (SELECT unnest(raw) AS keyword, logged_at FROM feed) GROUP BY keyword
"""

STREAM_UNSEEN_KEYWORDS = f"""
WITH {FEED_TOKENS},
unseen AS (
    SELECT DISTINCT record_id, keyword FROM feed_tokens
    WHERE term_bucket NOT IN (SELECT term_bucket FROM model_terms WHERE model_name = 'live'))
SELECT received_at::DATE AS received_day, keyword, count(*) AS n_records, min(received_at, 3)[3] AS reached_at
FROM unseen JOIN feed USING (record_id) GROUP BY ALL HAVING count(*) >= 3
"""
