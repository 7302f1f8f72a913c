"""DuckDB reference SQL for the queries in ``models`` that do not require inference."""

from topicloom.queries.common_sql import FEED_TOKENS, LOG_TOKENS, MODEL_CELLS_CTE

_RANK = "(row_number() OVER (PARTITION BY model_name, topic ORDER BY weight DESC, term_bucket))::INTEGER AS term_rank"

TOPIC_TERMS = f"WITH {MODEL_CELLS_CTE} SELECT * FROM cells"

SAVE_MODEL = f"WITH {MODEL_CELLS_CTE} SELECT term_bucket, topic, weight FROM cells WHERE model_name = 'coarse'"

LOAD_MODEL = f"WITH {MODEL_CELLS_CTE} SELECT term_bucket, topic, weight FROM cells WHERE model_name = 'live'"

MODEL_SUMMARY = f"""
WITH {MODEL_CELLS_CTE},
topics AS (SELECT model_name, topic, count(*) AS n_buckets, sum(weight) AS total FROM cells GROUP BY ALL)
SELECT model_name, num_topics, num_features AS vocab_size, alpha, beta, n_buckets, sum(total) AS total_weight,
       first(topic ORDER BY total DESC, topic) AS largest_topic, max(total) / nullif(sum(total), 0) AS largest_share
FROM topic_models JOIN topics USING (model_name) GROUP BY ALL
"""

TOPIC_TERM_MATRIX = f"""
WITH {MODEL_CELLS_CTE}
SELECT model_name, topic, term_bucket,
       (weight + beta - 1) / (sum(weight) OVER whole_topic + num_features * (beta - 1)) AS probability,
       weight / nullif(sum(weight) OVER (PARTITION BY model_name, term_bucket), 0) AS topic_share,
       {_RANK}
FROM cells JOIN topic_models USING (model_name)
WINDOW whole_topic AS (PARTITION BY model_name, topic)
"""

TOPIC_TOP_KEYWORDS = f"""
WITH {MODEL_CELLS_CTE}, {LOG_TOKENS},
leaders AS (SELECT model_name, topic, {_RANK}, term_bucket FROM cells QUALIFY term_rank <= 10),
labels AS (
    SELECT term_bucket, first(keyword ORDER BY n DESC, keyword) AS keyword, count(*) AS n_keywords
    FROM (SELECT term_bucket, keyword, count(*) AS n FROM log_tokens GROUP BY ALL) GROUP BY term_bucket)
SELECT leaders.*, keyword, coalesce(n_keywords, 0) AS n_keywords FROM leaders LEFT JOIN labels USING (term_bucket)
"""

MODEL_COVERAGE = f"""
WITH {FEED_TOKENS},
by_model AS (SELECT *, unnest((SELECT list(model_name) FROM topic_models)) AS model_name FROM feed)
SELECT model_name, received_at::DATE AS received_day,
       count(DISTINCT record_id) AS n_records,
       count(keyword) AS n_tokens,
       count(keyword) FILTER (weights IS NULL) AS n_unknown_tokens,
       count(DISTINCT keyword) FILTER (weights IS NULL) AS n_unknown_keywords,
       n_records - count(DISTINCT record_id) FILTER (weights IS NOT NULL) AS n_blind_records
FROM by_model LEFT JOIN feed_tokens USING (record_id) LEFT JOIN model_terms USING (model_name, term_bucket)
GROUP BY model_name, received_day
"""
