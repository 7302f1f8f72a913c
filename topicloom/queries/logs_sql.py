"""DuckDB reference SQL for the queries in ``logs``."""

from topicloom.queries.common_sql import FEED_TOKENS, LOG, LOG_TOKENS

RECORD_COUNT = "SELECT count(*) AS n_lines FROM bid_log"

INDEX_RECORDS = "SELECT record_id, row_number() OVER (ORDER BY file_path, byte_offset) - 1 AS record_index FROM bid_log"

AUDIT_LOG_FILES = rf"""
WITH {LOG}
SELECT lines.file_path, count(*) AS n_lines,
       count(*) FILTER (lines.line IS NULL) AS n_null,
       count(*) FILTER (field IS NULL AND regexp_full_match(lines.line, '[\x00-\x20]*')) AS n_blank,
       count(*) FILTER (field IS NULL AND NOT regexp_full_match(lines.line, '[\x00-\x20]*')) AS n_short,
       count(*) FILTER (len(tokens) = 0) AS n_tokenless,
       count(*) FILTER (len(tokens) > 0) AS n_usable
FROM bid_log AS lines LEFT JOIN log USING (record_id)
GROUP BY lines.file_path
"""

EXTRACT_FIELD = f"WITH {LOG} SELECT record_id, field AS keyword_field FROM log"

TOKENIZE_KEYWORDS = f"""
WITH {LOG}
SELECT record_id, (generate_subscripts(tokens, 1) - 1)::INTEGER AS token_index, unnest(tokens) AS keyword FROM log
"""

EXPLODE_KEYWORDS = f"""
WITH {LOG}
SELECT record_id, (generate_subscripts(raw, 1) - 1)::INTEGER AS token_index, unnest(raw) AS keyword FROM log
"""

HASHED_TF = f"WITH {FEED_TOKENS} SELECT record_id, term_bucket, count(*) AS tf FROM feed_tokens GROUP BY ALL"

BUILD_CORPUS = f"WITH {LOG_TOKENS} SELECT record_id, term_bucket, count(*) AS tf FROM log_tokens GROUP BY ALL"

DICTIONARY_CORPUS = f"""
WITH {LOG_TOKENS},
dictionary AS (
    SELECT keyword, row_number() OVER (ORDER BY count(*) DESC, keyword) - 1 AS term_index
    FROM log_tokens GROUP BY keyword)
SELECT record_id, term_index, keyword, count(*) AS tf FROM log_tokens JOIN dictionary USING (keyword) GROUP BY ALL
"""
