"""DuckDB reference SQL for the enrichment queries in ``scoring``."""

from topicloom.queries.common_sql import (
    FEED_TOKENS,
    LOG_TOKENS,
    converged_flags_cte,
    two_pass_flags,
)

PREDICT_AND_ENRICH = f"""
WITH RECURSIVE {FEED_TOKENS}, {two_pass_flags("scored", "feed")}
SELECT line || chr(2) || array_to_string(flags, ',') AS enriched_line, array_to_string(flags, ',') AS flags
FROM bid_feed JOIN scored USING (record_id)
"""

BACKFILL_ENRICHED_DAYS = f"""
WITH RECURSIVE {LOG_TOKENS}, {converged_flags_cte("scored", "log")}
SELECT record_id, split_part(file_path, '/', 2)::DATE AS folder_day,
       line || chr(2) || array_to_string(flags, ',') AS enriched_line
FROM log JOIN scored USING (record_id)
"""

TOPIC_FLAGS = f"""
WITH RECURSIVE {LOG_TOKENS}, {converged_flags_cte("scored", "log")}
SELECT record_id, array_to_string(flags, ',') AS flags FROM scored
"""

APPEND_FLAGS = f"""
WITH RECURSIVE {FEED_TOKENS}, {converged_flags_cte("scored", "feed")}
SELECT record_id, line || chr(2) || array_to_string(flags, ',') AS enriched_line FROM feed JOIN scored USING (record_id)
"""

WRITE_ENRICHED = f"SELECT enriched_line, split_part(enriched_line, chr(2), -1) AS flags FROM ({APPEND_FLAGS})"
