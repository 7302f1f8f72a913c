"""DuckDB reference SQL for the flag count queries in ``topics``."""

from topicloom.queries.common_sql import (
    FEED_TOKENS,
    LOG_TOKENS,
    converged_flags_cte,
    two_pass_flags,
)

SCORING_RULE_AGREEMENT = f"""
WITH RECURSIVE {FEED_TOKENS}, {two_pass_flags("two_pass", "feed")}, {converged_flags_cte("converged", "feed")}
SELECT topic::INTEGER AS topic,
       count(*) FILTER (a = 1 AND b = 1) AS n_both,
       count(*) FILTER (a = 1 AND b = 0) AS n_two_pass_only,
       count(*) FILTER (a = 0 AND b = 1) AS n_converged_only,
       count(*) FILTER (a = 0 AND b = 0) AS n_neither
FROM (
    SELECT generate_subscripts(two_pass.flags, 1) - 1 AS topic, unnest(two_pass.flags) a, unnest(converged.flags) b
    FROM two_pass JOIN converged USING (record_id))
GROUP BY ALL
"""

TOPIC_CLICK_RATES = f"""
WITH RECURSIVE {LOG_TOKENS}, {converged_flags_cte("scored", "log")},
shown AS (
    SELECT generate_subscripts(flags, 1) - 1 AS topic, unnest(flags) AS flag,
           record_id IN (SELECT record_id FROM ad_outcomes WHERE outcome = 'click') AS clicked
    FROM scored WHERE record_id IN (SELECT record_id FROM ad_outcomes WHERE outcome = 'impression')),
topics AS (SELECT unnest(range(num_topics))::INTEGER AS topic FROM topic_models WHERE model_name = 'live')
SELECT topic, flag, count(clicked) AS n_shown, count(*) FILTER (clicked) AS n_clicked,
       n_clicked / nullif(n_shown, 0) AS click_rate
FROM (SELECT topic, unnest([0, 1]) AS flag FROM topics) LEFT JOIN shown USING (topic, flag)
GROUP BY topic, flag
"""
