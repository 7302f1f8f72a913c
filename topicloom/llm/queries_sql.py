"""Brute-force DuckDB SQL reference implementations of the corpus queries that have exact results."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NOT_WHITE_SPACE = r"'[^\x20\x09-\x0D]+'"
_NOT_PUNCTUATION = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

DEDUPLICATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NOT_WHITE_SPACE}) AS words FROM documents),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50),
repeated AS (SELECT doc_id, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY content) < doc_id),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, true AS gone FROM repeated)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN (FROM words LEFT JOIN removed USING (doc_id, place)) USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_NOT_WHITE_SPACE}) AS words FROM documents),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_NOT_PUNCTUATION}) AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERED}, {_NOT_PUNCTUATION}) AS words,
           least(len(words), 10) AS width
    FROM benchmark),
wanted AS (
    SELECT item, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS content
    FROM items WHERE width > 0),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM words),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS place
    FROM (SELECT doc_id, place, width, next_words[1:width] AS content FROM ahead, (SELECT DISTINCT width FROM wanted))
    JOIN wanted USING (width, content))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
