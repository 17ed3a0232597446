"""DuckDB reference queries used to test the corpus job outputs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from stocktide.llm.corpus import WORD_PATTERN

_TEXTS = f"""(
    SELECT * REPLACE (ifnull(text, '') AS text),
           regexp_extract_all(ifnull(text, ''), '{WORD_PATTERN}') AS words
    FROM documents
)"""

_LINES = f"""(
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM {_TEXTS})
)"""

DEDUPLICATED_LINES = rf"""
WITH keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        '{ascii_uppercase}', '{ascii_lowercase}') AS key
    FROM {_LINES}
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5
              AND doc_id < max(doc_id) OVER same AS goes
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(ifnull(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

TEXT_STATISTICS = f"""
WITH windows AS (
    SELECT doc_id, place, [word, lead(word) OVER text, lead(word, 2) OVER text] AS three
    FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {_TEXTS})
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated_words AS (
    SELECT doc_id, count(DISTINCT covered) AS n FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
    ) GROUP BY doc_id
), repeated_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n FROM {_LINES}
    WHERE regexp_matches(line, '{WORD_PATTERN}') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, ifnull(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       ifnull(repeated_lines.n, 0) AS n_dup_lines, ifnull(repeated_words.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM {_TEXTS} LEFT JOIN repeated_words USING (doc_id) LEFT JOIN repeated_lines USING (doc_id)
"""
