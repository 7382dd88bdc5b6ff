"""DuckDB reference queries for the word count jobs."""

from rillwork.jobs.shared_sql import full_upper

_WORD_PATTERN = r"'[^ \t\n\x0B\f\r]+'"

WORD_COUNT_FILES = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(text, {_WORD_PATTERN})) AS word FROM documents)
GROUP BY word
"""

WORD_COUNT_STREAM = f"""
WITH lines AS (SELECT {full_upper("line")} AS shouted FROM text_lines WHERE feed = 'chat')
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(shouted, {_WORD_PATTERN})) AS word FROM lines)
GROUP BY word
"""

WORD_OCCURRENCE_NUMBERS = f"""
WITH lines AS (
    SELECT seq, regexp_extract_all(line, {_WORD_PATTERN}) AS words FROM text_lines WHERE feed = 'chat'
)
SELECT *, row_number() OVER (PARTITION BY word ORDER BY seq, token_no) AS occurrence
FROM (SELECT seq, generate_subscripts(words, 1)::INT AS token_no, unnest(words) AS word FROM lines)
"""
