"""DuckDB reference queries for the line-pair jobs. Results are the same with or without a crash."""

from rillwork.jobs.shared_sql import full_upper

LINE_PAIRS = f"""
SELECT pair, count(*) AS times
FROM (
    SELECT lag(line, 1, '') OVER (ORDER BY seq) || ':' || {full_upper("line")} AS pair
    FROM text_lines
    WHERE feed = 'codes' AND line IS NOT NULL
)
GROUP BY pair
"""

EXACTLY_ONCE_LINE_PAIRS = LINE_PAIRS
