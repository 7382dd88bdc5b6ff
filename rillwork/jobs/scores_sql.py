"""DuckDB reference queries for the score jobs."""

# Every row version (SCD Type 2), valid from its change_no until the next change to its score_id.
_SCORE_VERSIONS = """(
    SELECT score_id, change_no, after_row.name AS name, after_row.gender AS gender,
        after_row.score AS score,
        lead(change_no) OVER (PARTITION BY score_id ORDER BY change_no) AS replaced_by
    FROM (SELECT DISTINCT * FROM score_changes)
    QUALIFY op != 'd' AND after_row IS NOT NULL
)"""

SCORE_SNAPSHOT = (
    f"SELECT * EXCLUDE (replaced_by) FROM {_SCORE_VERSIONS} WHERE replaced_by IS NULL"
)

SCORE_STATS_BY_GENDER = f"""
SELECT gender, count(*) AS row_count, sum(score) AS score_sum, avg(score) AS avg_score,
    max(score) AS max_score
FROM ({SCORE_SNAPSHOT})
GROUP BY gender
"""

SCORE_LEADERBOARD_SYNC = f"""
SELECT gender,
    row_number() OVER (PARTITION BY gender ORDER BY score_amt DESC NULLS LAST, name NULLS LAST)
        AS rn,
    name, score_amt
FROM (SELECT gender, name, round(sum(score), 6) AS score_amt FROM ({SCORE_SNAPSHOT}) GROUP BY ALL)
WHERE gender IS NOT NULL
QUALIFY rn <= 2
"""

TOP_TWO_SCORES = f"""
SELECT gender, row_number() OVER (PARTITION BY gender ORDER BY score DESC, change_no) AS rn,
    score_id, name, score
FROM ({SCORE_SNAPSHOT})
WHERE score IS NOT NULL
QUALIFY rn <= 2
"""

SCORE_TOTALS_CHANGELOG = f"""
WITH versions AS {_SCORE_VERSIONS},
touched AS (
    SELECT change_no, gender, name FROM versions
    UNION
    SELECT replaced_by, gender, name FROM versions WHERE replaced_by IS NOT NULL
),
held AS (
    SELECT t.*, v.score,
        v.change_no < t.change_no AND coalesce(v.replaced_by >= t.change_no, true) AS was,
        v.change_no <= t.change_no AND coalesce(v.replaced_by > t.change_no, true) AS now
    FROM touched t
    JOIN versions v ON t.gender IS NOT DISTINCT FROM v.gender AND t.name IS NOT DISTINCT FROM v.name
),
images AS (
    SELECT change_no, gender, name,
        count(*) FILTER (was) AS old_count, round(coalesce(sum(score) FILTER (was), 0), 6) AS old,
        count(*) FILTER (now) AS new_count, round(coalesce(sum(score) FILTER (now), 0), 6) AS new
    FROM held
    GROUP BY change_no, gender, name
    HAVING old_count != new_count OR old != new
)
SELECT change_no, gender, name, if(new_count = 0, '-D', '-U') AS kind,
    old_count AS row_count, old AS score_amt
FROM images
WHERE old_count > 0
UNION ALL
SELECT change_no, gender, name, if(old_count = 0, '+I', '+U'), new_count, new
FROM images
WHERE new_count > 0
"""

SCORE_LEADERBOARD_CHANGELOG = f"""
WITH moments AS (
    SELECT change_no, row_number() OVER (ORDER BY change_no) AS step
    FROM (SELECT DISTINCT change_no FROM score_changes)
),
boards AS (
    SELECT step, gender, {{'name': name, 'score_amt': round(sum(score), 6)}} AS entry,
        row_number() OVER (
            PARTITION BY step, gender ORDER BY round(sum(score), 6) DESC NULLS LAST, name NULLS LAST
        ) AS rn
    FROM moments m
    JOIN {_SCORE_VERSIONS} v ON v.change_no <= m.change_no AND coalesce(replaced_by > m.change_no, true)
    WHERE gender IS NOT NULL
    GROUP BY step, gender, name
    QUALIFY rn <= 2
),
altered AS (
    SELECT change_no, gender, rn, earlier.entry AS old, boards.entry AS new
    FROM (SELECT * REPLACE (step + 1 AS step) FROM boards) earlier
    FULL JOIN boards USING (step, gender, rn)
    JOIN moments USING (step)
    WHERE earlier.entry IS DISTINCT FROM boards.entry
)
SELECT change_no, gender, rn, if(new IS NULL, '-D', '-U') AS kind, old.name, old.score_amt
FROM altered
WHERE old IS NOT NULL
UNION ALL
SELECT change_no, gender, rn, if(old IS NULL, '+I', '+U'), new.name, new.score_amt
FROM altered
WHERE new IS NOT NULL
"""
