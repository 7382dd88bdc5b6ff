"""DuckDB reference queries for the profile jobs."""

OLDEST_USERS_PER_GENDER = """
SELECT gender, row_number() OVER (PARTITION BY gender ORDER BY age DESC, seq) AS rn,
    seq, guid, name, age
FROM user_updates
WHERE age IS NOT NULL
QUALIFY rn <= 3
"""

OLDEST_USERS_ODD_AGE_MAX = f"""
SELECT gender, max(age) AS max_age, count(*) AS kept_count
FROM ({OLDEST_USERS_PER_GENDER})
WHERE gender IS NOT NULL AND age > 0 AND age % 2 = 1
GROUP BY gender
"""

OLDEST_USERS_CHANGELOG = """
WITH rankings AS (
    SELECT seq, gender, min([-age::BIGINT, seq, guid], 3) OVER w AS ranking
    FROM user_updates
    WHERE age IS NOT NULL
    WINDOW w AS (PARTITION BY gender ORDER BY seq)
),
steps AS (
    SELECT seq, gender, rn, earlier[rn] AS old, ranking[rn] AS new
    FROM (SELECT *, lag(ranking) OVER (PARTITION BY gender ORDER BY seq) AS earlier FROM rankings),
        range(1, 4) ranks(rn)
    WHERE old[2] IS DISTINCT FROM new[2]
)
SELECT seq AS cause_seq, rn, kind, gender,
    holder[2] AS holder_seq, holder[3] AS guid, (-holder[1])::INT AS age
FROM (
    SELECT *, '-U' AS kind, old AS holder FROM steps WHERE old IS NOT NULL
    UNION ALL
    SELECT *, if(old IS NULL, '+I', '+U'), new FROM steps
)
"""

GENDER_COUNTS_UPSERT_LOG = """
SELECT gender, count(*) AS cnt FROM user_updates WHERE gender IS NOT NULL GROUP BY gender
"""

USER_NAME_JOIN_SYNC = """
SELECT guid, u.gender, m.name
FROM user_updates u LEFT JOIN members m USING (guid)
WHERE guid IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY guid)
"""
