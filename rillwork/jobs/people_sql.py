"""DuckDB reference queries for the person-log jobs."""

from rillwork.jobs.shared_sql import json_integer, json_object, json_text, utc

_PEOPLE = f"""(
    SELECT *, json_type(doc, '$.name') = 'OBJECT' AS nested, {json_integer("id")} AS id,
        if(nested, {json_text("name.formal")}, {json_text("name")}) AS name,
        if(nested, {json_text("name.nick")}, {json_text("nick")}) AS nick,
        {json_integer("age", "INT")} AS age, {json_text("gender")} AS gender
    FROM (SELECT DISTINCT *, {json_object("rec_value")} FROM person_log)
)"""

NICKNAME_USER_COUNTS = f"""
SELECT nick, count(DISTINCT id) AS user_cnt FROM {_PEOPLE} WHERE nick IS NOT NULL GROUP BY nick
"""

GENDER_AGE_STATS = f"""
SELECT gender, count(*) AS record_count, avg(age) AS avg_age,
    trunc(avg(age))::INT AS whole_avg_age, max(age) AS max_age
FROM {_PEOPLE}
WHERE doc IS NOT NULL
GROUP BY gender
"""

PERSON_UPSERT_SNAPSHOT = f"""
SELECT rec_key, offset_no, name, nick, age, gender
FROM {_PEOPLE}
WHERE rec_key IS NOT NULL AND (rec_value IS NULL OR doc IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY offset_no DESC, partition_no DESC) = 1
    AND rec_value IS NOT NULL
"""

NESTED_NAME_FIELDS = f"""
SELECT partition_no, offset_no, id, try_cast(id::HUGEINT * 10 AS BIGINT) AS big_id,
    name AS formal, nick, {json_integer("name.height", "INT")} AS height,
    {json_text("name.height")} AS height_text,
    len(list_distinct(json_keys(doc, '$.name')))::INT AS entry_count
FROM {_PEOPLE}
WHERE nested
"""

PERSON_CATALOG_TABLE = f"""
SELECT partition_no, offset_no AS offs, {utc("rec_ts")} AS ts, id, name, nick, age, gender,
    id AS guid, age::BIGINT + 10 AS big_age
FROM {_PEOPLE}
WHERE doc IS NOT NULL
"""
