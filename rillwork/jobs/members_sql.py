"""DuckDB reference queries for the member jobs."""

from rillwork.jobs.shared_sql import full_upper

MEMBER_TAGS = """
SELECT guid, generate_subscripts(tags, 1)::INT AS tag_no, name, unnest(tags) AS tag FROM members
UNION ALL
SELECT guid, 0, name, NULL FROM members WHERE coalesce(len(tags), 0) = 0
"""

MEMBER_PHONE_NUMBERS = """
WITH listed AS (
    SELECT *, list_filter(string_split(phone_numbers, ','), lambda piece: piece != '') AS phones
    FROM members
)
SELECT *, length(phone)::INT AS phone_length
FROM (
    SELECT guid, generate_subscripts(phones, 1)::INT AS phone_no, name, unnest(phones) AS phone
    FROM listed
    UNION ALL
    SELECT guid, 0, name, NULL FROM listed WHERE coalesce(len(phones), 0) = 0
)
"""

CUSTOM_SQL_FUNCTIONS = f"""
SELECT gender_upper, count(*) AS member_count, avg(age) AS avg_age
FROM (SELECT age, {full_upper("gender")} AS gender_upper FROM members)
GROUP BY gender_upper
"""

MEMBER_DATABASE_IMPORT = "SELECT guid, name, age, gender FROM members"
