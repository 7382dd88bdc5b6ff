"""DuckDB reference queries for the friend list jobs."""

from rillwork.jobs.shared_sql import json_integer, json_object, json_text

_USERS = f"""(
    SELECT seq, doc, {json_integer("uid")} AS uid, {json_text("name")} AS name,
        {json_text("gender")} AS gender,
        if(json_type(doc, '$.friends') = 'ARRAY', json_array_length(doc, '$.friends'), NULL)::INT
            AS friend_count
    FROM (SELECT seq, {json_object("line")} FROM friend_lines)
    WHERE doc IS NOT NULL
)"""

FRIEND_PAIRS = f"""
SELECT seq, friend_no::INT AS friend_no, uid, name, gender,
    {json_integer("fid", doc="friend")} AS fid, {json_text("name", "friend")} AS fname
FROM (
    SELECT *, unnest(range(1, friend_count + 1)) AS friend_no,
        unnest(json_extract(doc, '$.friends[*]')) AS friend
    FROM {_USERS}
    WHERE friend_count <= 3
)
"""

FIRST_TWO_FRIENDS = f"""
SELECT seq, uid, friend_count,
    {json_text("friends[0].name")} AS name1,
    {json_text("friends[0].info.addr")} AS addr1,
    {json_text("friends[0].info.gender")} AS gender1,
    {json_text("friends[1].name")} AS name2,
    {json_text("friends[1].info.addr")} AS addr2,
    {json_text("friends[1].info.gender")} AS gender2
FROM {_USERS}
"""

FRIEND_STATS_BY_GENDER = f"""
SELECT gender, sum(friend_count)::BIGINT AS total_friends,
    sum(if(friend_count <= 3, friend_count, 0))::BIGINT AS small_circle_friends,
    max(friend_count) AS max_friends, min(friend_count) AS min_friends,
    first(uid ORDER BY friend_count DESC, seq) AS first_max_uid,
    first(uid ORDER BY friend_count DESC, seq DESC) AS last_max_uid,
    first(uid ORDER BY friend_count, seq) AS first_min_uid
FROM {_USERS}
WHERE friend_count IS NOT NULL
GROUP BY gender
"""

FRIEND_RUNNING_STATS = f"""
SELECT seq, uid, gender, friend_count, (sum(friend_count) OVER w)::BIGINT AS running_total,
    max(friend_count) OVER w AS running_max, min(friend_count) OVER w AS running_min,
    first_value(uid) OVER w AS first_uid,
    (max([friend_count, -seq, uid]) OVER w)[3] AS first_max_uid,
    (max([friend_count, seq, uid]) OVER w)[3] AS last_max_uid
FROM {_USERS}
WHERE friend_count IS NOT NULL
WINDOW w AS (PARTITION BY gender ORDER BY seq)
"""
