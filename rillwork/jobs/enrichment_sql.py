"""DuckDB reference queries for the enrichment jobs."""

from rillwork.jobs.shared_sql import at, floor_to

_PROFILE_ASOF_JOIN = """
ASOF LEFT JOIN (
    SELECT * FROM user_updates
    WHERE guid IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY guid, arrived_at)
) u ON e.guid = u.guid AND e.arrived_at >= u.arrived_at
"""

EVENT_MEMBER_LOOKUP = """
SELECT seq, guid, event_name, name, gender FROM app_events JOIN members USING (guid)
"""

EVENT_USER_ENRICHMENT = f"""
SELECT e.seq, e.guid, e.event_name, u.seq AS update_seq, u.age, u.city FROM app_events e {_PROFILE_ASOF_JOIN}
"""

CITY_TOP_PAGES = f"""
WITH counts AS (
    SELECT {at(floor_to("event_ts", 3_600_000))} AS hour_start, city, page_id, count(*) AS views
    FROM app_events e {_PROFILE_ASOF_JOIN}
    WHERE event_name = 'pageload' AND page_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start, city,
    row_number() OVER (PARTITION BY hour_start, city ORDER BY views DESC, page_id) AS rn,
    page_id, views
FROM counts
QUALIFY rn <= 2
"""

# Omits the random draw column and the is_best flag derived from it.
ENRICH_AND_RANK_EVENTS_FIELDS = f"""
SELECT e.seq, unnest(generate_series(1, cnt))::INT AS copy_no, e.guid, e.event_name,
    u.seq IS NOT NULL AS matched, u.gender, u.city
FROM event_counts e {_PROFILE_ASOF_JOIN}
"""
