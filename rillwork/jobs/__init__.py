"""End-to-end jobs. Each takes ``(spark, source, run=None)`` and returns its result.

``source`` is the directory containing the input tables. Each module has a companion ``*_sql``
module with DuckDB reference queries, and the tests compare their results.
"""

from rillwork.jobs.activity import (
    evicted_window_counts,
    longest_actions_sliding,
    page_top_events_sliding,
    site_busy_periods,
    user_activity_sliding,
    user_sessions,
    user_window_trails,
)
from rillwork.jobs.ads import (
    ad_click_interval_join,
    ad_click_through,
    ad_window_full_join,
    ad_window_join,
    ads_clicked_in_window,
    ads_unclicked_in_window,
)
from rillwork.jobs.arrivals import (
    arrival_time_windows,
    global_count_windows,
    user_count_windows,
    user_count_windows_sliding,
    wall_clock_windows,
)
from rillwork.jobs.bids import (
    bid_turnover_day_to_date,
    bid_turnover_sliding,
    bid_turnover_tumbling,
    top_bids_per_window,
    top_suppliers_per_window,
)
from rillwork.jobs.clicks import (
    click_log_backfill,
    click_log_ingest,
    click_record_decode,
    clickstream_dashboard,
    slowest_input_watermark,
)
from rillwork.jobs.counts import (
    arrival_window_cogroup,
    counts_left_join_changelog,
    counts_updates_join,
)
from rillwork.jobs.delivery import (
    custom_source_replay,
    event_archive_json_lines,
    event_archive_parquet,
    event_export_csv,
    event_key_value_cache,
    event_publish_log,
    event_route_by_parity,
    event_side_outputs,
    latest_event_upsert,
)
from rillwork.jobs.enrichment import (
    city_top_pages,
    enrich_and_rank_events,
    event_member_lookup,
    event_user_enrichment,
)
from rillwork.jobs.exchange import (
    converted_revenue_by_hour,
    orders_with_rate_as_of,
    rate_validity_periods,
)
from rillwork.jobs.feeds import (
    action_lines_ingest,
    code_prefix_routing,
    hourly_orders_commit,
    merged_activity_feed,
    metered_upper_lines,
    quoted_csv_load,
)
from rillwork.jobs.friends import (
    first_two_friends,
    friend_pairs,
    friend_running_stats,
    friend_stats_by_gender,
)
from rillwork.jobs.late_events import (
    cart_windows_on_time,
    late_event_diversion,
    late_window_firings,
    marker_window_firings,
    watermark_audit,
)
from rillwork.jobs.members import (
    custom_sql_functions,
    member_database_import,
    member_phone_numbers,
    member_tags,
)
from rillwork.jobs.payments import order_payment_retained_join, unpaid_order_alerts
from rillwork.jobs.people import (
    gender_age_stats,
    nested_name_fields,
    nickname_user_counts,
    person_catalog_table,
    person_upsert_snapshot,
)
from rillwork.jobs.profiles import (
    gender_counts_upsert_log,
    oldest_users_changelog,
    oldest_users_odd_age_max,
    oldest_users_per_gender,
    user_name_join_sync,
)
from rillwork.jobs.recovery import exactly_once_line_pairs, line_pairs
from rillwork.jobs.scores import (
    score_leaderboard_changelog,
    score_leaderboard_sync,
    score_snapshot,
    score_stats_by_gender,
    score_totals_changelog,
    top_two_scores,
)
from rillwork.jobs.shopping import ad_click_attribution, cart_reminders
from rillwork.jobs.text_files import receive_text_files, rescan_changed_files
from rillwork.jobs.user_state import (
    session_event_history,
    session_recent_events,
    user_latest_properties,
    user_running_duration,
)
from rillwork.jobs.visitors import (
    audience_membership,
    audience_overlap,
    event_hour_grid,
    page_visitors_estimate,
    visitors_over_time,
)
from rillwork.jobs.words import (
    word_count_files,
    word_count_stream,
    word_occurrence_numbers,
)

__all__ = [
    "action_lines_ingest",
    "ad_click_attribution",
    "ad_click_interval_join",
    "ad_click_through",
    "ad_window_full_join",
    "ad_window_join",
    "ads_clicked_in_window",
    "ads_unclicked_in_window",
    "arrival_time_windows",
    "arrival_window_cogroup",
    "audience_membership",
    "audience_overlap",
    "bid_turnover_day_to_date",
    "bid_turnover_sliding",
    "bid_turnover_tumbling",
    "cart_reminders",
    "cart_windows_on_time",
    "city_top_pages",
    "click_log_backfill",
    "click_log_ingest",
    "click_record_decode",
    "clickstream_dashboard",
    "code_prefix_routing",
    "converted_revenue_by_hour",
    "counts_left_join_changelog",
    "counts_updates_join",
    "custom_source_replay",
    "custom_sql_functions",
    "enrich_and_rank_events",
    "event_archive_json_lines",
    "event_archive_parquet",
    "event_export_csv",
    "event_hour_grid",
    "event_key_value_cache",
    "event_member_lookup",
    "event_publish_log",
    "event_route_by_parity",
    "event_side_outputs",
    "event_user_enrichment",
    "evicted_window_counts",
    "exactly_once_line_pairs",
    "first_two_friends",
    "friend_pairs",
    "friend_running_stats",
    "friend_stats_by_gender",
    "gender_age_stats",
    "gender_counts_upsert_log",
    "global_count_windows",
    "hourly_orders_commit",
    "late_event_diversion",
    "late_window_firings",
    "latest_event_upsert",
    "line_pairs",
    "longest_actions_sliding",
    "marker_window_firings",
    "member_database_import",
    "member_phone_numbers",
    "member_tags",
    "merged_activity_feed",
    "metered_upper_lines",
    "nested_name_fields",
    "nickname_user_counts",
    "oldest_users_changelog",
    "oldest_users_odd_age_max",
    "oldest_users_per_gender",
    "order_payment_retained_join",
    "orders_with_rate_as_of",
    "page_top_events_sliding",
    "page_visitors_estimate",
    "person_catalog_table",
    "person_upsert_snapshot",
    "quoted_csv_load",
    "rate_validity_periods",
    "receive_text_files",
    "rescan_changed_files",
    "score_leaderboard_changelog",
    "score_leaderboard_sync",
    "score_snapshot",
    "score_stats_by_gender",
    "score_totals_changelog",
    "session_event_history",
    "session_recent_events",
    "site_busy_periods",
    "slowest_input_watermark",
    "top_bids_per_window",
    "top_suppliers_per_window",
    "top_two_scores",
    "unpaid_order_alerts",
    "user_activity_sliding",
    "user_count_windows",
    "user_count_windows_sliding",
    "user_latest_properties",
    "user_name_join_sync",
    "user_running_duration",
    "user_sessions",
    "user_window_trails",
    "visitors_over_time",
    "wall_clock_windows",
    "watermark_audit",
    "word_count_files",
    "word_count_stream",
    "word_occurrence_numbers",
]
