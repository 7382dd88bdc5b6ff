"""App event filters and transformations shared across jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rillwork.frames import filter_not_null
from rillwork.functions import json
from rillwork.functions.times import (
    from_epoch_ms,
    has_valid_window_bounds,
    is_valid_epoch_ms,
)
from rillwork.streaming.job import Job

# Name of the control event that marks a position in a user's stream. It is not a user action.
MARKER_EVENT = "e0x"

# Quarantine output for rows whose window overflows the timestamp range (e.g. nanosecond input).
UNWINDOWED = "unwindowed"

# Maps the event field names used by downstream systems to their source columns.
EVENT_FIELDS = {
    "guid": "guid",
    "sessionId": "session_id",
    "eventId": "event_name",
    "timeStamp": "event_ts",
    "eventInfo": "properties",
}


def event_json() -> Column:
    return json.encode(EVENT_FIELDS)


def filter_by_event_name(events: DataFrame, *names: str) -> DataFrame:
    """Return events whose name exactly matches one of ``names``."""
    return events.where(col("event_name").isin(*names))


def filter_timestamped_events(events: DataFrame, *required_cols: str) -> DataFrame:
    """Keep events with non-null required columns and a valid ``event_ts``, and add ``event_at``."""
    valid_events = filter_not_null(events, *required_cols).where(
        is_valid_epoch_ms("event_ts")
    )
    return valid_events.withColumn("event_at", from_epoch_ms("event_ts"))


def quarantine_window_overflows(
    job: Job, events: DataFrame, size: timedelta, slide: timedelta | None = None
) -> None:
    """Quarantine events with a window bound outside the timestamp range, once per event."""
    overflow_events = events.where(~has_valid_window_bounds("event_ts", size, slide))
    job.set_aside(UNWINDOWED, overflow_events.select("seq", "event_ts"))


def prepare_window_events(
    job: Job, events: DataFrame, size: timedelta, slide: timedelta | None = None
) -> DataFrame:
    """Quarantine window overflows and return the timestamped events.

    With sliding windows, a quarantined event still counts toward its other, in-range windows.
    """
    quarantine_window_overflows(job, events, size, slide)
    return filter_timestamped_events(
        events if slide else events.where(has_valid_window_bounds("event_ts", size))
    )


def prepare_session_events(job: Job, events: DataFrame, gap: timedelta) -> DataFrame:
    """Return timestamped events, quarantining any whose session end overflows the timestamp range."""
    has_valid_end = is_valid_epoch_ms("event_ts", spare=gap)
    job.set_aside(UNWINDOWED, events.where(~has_valid_end).select("seq", "event_ts"))
    return filter_timestamped_events(events.where(has_valid_end))
