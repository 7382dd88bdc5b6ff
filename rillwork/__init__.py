"""Streaming analytics for app events on PySpark: windows, joins, rankings, CDC and sinks."""

from rillwork.sinks.tables import read_table
from rillwork.streaming.job import Job, Run

__all__ = ["Job", "Run", "read_table"]
