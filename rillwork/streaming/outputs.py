"""Fan out a stream to multiple outputs in a single pass."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rillwork.frames import Transform, cached
from rillwork.streaming.job import Job


class SplitOutputs:
    """A sink that appends each named view of a batch to a separate table."""

    def __init__(self, job: Job, views: Mapping[str, Transform]):
        self.tables = {name: job.append_table(name) for name in views}
        self._job = job
        self._views = views

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            outputs = {
                self.tables[name]: view(batch_df) for name, view in self._views.items()
            }
            self._job.commit(batch_id, outputs)
