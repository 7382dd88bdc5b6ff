"""Track a stream's progress using the high-water mark of one of its columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rillwork.frames import create_single_row_df
from rillwork.plans.slices import position
from rillwork.streaming.job import Job

_END_OF_INPUT_SENTINEL = 2**65


@dataclass(frozen=True)
class BatchProgress:
    """A column's high-water mark before and after a batch. Timestamps are in microseconds."""

    previous: int | None
    current: int | None

    def had_reached(self, threshold: Column, margin: int = 0) -> Column:
        """Return whether earlier batches had advanced at least ``margin`` past ``threshold``."""
        return _is_past(self.previous, threshold, margin)

    def has_reached(self, threshold: Column, margin: int = 0) -> Column:
        return _is_past(self.current, threshold, margin)


class HighWaterMark:
    """Tracks a column's maximum across batches. End of input advances it past every value.

    With ``ordered``, the column defines arrival order, and a batch with values more than
    ``tolerance`` below the previous mark raises an error, because results that were already
    emitted should have included its rows.
    """

    def __init__(
        self,
        job: Job,
        name: str,
        column: str,
        ordered: bool = False,
        tolerance: int = 0,
    ):
        self._job = job
        self._column = column
        self._slack = tolerance
        self._checks_order = ordered and not job.run.allow_disorder
        self._saved = job.state_table(f"{name}.{column}")

    def advance(self, batch_df: DataFrame, batch_id: int) -> BatchProgress:
        state_df = self._saved.before(batch_id)
        previous = None if state_df is None else state_df.first()["mark"]
        if self._job.is_last(batch_id):
            return BatchProgress(previous, _END_OF_INPUT_SENTINEL)

        value = position(batch_df, self._column)
        batch_min, batch_max = batch_df.agg(F.min(value), F.max(value)).first()
        if (
            self._checks_order
            and None not in (previous, batch_min)
            and batch_min < previous - self._slack
        ):
            raise ValueError(
                f"Batch {batch_id} is out of order: its {self._column} goes back to {batch_min}, "
                f"after earlier batches reached {previous}."
            )
        current = max(
            (mark for mark in (previous, batch_max) if mark is not None), default=None
        )
        self._saved.write(
            create_single_row_df(self._job.spark, {"mark": current}), batch_id
        )
        return BatchProgress(previous, current)


def _is_past(mark: int | None, threshold: Column, margin: int) -> Column:
    if mark is None or mark - margin < -(2**63):
        return lit(False)
    return threshold <= min(mark - margin, 2**63 - 1)
