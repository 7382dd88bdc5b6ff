"""Console sink for inspecting a running job's output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ConsoleSink:
    """Prints the first rows of each batch under a label. Can be used to mirror any output."""

    label: str
    max_rows: int = 20

    def write(self, rows: DataFrame, batch_id: int) -> None:
        print(f"{self.label}> batch {batch_id}")
        rows.show(self.max_rows, truncate=False)
