"""Parquet tables for batch jobs whose reruns overwrite daily partitions or the whole table."""

from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession

from airtally.periods import ALL_DAYS
from airtally.sinks.batch_table import BatchTable


class DailyTable:
    """A table partitioned by day. Each run is a batch in ``runs``, and reads use the latest run for each day."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_column: str = "day"
    ):
        self.runs = BatchTable(spark, path, schema, day_column)

    def replace_days(
        self, rows: DataFrame, covered_days: Container[str] = frozenset()
    ) -> None:
        """Overwrite the days present in ``rows`` and clear the remaining ``covered_days``. Other days are unchanged."""
        run_id = self.runs.next_batch_id()
        self.runs.write(rows.hint("rebalance", self.runs.split_by), run_id)
        self.clear_days(covered_days, run_id)

    def clear_days(self, days: Container[str], run_id: int) -> None:
        """Write an empty segment for each of ``days`` whose latest segment predates ``run_id``."""
        for segment in self.runs.latest_segments(days):
            if segment.batch_id < run_id:
                self.runs.write_empty(segment.part, run_id)

    def read(self, days: Container[str] = ALL_DAYS) -> DataFrame:
        """Return the current rows for the given days (all days by default)."""
        return self.runs.read_segments(self.runs.latest_segments(days)).drop("batch_id")

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by later runs. The table never deletes them."""
        return sorted(
            segment.folder
            for segment in set(self.runs.segments()) - set(self.runs.latest_segments())
        )


class SnapshotTable:
    """An unpartitioned table that exposes only the rows of the latest run."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.runs = BatchTable(spark, path, schema)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, even if the DataFrame is empty."""
        run_id = self.runs.next_batch_id()
        self.runs.write(rows, run_id)
        if not self.runs.segments_of(run_id):
            self.runs.write_empty(None, run_id)

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        return self.runs.read_segments(self.runs.latest_segments()).drop("batch_id")
