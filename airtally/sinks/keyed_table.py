"""A Parquet table that supports upserts."""

from collections import Counter
from collections.abc import Container, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from airtally.sinks.batch_table import ALL_PARTITIONS, SEED_BATCH, BatchTable, Segment

COMPACTION_INTERVAL = 25


class KeyedTable:
    """A merge-on-read table: each batch stores only its changes, and reads use the latest batch for each key.

    Nothing is rewritten in place, so an interruption never loses data, and a replayed batch
    can read the table as it was ``before`` its first attempt. A key may cover several rows, such
    as one day's ranking, which are then replaced together. After ``fold_every`` changes, a partition
    is compacted into one segment, which limits the number of directories a reader lists and opens.
    A key must stay in one partition, and concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        split_by: str | None = None,
        fold_every: int | None = COMPACTION_INTERVAL,
    ):
        self.key = tuple(key)
        self._fold_every = fold_every
        self._changes = BatchTable(
            spark, f"{path}/changes", f"{schema}, is_deleted boolean", split_by
        )
        self._folded = BatchTable(
            spark, f"{path}/folded", f"{schema}, is_deleted boolean", split_by
        )

    def read(
        self, partitions: Container[str] = ALL_PARTITIONS, before: int | None = None
    ) -> DataFrame:
        """Return the current rows of the given partitions, or their state ``before`` a given batch."""
        return self._visible(self._current(partitions, before))

    def upsert(
        self, df: DataFrame, batch_id: int, partitions: Container[str] = ALL_PARTITIONS
    ) -> None:
        """Upsert ``df`` by key. All rows must belong to ``partitions``. Rows marked ``is_deleted`` are tombstones."""
        self._changes.write(self._storable(df), batch_id, partitions)
        if self._fold_every and batch_id >= self._fold_every:
            segment_counts = _count_segments_per_partition(
                *self._live_segments(partitions, batch_id + 1)
            )
            self._fold(
                {
                    partition
                    for partition, count in segment_counts.items()
                    if count > self._fold_every
                },
                batch_id,
            )

    def seed(self, df: DataFrame) -> None:
        """Load the initial rows, unless the table has already been written to."""
        if self.is_new():
            self.upsert(df, SEED_BATCH)

    def is_new(self) -> bool:
        """Return True if the table has never contained a row."""
        return (
            not self._changes.latest_segments() and not self._folded.latest_segments()
        )

    def with_stored(
        self, df: DataFrame, batch_id: int, partitions: Container[str] = ALL_PARTITIONS
    ) -> DataFrame:
        """Add a ``stored`` struct column with each key's row from before the batch, or null if there was none."""
        stored_df = self.read(partitions, before=batch_id).select(
            struct("*").alias("stored")
        )
        # Nullable keys need null-safe equality, but only plain equality lets the join reuse an earlier shuffle.
        operators = {
            name: "<=>" if self._changes.schema[name].nullable else "="
            for name in self.key
        }
        return df.join(
            stored_df,
            [expr(f"{name} {operators[name]} stored.{name}") for name in self.key],
            "left",
        )

    def add(
        self,
        increments_df: DataFrame,
        batch_id: int,
        partitions: Container[str] = ALL_PARTITIONS,
    ) -> None:
        """Increment the stored measures, given one row of increments per key. New keys start at 0."""
        non_measure_columns = {
            *self.key,
            self._changes.split_by,
            "is_deleted",
            "batch_id",
        }
        measures = [
            name
            for name in self._changes.schema.names
            if name not in non_measure_columns
        ]
        sums = {name: expr(f"{name} + coalesce(stored.{name}, 0)") for name in measures}
        self.upsert(
            self.with_stored(increments_df, batch_id, partitions).withColumns(sums),
            batch_id,
            partitions,
        )

    def changed_by(
        self, batch_id: int, partitions: Container[str] = ALL_PARTITIONS
    ) -> DataFrame:
        """Return the rows inserted or updated by the given batch."""
        return self._visible(
            self._changes.read_segments(self._changes.segments_of(batch_id, partitions))
        )

    def fold(self) -> None:
        """Compact every partition into a single segment, regardless of the compaction interval."""
        segment_counts = _count_segments_per_partition(
            *self._live_segments(ALL_PARTITIONS, None)
        )
        self._fold(
            {partition for partition, count in segment_counts.items() if count > 1},
            self.next_batch_id() - 1,
        )

    def next_batch_id(self) -> int:
        """Return the next batch ID, for jobs that don't supply their own."""
        return max(self._changes.next_batch_id(), self._folded.next_batch_id())

    def superseded_folders(self) -> list[str]:
        """List the directories not needed for reads or a replay of the last batch. The table never deletes them."""
        last_batch_id = self.next_batch_id() - 1
        compacted, changes = self._live_segments(ALL_PARTITIONS, last_batch_id)
        earlier_segments = self._folded.segments(
            before=last_batch_id
        ) + self._changes.segments(before=last_batch_id)
        return sorted(
            segment.folder for segment in set(earlier_segments) - {*compacted, *changes}
        )

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        """Return the rows from the latest batch for each key."""
        latest_id = F.max("batch_id").over(Window.partitionBy(*self.key))
        return (
            versions_df.withColumn("is_latest", col("batch_id") == latest_id)
            .filter("is_latest")
            .drop("is_latest")
        )

    def _storable(self, df: DataFrame) -> DataFrame:
        return (
            df
            if "is_deleted" in df.columns
            else df.withColumn("is_deleted", lit(False))
        )

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter("NOT is_deleted").drop("batch_id", "is_deleted")

    def _current(self, partitions: Container[str], before: int | None) -> DataFrame:
        compacted, changes = self._live_segments(partitions, before)
        df = self._changes.read_segments(changes)
        if compacted:
            df = df.unionByName(self._folded.read_segments(compacted))
        return (
            self._merged(df)
            if max(
                _count_segments_per_partition(compacted, changes).values(), default=0
            )
            > 1
            else df
        )

    def _live_segments(
        self, partitions: Container[str], before: int | None
    ) -> tuple[list[Segment], list[Segment]]:
        """Return each partition's latest compacted segment and the change segments written after it."""
        compacted = self._folded.latest_segments(partitions, before)
        return compacted, self._changes.segments(
            partitions,
            before,
            {segment.part: segment.batch_id for segment in compacted},
        )

    def _fold(self, partitions: set[str | None], batch_id: int) -> None:
        if partitions:
            self._folded.write(
                self._current(partitions, batch_id + 1).filter("NOT is_deleted"),
                batch_id,
                partitions,
            )
            for partition in partitions - {
                segment.part
                for segment in self._folded.segments_of(batch_id, partitions)
            }:
                self._folded.write_empty(partition, batch_id)


def _count_segments_per_partition(
    compacted: list[Segment], changes: list[Segment]
) -> Counter[str | None]:
    return Counter(segment.part for segment in compacted + changes)
