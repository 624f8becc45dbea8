"""An append-only streaming table whose many small batches can be compacted into a few large files."""

from pyspark.sql import DataFrame, SparkSession

from airtally.sinks.batch_table import BatchTable, Segment


class CompactedTable:
    """A stream appends one directory per batch under ``path``, and ``pack`` compacts them into ``<path>_packed``.

    A compacted segment holds the batches since the previous compaction and takes the last one's ID, so each row
    is copied once. Compaction only adds a directory alongside the table, so it is safe while the stream is running.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._batches = BatchTable(spark, path, schema)
        self._packs = BatchTable(
            spark, f"{path}_packed", f"{schema}, written_by bigint"
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch. Replays are idempotent, even after the batch has been compacted."""
        self._batches.write(df, batch_id)

    def read(self) -> DataFrame:
        """Return all rows, compacted or not, with their original ``batch_id``."""
        compacted = self._packs.segments()
        uncompacted_df = self._batches.read_segments(self._batches_after(compacted))
        if not compacted:
            return uncompacted_df
        compacted_df = (
            self._packs.read_segments(compacted)
            .drop("batch_id")
            .withColumnRenamed("written_by", "batch_id")
        )
        return compacted_df.unionByName(uncompacted_df)

    def pack(self) -> None:
        """Copy all uncompacted batches into a new compacted segment."""
        if uncompacted := self._batches_after(self._packs.latest_segments()):
            df = self._batches.read_segments(uncompacted).withColumnRenamed(
                "batch_id", "written_by"
            )
            self._packs.write(
                df.hint("rebalance").sortWithinPartitions("written_by"),
                uncompacted[-1].batch_id,
            )

    def superseded_folders(self) -> list[str]:
        """List the directories of batches that have been compacted. The table never deletes them."""
        superseded = (
            self._batches.segments(before=latest.batch_id + 1)
            for latest in self._packs.latest_segments()
        )
        return sorted(segment.folder for segments in superseded for segment in segments)

    def _batches_after(self, compacted: list[Segment]) -> list[Segment]:
        return self._batches.segments(
            after={segment.part: segment.batch_id for segment in compacted}
        )
