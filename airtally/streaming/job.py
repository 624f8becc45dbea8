"""Base class for streaming jobs: checkpoint and table layout, and processing-time or available-now triggers."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Any, ClassVar, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airtally import files
from airtally.operators.messages import PARTITION_KEYS
from airtally.session import TIMESTAMP_PUSHDOWN_SETTINGS, set_defaults
from airtally.sinks.batch_table import SEED_BATCH, BatchTable
from airtally.sinks.keyed_table import COMPACTION_INTERVAL, KeyedTable
from airtally.sinks.layout import folder_value, empty_dataframe
from airtally.sinks.packed_table import CompactedTable
from airtally.workspace import materialize, run_concurrently

# For state that grows with time rather than data volume. Every state partition writes a file per batch.
STATE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "8"}

_POSITIONS_SCHEMA = "topic string, partition_id bigint, next_offset bigint"
# Start jobs one at a time so that session settings don't leak between them.
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that can be stopped at any time and restarted from the same ``folder``.

    Spark's checkpoint records the offsets of each batch and replays unfinished batches. Table
    writes are idempotent per batch, so every record is counted exactly once.
    No job uses a watermark, so late records are never dropped.

    Jobs that use the province lookup table snapshot it into their folder on each start and read that snapshot.
    """

    default_interval: ClassVar[str] = "3 seconds"
    output_mode: ClassVar[str] = "append"
    # Session settings applied at stream start unless the user has overridden them. Cached batch data
    # is short-lived, so compression is disabled, and small, so its partitions may be coalesced.
    stream_defaults: ClassVar[dict[str, str]] = TIMESTAMP_PUSHDOWN_SETTINGS | {
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }

    def __init__(
        self, spark: SparkSession, folder: str, provinces: DataFrame | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"
        self.provinces = self._province_source = provinces
        self._keyed_tables: list[KeyedTable] = []
        self._packed_tables: list[CompactedTable] = []
        self.start_positions = self.batch_table("start_positions", _POSITIONS_SCHEMA)

    @abstractmethod
    def prepare(self, records: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    def on_start(self) -> None:
        """Hook called before each start of the stream."""

    def begin_at(self, positions: DataFrame) -> Self:
        """Set the starting offsets, skipping earlier records. Has no effect if the job already has a checkpoint."""
        if not self._has_checkpoint():
            self.start_positions.write(positions, SEED_BATCH)
        return self

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that triggers one micro-batch per ``interval`` until stopped."""
        return self._start(records, processingTime=interval or self.default_interval)

    def catch_up(self, records: DataFrame) -> Self:
        """Process all currently available records, then stop."""
        self._start(records, availableNow=True).awaitTermination()
        return self

    def pack(self) -> None:
        """Compact small files in the job's append-only tables. Safe to call while the stream is running."""
        run_concurrently(self.spark, [table.pack for table in self._packed_tables])

    def superseded_folders(self) -> list[str]:
        """List obsolete folders that can be safely deleted while the job is running."""
        return [
            folder
            for table in self._keyed_tables + self._packed_tables
            for folder in table.superseded_folders()
        ]

    def job_id(self) -> str:
        """Get or create the ID, persisted in the job folder, that identifies this job's batches in a shared database."""
        if not files.children(self.spark, self.folder, "job_id=*"):
            files.make_folder(self.spark, f"{self.folder}/job_id={uuid4().hex}")
        return folder_value(files.children(self.spark, self.folder, "job_id=*")[0])

    def batch_table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> BatchTable:
        """Return an append-only table in the job folder."""
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, partition_by)

    def packed_table(self, name: str, schema: str) -> CompactedTable:
        """Register and return an append-only table that is read in full and therefore benefits from compaction."""
        self._packed_tables.append(
            CompactedTable(self.spark, f"{self.folder}/{name}", schema)
        )
        return self._packed_tables[-1]

    def keyed_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        partition_by: str | None = None,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> KeyedTable:
        """Register and return a table that supports upserts."""
        return self.keep(
            KeyedTable(
                self.spark,
                f"{self.folder}/{name}",
                schema,
                key,
                partition_by,
                fold_every,
            )
        )

    def keep(self, table: KeyedTable) -> KeyedTable:
        """Register a table so that ``superseded_folders`` covers it."""
        self._keyed_tables.append(table)
        return table

    def adopt(self, batch: DataFrame) -> DataFrame:
        """Rebind the batch to the job's own Spark session.

        A stateful stream disables adaptive query execution in its session, which would produce one
        small file per state partition for every batch.
        """
        return empty_dataframe(self.spark, batch.schema).union(batch)

    def _start(self, records: DataFrame, **trigger: Any) -> StreamingQuery:
        if not self._has_checkpoint() and files.children(
            self.spark, self.folder, "{*,*/*,*/*/*}/era=[0-9]*"
        ):
            raise RuntimeError(
                f"{self.folder} has results but no checkpoint. Batch numbers would start again and mix "
                "with the old ones, so restore the checkpoint or use a new folder."
            )
        if self._province_source is not None:
            self.provinces = materialize(
                self._province_source, "list", f"{self.folder}/provinces"
            )
        self.on_start()
        writer = (
            self.prepare(self._unread(records))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        with _session_defaults(records.sparkSession, self.stream_defaults):
            return writer.start()

    def _has_checkpoint(self) -> bool:
        return bool(files.children(self.spark, self.folder, "checkpoint/metadata"))

    def _unread(self, records: DataFrame) -> DataFrame:
        if not self.start_positions.segments():
            return records
        with_start_offsets = records.join(
            self.start_positions.read(), list(PARTITION_KEYS), "left"
        )
        return with_start_offsets.filter(
            "next_offset IS NULL OR record_offset >= next_offset"
        ).select(*records.columns)


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session defaults. A stream copies its settings at startup, so they can be unset afterwards."""
    with _START_LOCK:
        applied_keys = set_defaults(spark, defaults)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
