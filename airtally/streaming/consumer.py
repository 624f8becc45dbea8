"""Streaming jobs that read the log as a consumer group and commit their offsets."""

from abc import abstractmethod
from functools import partial
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airtally.operators.counters import compute_counters
from airtally.operators.digest import (
    build_digest,
    get_digest_offset_ranges,
    validate_records,
    get_digest_totals,
)
from airtally.operators.messages import NOTIFICATION, PARTITION_KEYS, POSITION_KEYS
from airtally.operators.offsets import (
    consumed_ranges,
    get_max_positions,
    positions_as_hashes,
)
from airtally.operators.reports import daily_overview
from airtally.periods import collect_distinct_days
from airtally.sinks.counter_table import CounterTable
from airtally.sinks.hash_stores import HashStore
from airtally.sinks.schemas import MEASURE_COLUMNS
from airtally.sources.kafka import batch_end_positions
from airtally.streaming.job import StreamJob
from airtally.workspace import cached, run_concurrently

DEFAULT_GROUP = "monitor"

_PROGRESS_SCHEMA = "group_id string, topic string, partition_id bigint, first_offset bigint, next_offset bigint, record_count bigint"


class Consumer(StreamJob):
    """Maintains the ``progress`` audit table of records consumed per partition, regardless of payload."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        provinces: DataFrame | None = None,
        group_id: str = DEFAULT_GROUP,
    ):
        super().__init__(spark, folder, provinces)
        self.group_id = group_id
        self.progress = self.keyed_table(
            "progress", _PROGRESS_SCHEMA, ("group_id", *PARTITION_KEYS)
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select(*POSITION_KEYS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.progress.upsert(
            self._progress_after(consumed_ranges(batch), batch_id), batch_id
        )

    def positions(self) -> DataFrame:
        """Return the ``next_offset`` of every known partition, from which another job can resume."""
        return get_max_positions(self.start_positions.read(), self.progress.read())

    def _progress_after(self, offset_ranges: DataFrame, batch_id: int) -> DataFrame:
        return self.progress.with_stored(
            offset_ranges.withColumn("group_id", lit(self.group_id)), batch_id
        ).selectExpr(
            *self.progress.key,
            "least(first_offset, stored.first_offset) AS first_offset",
            "greatest(next_offset, stored.next_offset) AS next_offset",
            "record_count + coalesce(stored.record_count, 0) AS record_count",
        )


class DigestedBatch(NamedTuple):
    """A batch's cached ``digest``, the request ``days`` of its notifications, and any ``rejects`` to quarantine."""

    id: int
    digest: DataFrame
    days: set[str]
    rejects: DataFrame | None = None


class ReportingConsumer(Consumer):
    """Writes tables from each batch's digest before committing progress, so offsets never get ahead of the data.

    Running totals are stored in those tables rather than Spark's state store, so they can be seeded
    from a previous deployment.
    """

    # The service to filter on, or None if the tables need more than one.
    service: ClassVar[str | None] = NOTIFICATION

    @abstractmethod
    def write_tables(self, batch: DigestedBatch) -> None:
        """Update the job's output tables with a batch."""

    def announce(self, batch: DigestedBatch) -> None:
        """Notify external systems after a batch's tables and progress are committed."""

    def prepare(self, records: DataFrame) -> DataFrame:
        return validate_records(records, self.service)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.write_digest(build_digest(batch), batch_id)

    def write_digest(
        self, digest: DataFrame, batch_id: int, rejects: DataFrame | None = None
    ) -> None:
        """Cache a batch's digest while writing its tables and progress. ``rejects`` is passed through uncached."""
        with cached(digest):
            # This also populates the cache. Otherwise, every write would launch tasks that block waiting for it.
            batch = DigestedBatch(
                batch_id,
                digest,
                collect_distinct_days(get_digest_totals(digest, NOTIFICATION)),
                rejects,
            )
            # Compute progress (one row per partition) during the table writes, so only its upsert has to wait.
            actions = partial(self.write_tables, batch), partial(
                self._progress_rows, batch
            )
            _, progress = run_concurrently(self.spark, actions)
            self.progress.upsert(progress, batch_id)
        self.announce(batch)

    def _progress_rows(self, batch: DigestedBatch) -> DataFrame:
        progress = self._progress_after(
            get_digest_offset_ranges(batch.digest), batch.id
        )
        return self.spark.createDataFrame(progress.toArrow(), progress.schema).coalesce(
            1
        )


class CounterConsumer(ReportingConsumer):
    """Maintains the dashboard's ``counters`` and publishes them to an optional ``key_value_store``.

    The next offset of every partition is also published, even for partitions with no consumed records.
    Otherwise, a replacement job would start those at the latest offset and miss the records in between.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        provinces: DataFrame | None = None,
        group_id: str = DEFAULT_GROUP,
        key_value_store: HashStore | None = None,
    ):
        super().__init__(spark, folder, provinces, group_id)
        self.counters = self.keep(CounterTable(spark, f"{folder}/counters"))
        self._store = key_value_store

    def take_over(self) -> Self:
        """Seed the counters and offsets from the store. A job that has run before resumes from its checkpoint."""
        self.counters.seed(self._store.counters())
        return self.begin_at(self._store.positions(self.group_id))

    def on_start(self) -> None:
        if self._store and self.progress.is_new():
            self._store.publish(self._as_hashes(self.start_positions.read()))

    def write_tables(self, batch: DigestedBatch) -> None:
        self.counters.add(
            compute_counters(get_digest_totals(batch.digest, NOTIFICATION)),
            batch.id,
            batch.days,
        )

    def announce(self, batch: DigestedBatch) -> None:
        if self._store:
            positions = get_max_positions(
                self.positions(),
                batch_end_positions(self.spark, self.checkpoint, batch.id),
            )
            self._store.publish(
                self.counters.changed_by(batch.id, batch.days).unionByName(
                    self._as_hashes(positions)
                )
            )

    def _as_hashes(self, positions: DataFrame) -> DataFrame:
        return positions_as_hashes(positions.withColumn("group_id", lit(self.group_id)))


class OverviewConsumer(ReportingConsumer):
    """Maintains the daily ``overview`` table."""

    def __init__(self, spark: SparkSession, folder: str, group_id: str = DEFAULT_GROUP):
        super().__init__(spark, folder, group_id=group_id)
        self.overview = self.keyed_table(
            "overview", f"day string, {MEASURE_COLUMNS}", ["day"], "day"
        )

    def write_tables(self, batch: DigestedBatch) -> None:
        self.overview.add(
            daily_overview(get_digest_totals(batch.digest, NOTIFICATION)),
            batch.id,
            batch.days,
        )
