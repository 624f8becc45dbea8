"""Key-value stores where a monitor publishes its counters and offsets so the next monitor can resume from them."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtally.operators.counters import COUNTER_KEY, DAILY_PREFIX, MINUTE_PREFIX
from airtally.operators.offsets import positions_in_hashes
from airtally.sinks.hashes import ConnectionFactory, publish_hashes
from airtally.sinks.keyed_table import KeyedTable
from airtally.sinks.schemas import COUNTER_SCHEMA
from airtally.sources.hashes import read_counters, read_hashes


class HashStore(Protocol):
    """Stores one ``counter_value`` per ``hash_key`` and ``hash_field``."""

    def publish(self, entries_df: DataFrame) -> None:
        """Upsert the given fields, leaving all others unchanged."""

    def counters(self) -> DataFrame:
        """Return the dashboard counter entries."""

    def positions(self, group_id: str) -> DataFrame:
        """Return the consumer group's committed ``next_offset`` for each partition."""


@dataclass(frozen=True)
class RemoteHashStore:
    """A hash store backed by a server such as Redis, accessed through the ``connect`` factory."""

    spark: SparkSession
    connect: ConnectionFactory

    def publish(self, entries_df: DataFrame) -> None:
        publish_hashes(entries_df, self.connect)

    def counters(self) -> DataFrame:
        return read_counters(self.spark, self.connect)

    def positions(self, group_id: str) -> DataFrame:
        return positions_in_hashes(
            read_hashes(self.spark, self.connect, [group_id]), group_id
        )


class ParquetHashStore:
    """A hash store backed by a Parquet ``table``, for deployments without a server. Each publish is atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, COUNTER_SCHEMA, COUNTER_KEY)

    def publish(self, entries_df: DataFrame) -> None:
        self.table.upsert(entries_df, self.table.next_batch_id())

    def counters(self) -> DataFrame:
        return self.table.read().filter(
            col("hash_key").rlike(rf"^({DAILY_PREFIX}|{MINUTE_PREFIX})[0-9]{{8}}\z")
        )

    def positions(self, group_id: str) -> DataFrame:
        return positions_in_hashes(self.table.read(), group_id)
