"""Kafka source for live messages. Requires the spark-sql-kafka connector on the classpath."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json

# Sentinel values for a partition's latest and earliest offsets in the connector's offset JSON.
_OFFSET_SENTINELS = {"latest": -1, "earliest": -2}

# 10,000 records per second with a three-second trigger interval.
RECORDS_PER_PARTITION_AND_BATCH = 30_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic and its partition count. ``options``, such as security settings, are passed to the connector."""

    servers: str
    name: str
    partitions: int
    options: Mapping[str, str] = field(default_factory=dict)

    def follow(
        self,
        spark: SparkSession,
        offsets_df: DataFrame | None = None,
        start: str = "latest",
    ) -> DataFrame:
        """Read the topic as a stream of log records.

        Each partition starts at its offset in ``offsets_df`` (topic, partition_id, next_offset), falling
        back to ``start`` ("earliest" or "latest"). Both are ignored once the job has a checkpoint.
        """
        return as_log_records(
            spark.readStream.format("kafka")
            .options(**self.reader_options(offsets_df, start))
            .load()
        )

    def reader_options(
        self, offsets_df: DataFrame | None = None, start: str = "latest"
    ) -> dict[str, str]:
        """Build the connector options used by ``follow``."""
        if start not in _OFFSET_SENTINELS:
            raise ValueError(f"start must be 'latest' or 'earliest', not {start!r}.")
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                start
                if offsets_df is None
                else self._starting_offsets(offsets_df, start)
            ),
            "maxOffsetsPerTrigger": str(
                RECORDS_PER_PARTITION_AND_BATCH * self.partitions
            ),
            **self.options,
        }

    def _starting_offsets(self, offsets_df: DataFrame, start: str) -> str:
        """Build the ``startingOffsets`` JSON. The connector requires it to list exactly the topic's partitions."""
        topic_df = offsets_df.filter(
            (col("topic") == self.name)
            & col("partition_id").between(0, self.partitions - 1)
        )
        offsets = dict.fromkeys(range(self.partitions), _OFFSET_SENTINELS[start])
        offsets.update(topic_df.select("partition_id", "next_offset").collect())
        return json.dumps({self.name: offsets})


def batch_end_positions(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """Return each partition's ``next_offset`` after a batch, including idle partitions. Empty for non-Kafka sources.

    Spark writes these offsets to the checkpoint before the batch starts, in the connector's offset JSON format.
    """
    lines_df = spark.read.text(f"{checkpoint_dir}/offsets/{batch_id}").filter(
        col("value").rlike(r'^\{"[^"]+":\{"\d+":')
    )
    topics_df = lines_df.select(
        explode(from_json("value", "map<string, map<string, bigint>>")).alias(
            "topic", "ends"
        )
    )
    end_offsets_df = topics_df.select("topic", explode("ends"))
    return end_offsets_df.selectExpr(
        "topic", "bigint(key) AS partition_id", "value AS next_offset"
    )


def as_log_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the stored log schema."""
    return kafka_df.selectExpr(
        "topic",
        "bigint(partition) AS partition_id",
        "offset AS record_offset",
        "timestamp AS append_time",
        "string(key) AS record_key",
        "string(value) AS payload",
    )
