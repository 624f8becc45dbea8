"""Read a previous deployment's state from a key-value store so a new monitor can resume from it."""

from collections.abc import Iterator, Sequence
from contextlib import closing

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airtally.functions.money import TOTAL_TYPE
from airtally.operators.counters import DAILY_PREFIX, MINUTE_PREFIX
from airtally.sinks.hashes import ConnectionFactory

_DAY_GLOB = "[0-9]" * 8


def read_hashes(
    spark: SparkSession, connect: ConnectionFactory, keys: Sequence[str]
) -> DataFrame:
    """Read the given hashes as ``(hash_key, hash_field, counter_value)`` rows. The client must return strings."""

    def fetch_entries(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with closing(connect()) as client:
            for chunk in chunks:
                entries = [
                    (key, *entry)
                    for key in chunk.hash_key
                    for entry in client.hgetall(key).items()
                ]
                yield pd.DataFrame(
                    entries, columns=["hash_key", "hash_field", "counter_value"]
                )

    keys_df = spark.createDataFrame(list(zip(keys)), "hash_key string")
    raw_df = keys_df.mapInPandas(
        fetch_entries, "hash_key string, hash_field string, counter_value string"
    )
    return raw_df.withColumn("counter_value", col("counter_value").cast(TOTAL_TYPE))


def read_counters(spark: SparkSession, connect: ConnectionFactory) -> DataFrame:
    """Read the dashboard counters for all days. Each day has two hash keys."""
    with closing(connect()) as client:
        keys = {
            key
            for prefix in (DAILY_PREFIX, MINUTE_PREFIX)
            for key in client.scan_iter(prefix + _DAY_GLOB)
        }
    return read_hashes(spark, connect, sorted(keys))
