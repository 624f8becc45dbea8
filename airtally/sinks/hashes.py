"""Publish ``(hash_key, hash_field, counter_value)`` rows to a key-value store such as Redis."""

from collections.abc import Callable, Iterator
from contextlib import closing
from decimal import Decimal
from functools import partial
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row

FIELDS_PER_REQUEST = 1000

ConnectionFactory = Callable[[], Any]


def publish_hashes(entries_df: DataFrame, connect: ConnectionFactory) -> None:
    """Write each entry to its hash field, using one connection per task.

    ``connect`` runs on the executors and returns a client with the ``pipeline`` and ``close``
    methods of the ``redis`` package. Values are set, never incremented, so task retries
    and batch replays are idempotent.
    """

    def publish_partition(rows: Iterator[Row]) -> None:
        chunk = list(islice(rows, FIELDS_PER_REQUEST))
        if not chunk:
            return
        with closing(connect()) as client:
            while chunk:
                pipeline = client.pipeline(transaction=False)
                for key, field, value in chunk:
                    pipeline.hset(key, field, _format_counter_value(value))
                pipeline.execute()
                chunk = list(islice(rows, FIELDS_PER_REQUEST))

    entries_df.select("hash_key", "hash_field", "counter_value").foreachPartition(
        publish_partition
    )


def make_redis_factory(url: str) -> ConnectionFactory:
    """Return a connection factory for a Redis URL. Requires the ``redis`` package on every node."""
    return partial(_open_redis, url)


def _open_redis(url: str) -> Any:
    try:
        import redis
    except ImportError as exc:
        raise RuntimeError(
            "Using Redis needs the 'redis' package on every machine."
        ) from exc
    return redis.Redis.from_url(url, decode_responses=True)


def _format_counter_value(value: Decimal | int) -> str:
    """Format a value, omitting the decimals of whole numbers so readers can parse counts as integers."""
    return str(int(value)) if value == int(value) else str(value)
