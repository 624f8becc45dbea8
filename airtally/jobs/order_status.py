"""A table with the current state of every order."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.orders import merge_statuses, order_status
from airtally.sinks.keyed_table import KeyedTable

_SCHEMA = (
    "order_id string NOT NULL, request_id string, result_code string, state string, decided_at timestamp, "
    "first_seen timestamp, last_seen timestamp"
)


class OrderStatusTable:
    """A merge-on-read table of order statuses.

    Merging uses only min and max, so loads may arrive in any order, overlap or repeat, and the merge can be
    deferred. A load writes its statuses without reading existing rows; they are merged on read or compaction.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = _StatusStore(spark, path, _SCHEMA, ["order_id"], fold_every=None)

    def start_from(self, facts: DataFrame) -> None:
        """Seed a new table from historical facts. No-op if the table already exists."""
        self._table.seed(order_status(facts))

    def upsert(self, facts: DataFrame) -> None:
        """Upsert the order statuses derived from ``facts``. The cost is independent of the table size."""
        self._table.upsert(order_status(facts), self._table.next_batch_id())

    def fold(self) -> None:
        """Compact the table to one row per order, so readers have nothing to merge."""
        self._table.fold()

    def read(self) -> DataFrame:
        """Return the current status, one row per order."""
        return self._table.read().drop("decided_at")


class _StatusStore(KeyedTable):
    def _merged(self, versions: DataFrame) -> DataFrame:
        return self._storable(merge_statuses(versions))
