"""Daily sketches of order IDs, for estimating distinct counts over longer periods without rescanning messages."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.sketches import daily_order_summaries, distinct_orders
from airtally.sinks.keyed_table import KeyedTable

_SCHEMA = "day string, province_code string, message_count bigint, orders binary"


class OrderSummaries:
    """Stores one bounded-size sketch per day and province code."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, ["day"])

    def store(self, facts: DataFrame) -> None:
        """Write summaries for the days in ``facts``, replacing any existing summaries for those days."""
        self._table.upsert(daily_order_summaries(facts), self._table.next_batch_id())

    def estimates(self) -> DataFrame:
        """Estimate the distinct order count for each stored day and its trailing seven-day window."""
        return distinct_orders(self._table.read())
