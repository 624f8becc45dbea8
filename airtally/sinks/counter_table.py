"""Table storage for the dashboard counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from airtally.operators.counters import COUNTER_KEY, counter_day
from airtally.sinks.keyed_table import KeyedTable
from airtally.sinks.schemas import COUNTER_SCHEMA


class CounterTable(KeyedTable):
    """Counters partitioned by the day in their key, so a batch only reads and compacts the days it updates."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, COUNTER_SCHEMA, COUNTER_KEY, split_by="day")

    def _storable(self, df: DataFrame) -> DataFrame:
        day = when(counter_day().rlike(r"^[0-9]{8}\z"), counter_day()).otherwise("none")
        return super()._storable(df.withColumn("day", day))

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return super()._visible(stored_df).drop("day")
