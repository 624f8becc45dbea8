"""Maintenance of the insert-only minute report, where each batch adds another row for a province and minute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from airtally.functions.money import total
from airtally.operators.reports import province_minute_volume
from airtally.sinks.keyed_table import KeyedTable
from airtally.sinks.layout import union_by_name

KEY = ("province", "minute_label")
_SCHEMA = "province string, minute_label string, success_count bigint, amount decimal(28,2), merge_action string"


def aggregate_by_minute(df: DataFrame) -> DataFrame:
    """Aggregate by province and minute. Identical rows all count, since two batches can have the same totals."""
    return df.groupBy(*KEY).agg(
        F.sum("success_count").alias("success_count"),
        total("amount").alias("amount"),
        count("*").alias("row_count"),
    )


def write_compacted_report(df: DataFrame, path: str) -> DataFrame:
    """Write the compacted report as a new table at ``path`` and return that table."""
    report = aggregate_by_minute(df)
    report.write.parquet(path)
    return df.sparkSession.read.schema(report.schema).parquet(path)


class MinuteReport:
    """A compacted minute report that merges each named increment of requests exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = KeyedTable(
            spark,
            path,
            f"{_SCHEMA}, applied_increment string",
            (*KEY, "applied_increment"),
        )

    def start_from(self, df: DataFrame) -> None:
        """Seed a new report from insert-only rows. No-op if the report already exists."""
        self._table.seed(_to_report_rows(df).withColumn("merge_action", lit("kept")))

    def merge(
        self, increment_name: str, requests: DataFrame, provinces: DataFrame
    ) -> bool:
        """Merge the requests unless ``increment_name`` was already applied. Returns whether they were merged.

        The name is recorded as a marker row in the same write, so the data and marker commit atomically.
        """
        if (
            not self._table.read()
            .filter(col("applied_increment") == increment_name)
            .isEmpty()
        ):
            return False
        batch_id = self._table.next_batch_id()
        increment_df = province_minute_volume(requests, provinces).withColumnRenamed(
            "bucket", "minute_label"
        )
        merged_df = self._table.with_stored(
            _to_report_rows(increment_df), batch_id
        ).selectExpr(
            *KEY,
            "success_count + coalesce(stored.success_count, 0) AS success_count",
            "amount + coalesce(stored.amount, 0) AS amount",
            "if(stored IS NULL, 'inserted', 'updated') AS merge_action",
        )
        marker_df = self.spark.sql(
            "SELECT :name AS applied_increment", {"name": increment_name}
        )
        self._table.upsert(union_by_name([merged_df, marker_df]), batch_id)
        return True

    def read(self) -> DataFrame:
        """Read the report. ``merge_action`` is the last action an increment applied to the key, or "kept" if none."""
        return (
            self._table.read()
            .filter(isnull("applied_increment"))
            .drop("applied_increment")
        )


def _to_report_rows(df: DataFrame) -> DataFrame:
    return aggregate_by_minute(df).withColumn(
        "applied_increment", lit(None).cast("string")
    )
