"""Report tables in a relational database. The JDBC driver must be on Spark's classpath."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from airtally.sinks.layout import conform_to_schema, empty_dataframe
from airtally.workspace import cached

_WRITE_OPTIONS = {
    "batchsize": "10000",
    "numPartitions": "8",
    "createTableColumnTypes": "job_id VARCHAR(64)",
}


@dataclass(frozen=True)
class Database:
    """A database at a JDBC ``url``, with Spark's JDBC options as ``properties``.

    Table and column names default to those of the report. To write to existing dashboard tables,
    map each report to its table in ``table_names`` and to that table's columns in ``column_names``.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def table(
        self, spark: SparkSession, job_id: str, report: str, schema: str
    ) -> "DatabaseTable":
        """Return the report's table scoped to ``job_id``, creating the table if it doesn't exist."""
        return DatabaseTable(spark, self, job_id, report, schema)


class DatabaseTable:
    """The JDBC equivalent of ``BatchTable``.

    Batch IDs restart with every new checkpoint, so rows have both a ``job_id`` and a ``batch_id``,
    and each job only accesses its own rows. Large tables need an index on these two columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        job_id: str,
        report: str,
        schema: str,
    ):
        self.spark = spark
        self.name = database.table_names.get(report, report)
        self._database = database
        self._job_id = job_id
        self._stored_names = dict(database.column_names.get(report, {}))
        fields = StructType.fromDDL(schema)
        selected_fields = [fields[name] for name in self._stored_names or fields.names]
        self._schema = (
            StructType(selected_fields).add("batch_id", "long").add("job_id", "string")
        )
        self._append(empty_dataframe(spark, self._schema))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, replacing any rows left by a previous attempt.

        A task that is lost just after committing inserts duplicates when it is retried. The
        final row count check detects this and fails the batch, so the replay can rewrite it.
        """
        tagged_df = df.withColumns(
            {"batch_id": lit(batch_id), "job_id": lit(self._job_id)}
        )
        with cached(conform_to_schema(tagged_df, self._schema)) as batch_df:
            expected = batch_df.count()
            self._withdraw(batch_id)
            self._append(batch_df)
        actual = self.read().filter(col("batch_id") == batch_id).count()
        if actual != expected:
            raise RuntimeError(
                f"{self.name} holds {actual} rows of batch {batch_id} instead of {expected}."
            )

    def read(self) -> DataFrame:
        """Return this job's rows with the report's column names, plus ``batch_id``."""
        df = self.spark.read.jdbc(
            self._database.url, self.name, properties=dict(self._database.properties)
        )
        report_names = {
            stored_name: name for name, stored_name in self._stored_names.items()
        }
        return (
            df.filter(col("job_id") == self._job_id)
            .drop("job_id")
            .withColumnsRenamed(report_names)
        )

    def _append(self, df: DataFrame) -> None:
        options = {**_WRITE_OPTIONS, **self._database.properties}
        df.withColumnsRenamed(self._stored_names).write.jdbc(
            self._database.url, self.name, "append", options
        )

    def _withdraw(self, batch_id: int) -> None:
        """Delete this job's rows for a batch over a direct connection, since Spark's JDBC writer can only insert."""
        jvm, url = self.spark._jvm, self._database.url
        quote = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
        sql = f"DELETE FROM {self.name} WHERE {quote('job_id')} = ? AND {quote('batch_id')} = ?"
        properties = jvm.java.util.Properties()
        properties.update(self._database.properties)
        with (
            closing(
                jvm.java.sql.DriverManager.getConnection(url, properties)
            ) as connection,
            closing(connection.prepareStatement(sql)) as statement,
        ):
            statement.setString(1, self._job_id)
            statement.setLong(2, batch_id)
            statement.executeUpdate()
