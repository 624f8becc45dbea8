"""Route rows to multiple tables in a single write."""

from collections import Counter
from collections.abc import Container, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when

from airtally.operators.skew import deal_in_order, top_n_per_key
from airtally.periods import ALL_DAYS
from airtally.sinks.batch_table import BatchTable, batch_folder
from airtally.sinks.layout import publish_folders, union_by_name

ROUTE_COLUMN = "table_name"


class RoutedTables:
    """Append-only tables under ``path/table_name=T``, each partitioned by day.

    A job that splits its input, e.g. into valid and rejected messages, sets each row's destination in
    the ``table_name`` column. The input is then parsed once, whereas separate writes would have to cache
    it or reparse it for each table. Columns that belong to other tables are stored as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, str],
        day_column: str,
    ):
        self.path = path
        self._day_column = day_column
        self._tables = {
            name: BatchTable(spark, f"{path}/{ROUTE_COLUMN}={name}", schema, day_column)
            for name, schema in schemas.items()
        }

    def __getitem__(self, name: str) -> BatchTable:
        return self._tables[name]

    def append(self, rows: DataFrame) -> int:
        """Append the rows to their destination tables as a new batch and return the batch ID."""
        batch_id = max(table.next_batch_id() for table in self._tables.values())
        publish_folders(
            self._own_columns(rows),
            self.path,
            [ROUTE_COLUMN, self._day_column],
            batch_folder(batch_id),
        )
        return batch_id

    def missing(
        self, rows: DataFrame, key: Sequence[str], days: Container[str] = ALL_DAYS
    ) -> DataFrame:
        """Return the rows whose key is not in any table, using a null-safe anti join. Only ``days`` are scanned."""
        stored_df = union_by_name(
            table.read(days) for table in self._tables.values()
        ).select(struct(*key).alias("stored"))
        join_condition = [col(name).eqNullSafe(col(f"stored.{name}")) for name in key]
        return self._own_columns(rows).join(stored_df, join_condition, "left_anti")

    def distinct_missing(
        self, rows: DataFrame, rows_per_day: Mapping[str, int], order: Sequence[str]
    ) -> DataFrame:
        """Deduplicate ``rows`` and drop those already in their table. Only the days in ``rows_per_day`` are scanned.

        One shuffle detects both duplicates and existing rows. It keeps each day in a few tasks, sorted by
        ``order``, so the result can be appended directly without creating a small file per task and day.
        """
        input_df = self._own_columns(rows)
        stored_df = union_by_name(
            table.read(set(rows_per_day)).withColumns(
                {ROUTE_COLUMN: lit(name), "is_stored": lit(True)}
            )
            for name, table in self._tables.items()
        )
        row_counts = Counter(rows_per_day) + Counter(
            dict(stored_df.groupBy(self._day_column).count().collect())
        )
        partitioned_df = deal_in_order(
            union_by_name([input_df, stored_df]),
            self._day_column,
            row_counts,
            input_df.columns,
        )
        # Put the partition columns first so the write can reuse the deduplication sort.
        dedup_columns = list(
            dict.fromkeys(
                [ROUTE_COLUMN, self._day_column, *order, *input_df.columns, "task"]
            )
        )
        distinct_df = top_n_per_key(
            partitioned_df, dedup_columns, [desc("is_stored")], 1
        )
        return distinct_df.filter("is_stored IS NULL").select(*input_df.columns)

    def _own_columns(self, rows: DataFrame) -> DataFrame:
        """Project to the combined schema of all tables, nulling the columns a row's destination table lacks."""
        fields = {
            field.name: field
            for table in self._tables.values()
            for field in table.schema[:-1]
        }
        columns = []
        for name, field in fields.items():
            tables_with_column = [
                table_name
                for table_name, table in self._tables.items()
                if name in table.schema.names
            ]
            value = col(name) if name in rows.columns else lit(None)
            if len(tables_with_column) < len(self._tables):
                value = when(col(ROUTE_COLUMN).isin(tables_with_column), value)
            columns.append(value.cast(field.dataType).alias(name))
        return rows.select(ROUTE_COLUMN, *columns)
