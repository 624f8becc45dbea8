"""Map the six reports to the table and column names that existing dashboards read."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from airtally.sinks.packed_table import CompactedTable

# Dashboard table name and column mapping for each report. Despite its name, failNum holds
# the success count, as do the columns named count.
DASHBOARD_TABLES = {
    "province_hourly_failures": "api_general_province",
    "top_provinces": "api_general_top",
    "hourly_volume": "api_realtime_hour",
    "top_failing_provinces": "api_failProvince",
    "province_minute_volume": "api_minuteCount",
    "province_hourly_volume": "api_hourCount",
}
DASHBOARD_COLUMNS = {
    "province_hourly_failures": {
        "day": "date",
        "province": "province",
        "hour": "hour",
        "fail_count": "failCount",
    },
    "top_provinces": {
        "province": "province",
        "order_count": "total",
        "success_count": "failNum",
        "success_rate": "successRate",
        "rank": "rank",
    },
    "hourly_volume": {
        "day": "date",
        "hour": "hour",
        "amount": "money",
        "success_count": "count",
    },
    "top_failing_provinces": {"province": "province", "fail_count": "failCount"},
    "province_minute_volume": {
        "province": "province",
        "bucket": "date",
        "success_count": "Count",
        "amount": "money",
    },
    "province_hourly_volume": {
        "province": "province",
        "bucket": "date",
        "success_count": "Count",
        "amount": "money",
    },
}


class DashboardTable:
    """A report in the dashboard schema. ``table_factory`` builds its ``stored`` table from a name and a DDL schema."""

    def __init__(
        self,
        table_factory: Callable[[str, str], CompactedTable],
        report: str,
        schema: str,
    ):
        self.name = DASHBOARD_TABLES[report]
        self._names = DASHBOARD_COLUMNS[report]
        fields = StructType.fromDDL(schema)
        ddl = ", ".join(
            f"{target} {fields[source].dataType.simpleString()}"
            for source, target in self._names.items()
        )
        self.stored = table_factory(self.name, ddl)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch of report rows."""
        self.stored.write(df.select(*self._names).toDF(*self._names.values()), batch_id)

    def read(self) -> DataFrame:
        """Return the rows with the report's original column names, plus ``batch_id``."""
        return self.stored.read().toDF(*self._names, "batch_id")
