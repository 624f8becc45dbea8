"""The monitor's input tables, stored in one directory as ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.facts import extract_facts, parse_facts
from airtally.operators.messages import MESSAGE_FIELDS, POSITION_KEYS, classify
from airtally.operators.provinces import parse_provinces
from airtally.sources.stored_log import LOG_SCHEMA, read_log_stream, read_log

ARCHIVE_SCHEMA = (
    ", ".join(f"{field} string" for field in MESSAGE_FIELDS) + ", append_time timestamp"
)
PROVINCE_LINES_SCHEMA = "line_no bigint, line_text string"
COMMITS_SCHEMA = "group_id string, topic string, partition_id bigint, next_offset bigint, saved_at timestamp"
COUNTER_HASHES_SCHEMA = "hash_key string, hash_field string, counter_value bigint"
MINUTE_REPORT_SCHEMA = (
    "province string, minute_label string, success_count bigint, amount decimal(18,2)"
)


@dataclass(frozen=True)
class Tables:
    """Reads the tables in ``folder``. Each may be a single Parquet file or a directory of Parquet files."""

    spark: SparkSession
    folder: str

    def log(self) -> DataFrame:
        """Read the raw records of the message topic."""
        return read_log(self.spark, self._path("topup_log"))

    def log_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the raw records of the message topic as a stream."""
        return read_log_stream(self.spark, self._path("topup_log"), files_per_batch)

    def log_index(self) -> DataFrame:
        """Read only the topic, partition, offset and ``append_time`` of each record."""
        return self._read("topup_log", LOG_SCHEMA).select(*POSITION_KEYS, "append_time")

    def archive(self) -> DataFrame:
        """Read the archived messages, which are parsed into fields but not validated."""
        return self._read("topup_archive", ARCHIVE_SCHEMA)

    def provinces(self) -> DataFrame:
        """Read the province lookup table, with one name per province code."""
        return parse_provinces(self._read("province_lines", PROVINCE_LINES_SCHEMA))

    def offset_commits(self) -> DataFrame:
        """Read the offset commit history of all consumer groups."""
        return self._read("offset_commits", COMMITS_SCHEMA)

    def counter_hashes(self) -> DataFrame:
        """Read the cumulative counters saved by previous runs."""
        return self._read("counter_hashes", COUNTER_HASHES_SCHEMA)

    def minute_report_rows(self) -> DataFrame:
        """Read the append-only per-minute report written by previous runs."""
        return self._read("minute_report_rows", MINUTE_REPORT_SCHEMA)

    def log_facts(self, service: str | None = None) -> DataFrame:
        """Return the log's valid messages, optionally filtered by service."""
        return parse_facts(self.log(), service)

    def archive_facts(self, service: str | None = None) -> DataFrame:
        """Return the archive's valid messages, optionally filtered by service."""
        return extract_facts(classify(self.archive()), service)

    def all_facts(self, service: str | None = None) -> DataFrame:
        """Return the union of valid archive and log messages, without the log position columns."""
        archive_df = self.archive_facts(service)
        return archive_df.unionByName(
            self.log_facts(service).select(*archive_df.columns)
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))
