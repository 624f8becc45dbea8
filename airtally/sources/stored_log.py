"""Batch and streaming readers for the message log stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from airtally import files

LOG_SCHEMA = "topic string, partition_id bigint, record_offset bigint, append_time timestamp, record_key string, payload string"
BYTES_PER_CORE_AND_BATCH = 256 << 20
# Pass as ``files_per_batch`` to read all available files in one batch.
UNLIMITED_FILES = (1 << 31) - 1


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all records of a stored log."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_log_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream records from a single log file, or from existing and new files in a directory.

    Each batch is limited to ``files_per_batch`` files or, by default, a byte size that scales with the core count.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader.option(
            "maxBytesPerTrigger",
            BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism,
        )
    if not files.is_file(spark, path):
        return reader.parquet(path)
    # The file source accepts a directory or glob but not a single file, so add braces to make the name a glob.
    directory, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{directory}{separator}{{{file_name}}}")
