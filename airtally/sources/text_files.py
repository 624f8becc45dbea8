"""Readers for UTF-8 text files: the province list, and log files with one JSON message per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    struct,
)

from airtally.functions.times import utc_day
from airtally.operators.provinces import parse_provinces


def read_province_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the province list from a hand-edited file of ``<code> <name>`` lines with no header."""
    # The last line for a code takes precedence, so preserve line order even if Spark reads the file in multiple splits.
    line_order = struct("_metadata.file_block_start", monotonically_increasing_id())
    return parse_provinces(
        spark.read.text(path).select(
            line_order.alias("line_no"), col("value").alias("line_text")
        )
    )


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read each line of every file under ``log_dir`` as a ``payload``, with its ``arrival_day`` and ``file_name``.

    The day comes from the nearest parent directory named ``<yyyyMMdd>`` or ``<anything>=<yyyyMMdd>``,
    falling back to the file's modification date in UTC.
    """
    path = col("_metadata.file_path")
    day_from_path = nullif(regexp_extract(path, "^.*[/=]([0-9]{8})/", 1), lit(""))
    return spark.read.text(log_dir, recursiveFileLookup=True).select(
        col("value").alias("payload"),
        coalesce(day_from_path, utc_day("_metadata.file_modification_time")).alias(
            "arrival_day"
        ),
        path.alias("file_name"),
    )
