"""Helpers for operator inputs: corpus tables, text columns and tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from airtally.session import set_defaults

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``. The table can be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b""))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    Several copies of each batch are held outside the JVM heap, and Spark's default limit is 64 MB.
    """
    set_defaults(spark, _SMALL_BATCH_CONF)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR.

    Only the driver opens the file; tasks receive its contents.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name)
