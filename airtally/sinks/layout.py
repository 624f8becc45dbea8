"""Shared helpers for Parquet tables with a declared schema and ``column=value`` partition directories."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally import files

_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return rows.selectExpr(
        *(f"cast({field.name} AS {field.dataType.simpleString()})" for field in schema)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins and unions with it."""
    null_columns = ", ".join(
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def publish_folders(
    rows: DataFrame, path: str, split_by: Sequence[str], name: str
) -> None:
    """Write ``rows`` to new directories ``path/[<column>=<value>/...]name``, publishing each one atomically.

    The directories are staged and renamed into place once all tasks have succeeded, whereas appending
    would move the files one by one. Parquet readers skip the staging directory because of its leading underscore.
    """
    spark = rows.sparkSession
    # Partition unpartitioned data by a constant so that empty input produces no directory.
    rows, columns = (
        (rows, split_by)
        if split_by
        else (rows.selectExpr("*", "0 AS whole"), ["whole"])
    )
    with files.transient_folder(spark, path, "_staging") as staging_dir:
        rows.write.partitionBy(*columns).options(**_NO_SUCCESS_MARKER).parquet(
            staging_dir, "append"
        )
        staged = files.children(
            spark, staging_dir, "/".join(f"{column}=*" for column in columns)
        )
        subpaths = (
            folder.split("/")[-len(columns) :] if split_by else [] for folder in staged
        )
        files.move_folders(
            spark,
            {
                folder: "/".join([path, *subpath, name])
                for folder, subpath in zip(staged, subpaths)
            },
        )


def folder_value(folder: str) -> str:
    """Extract the partition value from a ``column=value`` directory name."""
    return folder.rpartition("=")[2]
