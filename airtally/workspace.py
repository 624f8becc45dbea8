"""Working folders on shared storage, so intermediate data survives executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from airtally.files import transient_folder
from airtally.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
Store = Callable[[DataFrame, str], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airtally-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared folder."""
    return f"{(parent or get_shared_folder(spark)).rstrip('/')}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str, parent: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back, computing them once and truncating their lineage."""
    path = new_folder_path(rows.sparkSession, label, parent)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a ``materialize`` function whose tables are deleted when the context exits."""
    with transient_folder(spark, get_shared_folder(spark), label) as folder:
        yield lambda rows, name: materialize(rows, name, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results, or raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
