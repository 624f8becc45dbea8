"""Storage-agnostic file utilities built on the session's Hadoop FileSystem."""

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_MOVES_PER_THREAD = 16


def children(spark: SparkSession, folder: str, *patterns: str) -> list[str]:
    """List the paths under ``folder`` matching any of the glob patterns. Empty if the folder doesn't exist.

    Only directory levels with a wildcard are listed. With multiple patterns, this holds only if each has a slash.
    """
    if set(folder) & set("*?[]{}"):
        raise ValueError(
            f"{folder} would be read as a pattern, so its tables would seem empty."
        )
    pattern = patterns[0] if len(patterns) == 1 else f"{{{','.join(patterns)}}}"
    hadoop_path, fs = _get_path_and_filesystem(spark, f"{folder}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM, since fetching thousands of them one by one over Py4J takes seconds.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\t")
        .split("\t")
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    hadoop_path, fs = _get_path_and_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder and any missing parents."""
    hadoop_path, fs = _get_path_and_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def transient_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it recursively on exit."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
    hadoop_path, fs = _get_path_and_filesystem(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def move_folders(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Rename each folder to its target, which must not exist. Renames are round trips, so batches run in parallel."""

    def move_batch(folders: Sequence[str]) -> None:
        for folder in folders:
            (source, fs), (target, _) = _get_path_and_filesystem(
                spark, folder
            ), _get_path_and_filesystem(spark, targets[folder])
            fs.mkdirs(target.getParent())
            if fs.exists(target) or not fs.rename(source, target):
                raise OSError(f"{targets[folder]} could not be put in place.")

    folders = list(targets)
    batches = [
        folders[start : start + _MOVES_PER_THREAD]
        for start in range(0, len(folders), _MOVES_PER_THREAD)
    ]
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(move_batch, batches)
            if len(batches) > 1
            else map(move_batch, batches)
        )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of the path, so readers outside Spark resolve the same location."""
    hadoop_path, fs = _get_path_and_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _get_path_and_filesystem(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _get_java_class(spark: SparkSession, name: str):
    # Looking up the full name takes one Py4J call; chained attribute access takes one per dot.
    return getattr(spark._jvm, name)
