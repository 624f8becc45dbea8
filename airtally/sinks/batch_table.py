"""An append-only Parquet table whose rows are tagged with the ID of the batch that wrote them."""

import math
from collections.abc import Container, Iterable, Mapping, Sequence, Set
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from airtally import files
from airtally.periods import ALL_DAYS
from airtally.sinks.layout import (
    conform_to_schema,
    folder_value,
    empty_dataframe,
    publish_folders,
)

# Batch ID of a table's seed data. Streaming and batch jobs number their batches from 0.
SEED_BATCH = -1
ALL_PARTITIONS = ALL_DAYS
# The nested folder levels and the number of batches per folder at each level. A stream writes 28,800
# batches a day, and nesting lets it find recent batches without listing all the others.
BATCHES_PER_FOLDER = {"era": 256 * 256, "generation": 256, "batch_id": 1}


class Segment(NamedTuple):
    """The folder containing one batch's rows, within a single partition if the table is partitioned."""

    part: str | None
    batch_id: int
    folder: str


class BatchTable:
    """A table of immutable batch folders, laid out as ``path/[<split_by>=P/]era=E/generation=G/batch_id=N``.

    Use ``split_by`` to partition a growing table by a column such as day or hour. When ``partitions``
    is a set, other partitions are neither read nor listed. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, split_by: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.split_by = split_by
        self._split_columns = [split_by] if split_by else []
        self.schema = StructType.fromDDL(schema)
        if split_by and split_by not in self.schema.names:
            self.schema.add(split_by, "string")
        self.schema.add("batch_id", "long")

    def write(
        self, df: DataFrame, batch_id: int, partitions: Container[str] = ALL_PARTITIONS
    ) -> None:
        """Write one batch, whose rows must fall within ``partitions``. A replay writes only the missing folders."""
        written_partitions = [
            segment.part for segment in self.segments_of(batch_id, partitions)
        ]
        if written_partitions and not self.split_by:
            # Evaluate the batch anyway so that the streaming query commits its state.
            df.write.format("noop").mode("append").save()
            return
        pending_df = (
            df.filter(~col(self.split_by).isin(written_partitions))
            if written_partitions
            else df
        )
        publish_folders(
            conform_to_schema(pending_df, self.schema[:-1]),
            self.path,
            self._split_columns,
            batch_folder(batch_id),
        )

    def write_empty(self, partition: str | None, batch_id: int) -> None:
        """Record that a batch has no rows for a partition, since ``write`` creates no folder in that case."""
        empty_df = empty_dataframe(self.spark, self.schema).drop(
            "batch_id", *self._split_columns
        )
        empty_df.write.parquet(f"{self.path}/{self._folder_of(partition, batch_id)}")

    def read(
        self, partitions: Container[str] = ALL_PARTITIONS, before: int | None = None
    ) -> DataFrame:
        """Read rows with their ``batch_id``, optionally limited to ``partitions`` or to batch IDs below ``before``."""
        return self.read_segments(self.segments(partitions, before))

    def read_segments(self, segments: Sequence[Segment]) -> DataFrame:
        """Read the given segments, or return an empty DataFrame if there are none."""
        if not segments:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(segment.folder for segment in segments)).select(
            *self.schema.names
        )

    def segments(
        self,
        partitions: Container[str] = ALL_PARTITIONS,
        before: int | None = None,
        after: Mapping[str | None, int] | None = None,
    ) -> list[Segment]:
        """List segments with batch IDs strictly between ``after`` (per partition) and ``before``, oldest first."""
        matches, before = self._roots(partitions), (
            math.inf if before is None else before
        )
        for level, batch_count in BATCHES_PER_FOLDER.items():
            matches = [
                segment
                for segment in self._below(matches, level)
                if (after or {}).get(segment.part, -math.inf) - batch_count + 1
                < segment.batch_id
                < before
            ]
        return matches

    def latest_segments(
        self, partitions: Container[str] = ALL_PARTITIONS, before: int | None = None
    ) -> list[Segment]:
        """Return the latest segment of each partition, traversing only the newest folders."""
        return self._latest_below(
            self._roots(partitions),
            list(BATCHES_PER_FOLDER),
            math.inf if before is None else before,
        )

    def segments_of(
        self, batch_id: int, partitions: Container[str] = ALL_PARTITIONS
    ) -> list[Segment]:
        """List the segments written by one batch."""
        return self._find(
            self._folder_of(root.part, batch_id) for root in self._roots(partitions)
        )

    def next_batch_id(self) -> int:
        """Return the next batch ID, for jobs that don't assign their own."""
        return (
            max(
                (segment.batch_id for segment in self.latest_segments()),
                default=SEED_BATCH,
            )
            + 1
        )

    def _latest_below(
        self, parents: list[Segment], levels: list[str], before: float
    ) -> list[Segment]:
        if not levels:
            return parents
        latest, candidates = [], [
            child
            for child in self._below(parents, levels[0])
            if child.batch_id < before
        ]
        while candidates:
            newest = {child.part: child for child in candidates}
            latest += self._latest_below(list(newest.values()), levels[1:], before)
            resolved = {segment.part for segment in latest}
            candidates = [
                child
                for child in candidates
                if child.part not in resolved and child != newest[child.part]
            ]
        return latest

    def _roots(self, partitions: Container[str]) -> list[Segment]:
        if not self.split_by:
            return [Segment(None, SEED_BATCH, self.path)]
        if not isinstance(partitions, Set):
            existing_partitions = map(
                folder_value,
                files.children(self.spark, self.path, f"{self.split_by}=*"),
            )
            partitions = {
                partition
                for partition in existing_partitions
                if partition in partitions
            }
        return [
            Segment(partition, SEED_BATCH, f"{self.path}/{self.split_by}={partition}")
            for partition in partitions
        ]

    def _below(self, parents: Iterable[Segment], level: str) -> list[Segment]:
        children = self._find(
            f"{parent.folder}/*=*".removeprefix(f"{self.path}/") for parent in parents
        )
        if any(
            not child.folder.rpartition("/")[2].startswith(level) for child in children
        ):
            raise RuntimeError(
                f"{self.path} has batch folders that aren't nested, so their rows would be overlooked."
            )
        return children

    def _find(self, patterns: Iterable[str]) -> list[Segment]:
        """List folders matching glob patterns of equal depth, tagged and sorted by their lowest possible batch ID."""
        if not (patterns := list(patterns)):
            return []
        matches = []
        for path in files.children(self.spark, self.path, *patterns):
            components = path.split("/")[-1 - patterns[0].count("/") :]
            level, _, index = components[-1].partition("=")
            partition = folder_value(components[0]) if self.split_by else None
            matches.append(
                Segment(
                    partition,
                    int(index) * BATCHES_PER_FOLDER[level],
                    "/".join([self.path, *components]),
                )
            )
        return sorted(matches, key=attrgetter("batch_id"))

    def _folder_of(self, partition: str | None, batch_id: int) -> str:
        return (
            f"{self.split_by}={partition}/{batch_folder(batch_id)}"
            if self.split_by
            else batch_folder(batch_id)
        )


def batch_folder(batch_id: int) -> str:
    """Return a batch's folder path, relative to the table or partition root."""
    return "/".join(
        f"{level}={batch_id // batch_count}"
        for level, batch_count in BATCHES_PER_FOLDER.items()
    )
