"""Streaming test helpers for sending micro-batches, injecting failures and simulating batch history."""

from collections import Counter
from pathlib import Path

from airtally.sinks.keyed_table import COMPACTION_INTERVAL
from airtally.sources.stored_log import read_log_stream
from tests.builders import log


class FakeTopic:
    """A fake topic backed by a log directory that tests append batches to."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)
        self.size = 0
        folder.mkdir()

    def send(self, *messages):
        log(self.spark, messages, self.size).coalesce(1).write.parquet(
            self.folder, "append"
        )
        self.size += len(messages)
        return read_log_stream(self.spark, self.folder)


def fail_once_after(monkeypatch, target, method_name, batch_id):
    """Patch a ``(df, batch_id)`` method to raise once after processing the given batch. Return call counts per batch."""
    original_method = getattr(target, method_name)
    call_counts = Counter()

    def call_then_fail(df, current_batch_id):
        original_method(df, current_batch_id)
        call_counts[current_batch_id] += 1
        if (current_batch_id, call_counts[current_batch_id]) == (batch_id, 1):
            raise InterruptedError("planned stop")

    monkeypatch.setattr(target, method_name, call_then_fail)
    return call_counts


def simulate_batch_history(num_batches, folder):
    """Create directories for ``num_batches`` batches, all empty except the last compaction, which copies batch 0."""
    for first_batch_dir in list(Path(folder).rglob("batch_id=0")):
        table_dir = first_batch_dir.parents[2]
        compacted_dir = Path(str(table_dir).replace("/changes", "/folded"))
        for batch_id in range(1, num_batches):
            partition_path = f"era=0/generation={batch_id // 256}/batch_id={batch_id}"
            (table_dir / partition_path).mkdir(parents=True)
            if compacted_dir != table_dir and batch_id % COMPACTION_INTERVAL == 0:
                (last_compaction_dir := compacted_dir / partition_path).mkdir(
                    parents=True
                )
        for file in (
            first_batch_dir.glob("*.parquet") if compacted_dir != table_dir else ()
        ):
            (last_compaction_dir / file.name).write_bytes(file.read_bytes())


def count_cached_rows(monkeypatch, spark):
    """Patch ``persist`` and return a list that records the row count of each DataFrame persisted afterwards."""
    df_class, counts = type(spark.range(0)), []
    original_persist = df_class.persist
    monkeypatch.setattr(
        df_class,
        "persist",
        lambda df: counts.append(original_persist(df).count()) or df,
    )
    return counts
