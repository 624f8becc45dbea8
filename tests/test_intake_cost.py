"""Test the cost of message ingestion and its balance across tasks. All messages are synthetic."""

import re
from collections import Counter
from pathlib import Path

import pytest

from airtally.jobs.intake import MessageArchive, archive_log
from airtally.operators import skew
from airtally.sinks import routed_tables
from tests.builders import archive, at, log, request
from tests.compare import assert_rows, collect_rows
from tests.test_plans import physical_plan

ONE, TWO = "20240101", "20240102"


@pytest.fixture
def written(monkeypatch):
    """Return a list that captures every DataFrame written by routed tables."""
    dfs, publish = [], routed_tables.publish_folders
    monkeypatch.setattr(
        routed_tables,
        "publish_folders",
        lambda df, *args: dfs.append(df) or publish(df, *args),
    )
    return dfs


@pytest.fixture
def task_sizes(monkeypatch):
    """Return a list that tracks rows per task for the latest archive load, with MIN_PIECE_ROWS set to 50."""
    sizes = []

    def record_partition_sizes(*args):
        partitioned_df = skew.deal_in_order(*args)
        sizes[:] = Counter(
            collect_rows(partitioned_df.selectExpr("spark_partition_id()"))
        ).values()
        return partitioned_df

    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 50)
    monkeypatch.setattr(routed_tables, "deal_in_order", record_partition_sizes)
    return sizes


def make_requests(day, count):
    return [request(at(days=day, seconds=n)) for n in range(count)]


def test_archive_shuffles_each_row_once(spark, output, written):
    counts_df = archive_log(
        output,
        archive(spark, make_requests(0, 3)),
        log(spark, make_requests(0, 5) + make_requests(1, 2)),
    )
    assert_rows(counts_df, [(ONE, 5, 2, 3), (TWO, 2, 2, 0)])
    assert [len(re.findall(r"\bExchange ", physical_plan(df))) for df in written] == [
        1,
        1,
    ]


def test_archive_limits_small_files_and_splits_large_day_across_tasks(
    spark, output, task_sizes
):
    small_day_messages = [
        message for day in range(1, 21) for message in make_requests(day, 40)
    ]
    MessageArchive(spark, output).load_rows(
        archive(spark, make_requests(0, 2400) + small_day_messages)
    )
    assert len(task_sizes) == 8 and max(task_sizes) < 500
    assert len(list(Path(output).rglob("*.parquet"))) < 21 + 8


def test_task_count_scales_with_existing_rows_in_day_partition(
    spark, output, task_sizes, monkeypatch
):
    message_archive = MessageArchive(spark, output)
    message_archive.load_rows(archive(spark, make_requests(0, 1999)))
    monkeypatch.setattr(skew, "MAX_TASK_ROWS", 100)
    message_archive.load_log(log(spark, make_requests(0, 1)))
    assert len(task_sizes) == 20 and max(task_sizes) < 150
    assert message_archive.tables["archive"].read().count() == 1999


@pytest.mark.parametrize("distinct_rows", [1, 1000])
def test_burst_at_single_timestamp_does_not_skew_tasks(
    spark, output, task_sizes, distinct_rows
):
    burst = [request(order_id=f"flood{n % distinct_rows}") for n in range(1000)]
    counts_df = archive_log(
        output, archive(spark, burst[:1]), log(spark, burst + make_requests(0, 2000))
    )
    assert_rows(
        counts_df,
        [(ONE, 2000 + distinct_rows, 1999 + distinct_rows, 1001 - distinct_rows)],
    )
    assert max(task_sizes) < 500


def test_archive_deduplication_distinguishes_null_empty_and_swapped_fields(
    spark, output, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 50)
    pairs = [(None, "1"), ("1", None), ("", "1"), (None, None), ("", "")]
    edge_cases = [
        request(order_id=order_id, province_code=code) for order_id, code in pairs
    ]
    null_time_requests = [request(append_time=None)] * 2
    log_df = log(spark, [*edge_cases, None, "", "{cut"])
    counts_df = archive_log(
        output,
        archive(spark, edge_cases[:3] * 30 + null_time_requests),
        log_df.union(log_df),
    )
    assert_rows(counts_df, [(None, 1, 0, 1), (ONE, 5, 2, 98)])
    tables = MessageArchive(spark, output).tables
    assert_rows(
        tables["archive"].read({ONE}).select("order_id", "province_code"), pairs
    )
    assert collect_rows(tables["unreadable"].read(), "record_offset", "payload") == [
        (5, None),
        (6, ""),
        (7, "{cut"),
    ]


def test_archiving_empty_input_stores_no_rows(spark, output):
    assert_rows(archive_log(output, archive(spark, []), log(spark, [])), [])
