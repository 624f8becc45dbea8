"""Test that per-trigger listings and reads scale with the micro-batch, not job history. Messages are synthetic."""

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from airtally import files
from airtally.plans.deployments import monitor_dashboard_tables
from airtally.sinks.batch_table import BatchTable
from airtally.sources.tables import PROVINCE_LINES_SCHEMA
from airtally.streaming.bursts import FailureBursts
from airtally.streaming.monitor import Monitor
from airtally.streaming.outcomes import RequestOutcomes
from airtally.streaming.rankings import MOST_ORDERS, LiveRanking
from airtally.streaming.running_totals import ClosedMinuteTrend, DeduplicatedTotals
from tests.builders import at, log, notification, payload, request, table
from tests.compare import assert_rows, collect_rows
from tests.streams import simulate_batch_history, count_cached_rows

BATCHES_PER_DAY = 28_800


def run_batch(job, batch_id, *days):
    messages = [
        build(at(days=d), ok)
        for d in days
        for build in (request, notification)
        for ok in (True, False, False)
    ]
    job.write_batch(
        job.prepare(log(job.spark, messages, first_offset=100 * batch_id)), batch_id
    )


def test_long_running_monitor_lists_only_recent_directories(
    spark, output, provinces, monkeypatch
):
    monitor = Monitor(spark, output, provinces)
    run_batch(monitor, 0, 0)
    for name in ("counters", "progress", "hourly_volume"):
        simulate_batch_history(BATCHES_PER_DAY, f"{output}/{name}")

    listings, original_children = [], files.children
    monkeypatch.setattr(
        files,
        "children",
        lambda *args: listings.append(original_children(*args)) or listings[-1],
    )
    run_batch(monitor, BATCHES_PER_DAY, 0)
    assert max(map(len, listings)) <= 256 and sum(map(len, listings)) < 3000
    assert ("A-20240101", "total", 6) in collect_rows(monitor.counters.read())


@pytest.mark.parametrize(
    "make_job",
    [
        Monitor,
        lambda spark, output, provinces: LiveRanking(
            spark, output, provinces, MOST_ORDERS
        ),
        lambda spark, output, provinces: LiveRanking(
            spark, output, provinces, MOST_ORDERS, timedelta(seconds=3)
        ),
        lambda spark, output, _: ClosedMinuteTrend(spark, output),
        lambda spark, output, _: DeduplicatedTotals(spark, output),
        lambda spark, output, _: FailureBursts(spark, output),
        lambda spark, output, _: RequestOutcomes(spark, output),
    ],
    ids=[
        "monitor",
        "leaderboard",
        "trigger ranking",
        "trend",
        "deduplication",
        "bursts",
        "outcomes",
    ],
)
def test_prunes_partitions_between_old_and_new_records(
    spark, output, provinces, monkeypatch, make_job
):
    job = make_job(spark, output, provinces)
    run_batch(job, 0, *range(7))

    scanned = []
    original_read = BatchTable.read_segments
    monkeypatch.setattr(
        BatchTable,
        "read_segments",
        lambda table, segments: scanned.extend(segments)
        or original_read(table, segments),
    )
    run_batch(job, 1, 0, 6)
    partitions = {segment.part for segment in scanned} - {None}
    assert {re.sub("(?<=.{8})10", "", partition) for partition in partitions} == {
        "20240101",
        "20240107",
    }


def test_request_matching_reads_prior_batches_once_and_never_rereads_current_batch(
    spark, topic, output, monkeypatch
):
    job = RequestOutcomes(spark, output).catch_up(
        topic.send(request(order_id="a"), notification(order_id="c"))
    )
    job.catch_up(topic.send(request(order_id="b")))

    rows_read = spark.sparkContext.accumulator(0)
    original_read = BatchTable.read_segments
    count_row_udf = udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_and_count(batch_table, segments):
        df = original_read(batch_table, segments)
        return df.filter(count_row_udf("order_id")) if "order_id" in df.columns else df

    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "read_segments", read_and_count)
        notifications = notification(order_id="a"), notification(ok=False, order_id="d")
        job.catch_up(
            topic.send(request(order_id="c"), request(order_id="d"), *notifications)
        )
    outcomes = collect_rows(job.outcomes.read(), "order_id", "outcome")
    assert outcomes == [
        ("a", "completed"),
        ("b", "waiting"),
        ("c", "completed"),
        ("d", "failed"),
    ]
    assert rows_read.value == 3


def test_monitor_scans_batch_once_and_caches_only_totals_and_rejects(
    spark, topic, output, provinces, monkeypatch
):
    invalid_payloads = ["{cut off", "{cut off", None, "{}"]
    records = topic.send(*invalid_payloads, *[request(), notification()] * 2000)
    log(spark, invalid_payloads[:1]).write.parquet(topic.folder, "append")

    monitor = Monitor(spark, output, provinces)
    cached_row_counts = count_cached_rows(monkeypatch, spark)
    query = monitor.start(records)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 4005
    assert 0 < sum(cached_row_counts) < 10
    assert ("A-20240101", "total", 2000) in collect_rows(monitor.counters.read())
    bad_json_rows = [
        (offset, invalid_payloads[offset], "bad_json") for offset in (0, 0, 1, 2)
    ]
    quarantined = monitor.quarantine.read().select("record_offset", "payload", "reason")
    assert_rows(quarantined, [*bad_json_rows, (3, "{}", "missing_service")])


def test_dashboards_process_full_log_in_one_batch_without_caching_it(
    spark, tmp_path, monkeypatch
):
    log(spark, [request(), notification()] * 2000).repartition(4).write.parquet(
        f"{tmp_path}/topup_log.parquet"
    )
    table(spark, PROVINCE_LINES_SCHEMA, [(1, "100 北京")]).write.parquet(
        f"{tmp_path}/province_lines.parquet"
    )

    cached_row_counts = count_cached_rows(monkeypatch, spark)
    ranking = monitor_dashboard_tables(spark, str(tmp_path)).filter(
        "table_name = 'api_general_top'"
    )
    assert collect_rows(ranking, "province", "total", "rank") == [("北京", 2000, 1)]
    assert 0 < sum(cached_row_counts) < 10


def test_many_invalid_records_are_quarantined_without_being_cached(
    spark, topic, output, provinces, monkeypatch
):
    # Synthetic data: a producer that has stopped sending the fee.
    invalid_requests = [request(chargefee=None, order_id=f"o{n}") for n in range(2000)]
    records = topic.send(*invalid_requests, notification(), notification(ok=False))

    cached_row_counts = count_cached_rows(monkeypatch, spark)
    monitor = Monitor(spark, output, provinces, dashboard_layout=True).catch_up(records)
    quarantined = monitor.quarantine.read().select("record_offset", "payload", "reason")
    assert_rows(
        quarantined,
        [
            (offset, payload(message), "bad_fee")
            for offset, message in enumerate(invalid_requests)
        ],
    )
    assert collect_rows(
        monitor.reports["top_provinces"].read(), "order_count", "success_count"
    ) == [(2, 1)]
    assert collect_rows(monitor.progress.read(), "next_offset", "record_count") == [
        (2002, 2002)
    ]
    assert 0 < sum(cached_row_counts) < 10
    assert not list(Path(output).glob("_staging*"))


def test_deduplication_keeps_no_streaming_state(spark, topic, output):
    job = DeduplicatedTotals(spark, output).catch_up(topic.send(notification()))
    assert not Path(job.checkpoint, "state").exists()
