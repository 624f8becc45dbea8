"""Test that streaming results match batch results regardless of record order, batching and restarts.

All messages, including the malformed ones, are synthetic.
"""

import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from airtally.cli import QUERIES
from airtally.operators.bursts import detect_failure_bursts, bucket_failures
from airtally.operators.offsets import start_positions
from airtally.plans.sql import build_statement
from airtally.sinks.batch_table import BatchTable
from airtally.sinks.hash_stores import ParquetHashStore
from airtally.sources.kafka import batch_end_positions
from airtally.sources.stored_log import read_log_stream, read_log
from airtally.sources.tables import Tables
from airtally.sources.text_files import read_province_file
from airtally.streaming.alerts import FailureRateAlerts
from airtally.streaming.bursts import FailureBursts
from airtally.streaming.consumer import CounterConsumer, OverviewConsumer
from airtally.streaming.job import StreamJob
from airtally.streaming.monitor import Monitor
from airtally.streaming.outcomes import RequestOutcomes
from airtally.streaming.rankings import MOST_FAILURES, LiveRanking
from airtally.streaming.report_feed import FailureFeed, HourlyVolumeFeed
from airtally.streaming.running_totals import ClosedMinuteTrend, DeduplicatedTotals
from tests.builders import at, facts, log, notification, request, table
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.rough_tables import LOG_FILES
from tests.streams import fail_once_after


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__.endswith("streams")],
)
def test_stream_matches_sql_with_out_of_order_batches_and_restart(
    spark, rough, monkeypatch, name
):
    original_catch_up = StreamJob.catch_up

    def catch_up_with_restart(job, records):
        calls = fail_once_after(monkeypatch, job, "write_batch", 1)
        with pytest.raises(StreamingQueryException, match="planned stop"):
            original_catch_up(job, records)
        original_catch_up(job, records)
        assert calls == Counter([*range(LOG_FILES), 1])
        return job

    monkeypatch.setattr(
        Tables,
        "log_stream",
        lambda _: read_log_stream(spark, f"{rough.folder}/topup_log.parquet", 1),
    )
    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_restart)
    assert_matches_sql(
        QUERIES[name](spark, rough.folder), build_statement(name), rough.folder
    )


def test_monitor_partial_write_commits_no_offsets_and_replay_is_idempotent(
    spark, topic, output, provinces, monkeypatch
):
    monitor = Monitor(spark, output, provinces).catch_up(
        topic.send(notification(), "{cut off")
    )
    fail_once_after(monkeypatch, monitor.reports["hourly_volume"], "write", 1)
    records = topic.send(notification(province_code="200"), request(ok=False))
    with pytest.raises(StreamingQueryException, match="planned stop"):
        monitor.catch_up(records)
    assert_rows(monitor.positions(), [("top-up", 0, 2)])

    monitor = Monitor(spark, output, provinces).catch_up(records)
    assert_rows(monitor.progress.read(), [("monitor", "top-up", 0, 0, 4, 4)])
    assert ("A-20240101", "total", 2) in collect_rows(monitor.counters.read())
    assert_rows(
        monitor.quarantine.read(), [("top-up", 0, 1, "{cut off", "bad_json", 0)]
    )
    assert collect_rows(
        spark.read.parquet(f"{output}/hourly_volume"), "batch_id", "amount"
    ) == [(0, 10), (1, 10)]
    assert collect_rows(
        monitor.reports["top_provinces"].read(), "batch_id", "province", "rank"
    ) == [
        (0, "北京", 1),
        (1, "广东", 1),
    ]
    assert collect_rows(
        monitor.reports["top_failing_provinces"].read(), "batch_id", "fail_count"
    ) == [(1, 1)]


def test_running_job_processes_new_records(spark, topic, output):
    feed = HourlyVolumeFeed(spark, output)
    query = feed.start(read_log_stream(spark, topic.folder), "100 milliseconds")
    try:
        topic.send(notification())
        # The first call may return after a trigger that listed the directory just before the file appeared.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        feed.summed("hourly_volume", "day", "hour"), [("20240101", "10", 1, 10)]
    )


@pytest.mark.parametrize("earlier", [[], [notification()]])
def test_consumer_seeks_to_latest_offsets_only_on_first_start(
    spark, topic, output, earlier
):
    def run_consumer():
        consumer = OverviewConsumer(spark, output).begin_at(
            start_positions(read_log(spark, topic.folder))
        )
        return consumer.catch_up(read_log_stream(spark, topic.folder))

    topic.send(*earlier)
    assert_rows(run_consumer().overview.read(), [])
    topic.send(notification(chargefee="0.60"))
    assert_rows(
        run_consumer().overview.read(), [("20240101", 1, 1, Decimal("0.60"), 1000)]
    )


def test_province_lookup_is_reloaded_on_each_start(spark, topic, output, tmp_path):
    for name in ("Old", "Renamed"):
        (tmp_path / "provinces.txt").write_text(f"100 {name}")
        feed = FailureFeed(
            spark, output, read_province_file(spark, f"{tmp_path}/provinces.txt")
        )
        feed.catch_up(topic.send(notification(ok=False)))
    assert_rows(
        feed.summed("province_hourly_failures", "province"),
        [("Old", 1), ("Renamed", 1)],
    )


def test_existing_output_without_checkpoint_raises(spark, topic, output):
    BatchTable(spark, f"{output}/hourly_volume", "id bigint").write(spark.range(1), 0)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        HourlyVolumeFeed(spark, output).catch_up(topic.send(notification()))


def test_deduplicates_across_restarts_and_preserves_session_config(
    spark, topic, output
):
    original_conf = spark.conf.getAll
    DeduplicatedTotals(spark, output).catch_up(
        topic.send(notification(order_id=None), notification(order_id=None))
    )
    records = topic.send(
        notification(order_id=None, append_time=at(days=400)),
        notification(order_id=None, chargefee="10.0"),
    )
    assert_rows(
        DeduplicatedTotals(spark, output).catch_up(records).totals.read(),
        [("20240101", "100", 2, 2, 20, 2000)],
    )
    assert spark.conf.getAll == original_conf


def test_late_notifications_are_routed_to_late_table(spark, topic, output):
    records = topic.send(
        notification(append_time=at(minutes=3, microseconds=-1)),
        notification(append_time=at(minutes=3)),
    )
    job = ClosedMinuteTrend(spark, output, grace=timedelta(minutes=2)).catch_up(records)
    assert_rows(job.trend.read(), [("20240101", "10", "00", 1, 1, 1)])
    assert collect_rows(job.late.read(), "record_offset", "amount") == [(1, 10)]


def test_province_enters_ranking_with_cumulative_count_and_displaces_another(
    spark, topic, output, provinces
):
    job = LiveRanking(spark, output, provinces, MOST_FAILURES)
    job.catch_up(
        topic.send(
            *(
                request(ok=False, province_code=code)
                for code in ("100", "200", "210", "220")
            )
        )
    )
    job.catch_up(topic.send(request(ok=False, province_code="220")))
    assert collect_rows(job.ranking.read(), "rank", "province_code", "fail_count") == [
        (1, "220", 2),
        (2, "100", 1),
        (3, "200", 1),
    ]


def test_alert_is_retracted_when_failure_rate_drops_below_threshold(
    spark, topic, output, provinces
):
    job = FailureRateAlerts(spark, output, provinces).catch_up(
        topic.send(*[request(ok=False)] * 4, *[request()] * 6)
    )
    assert (
        collect_rows(job.alerts.read(), "province", "fail_rate") == [("北京", 0.4)] * 4
    )
    assert_rows(job.catch_up(topic.send(request())).alerts.read(), [])


def test_bursts_extend_across_batches_and_merge_on_late_failure(spark, topic, output):
    def process_failures_at(*minutes):
        job = FailureBursts(spark, output).catch_up(
            topic.send(*(request(at(minutes=m), ok=False) for m in minutes))
        )
        return job.bursts.read().select(
            "first_time", "last_time", "fail_count", "attempt_count"
        )

    assert_rows(process_failures_at(810, 820), [])
    first_burst = (at(minutes=810), at(minutes=830), 3, 3)
    second_burst = (at(minutes=850), at(minutes=860), 3, 2)
    assert_rows(process_failures_at(830, 850, 850, 860), [first_burst, second_burst])
    assert_rows(process_failures_at(840), [(at(minutes=810), at(minutes=860), 7, 6)])


def test_attempts_are_deduplicated_per_burst(spark, topic, output):
    def send_failures(*failures):
        return topic.send(
            *(
                request(at(days=-age), ok=False, append_time=at(minutes=m))
                for m, age in failures
            )
        )

    job = FailureBursts(spark, output).catch_up(
        send_failures((-100, 2), (0, 9), *((m, 0) for m in range(10, 101, 10)))
    )
    job.catch_up(
        send_failures((95, 9), (110, 0), (110, 2), (200, 9), (200, 0), (200, 0))
    )
    expected = [
        ("o1", at(), at(minutes=110), 14, 3),
        ("o1", at(minutes=200), at(minutes=200), 3, 2),
    ]
    assert_rows(job.bursts.read().drop("last_day"), expected)


def test_pending_request_becomes_overdue_then_resolves_on_late_notification(
    spark, topic, output
):
    def process_messages(*messages):
        job = RequestOutcomes(spark, output).catch_up(topic.send(*messages))
        return job.outcomes.read().select("outcome", "notified_at")

    assert_rows(
        process_messages(request(), request(at(minutes=30), service_name="ping")),
        [("waiting", None)],
    )
    assert_rows(
        process_messages(request(at(days=3), service_name="ping")), [("overdue", None)]
    )
    assert_rows(
        process_messages(notification(ok=False, append_time=at(minutes=30))),
        [("failed", at(minutes=30))],
    )
    assert_rows(
        process_messages(notification(append_time=at(minutes=30))),
        [("completed", at(minutes=30))],
    )
    assert_rows(
        process_messages(request(at(minutes=-20), service_name="ping")),
        [("completed", at(minutes=30))],
    )


def test_outcomes_replay_is_idempotent_with_malformed_and_duplicate_records(
    spark, output
):
    # Synthetic data: messages missing an order ID or timestamp, and malformed payloads.
    first_batch = [request(order_id=order) for order in ("a", "b", "", None)] + [
        request(order_id="c", append_time=None)
    ]
    second_batch = [notification(order_id=order) for order in ("a", "c", None)] + [
        None,
        "",
        "{cut off",
    ]
    second_batch += [
        notification(order_id="b", append_time=None),
        notification(ok=False, order_id=""),
    ]
    job = RequestOutcomes(spark, output)
    for batch_id, messages in [
        (0, []),
        (1, first_batch),
        (1, first_batch),
        (2, second_batch),
        (2, second_batch),
    ]:
        records = log(spark, messages, 100 * batch_id)
        job.write_batch(job.prepare(records.union(records)), batch_id)
    expected = [
        ("a", "completed", at()),
        ("b", "waiting", None),
        ("", "failed", at()),
        ("c", "waiting", None),
    ]
    assert_rows(
        job.outcomes.read().select("order_id", "outcome", "notified_at"), expected * 2
    )


def test_long_bursts_with_late_failures_match_batch_results(spark, topic, output):
    rng = random.Random(3)
    minutes = [*range(0, 2400, 8), *(rng.randrange(2400, 3000) for _ in range(60))]
    failures = [
        request(at(days=-rng.randrange(3)), ok=False, append_time=at(minutes=m))
        for m in minutes
    ]
    late_failures = [failures.pop(index) for index in (330, 310, 250, 100, 99, 0)] + [
        failures[170]
    ]
    job = FailureBursts(spark, output)
    sent_messages = []
    for batch in (
        failures,
        late_failures[::3],
        late_failures[1::3],
        late_failures[2::3],
    ):
        sent_messages += batch
        result = job.catch_up(topic.send(*batch)).bursts.read().drop("last_day")
        assert_rows(
            result, detect_failure_bursts(bucket_failures(facts(spark, sent_messages)))
        )


@pytest.mark.parametrize("first_records", [0, 1])
def test_replacement_consumer_resumes_idle_partition_from_saved_offset(
    spark, topic, tmp_path, first_records
):
    store = ParquetHashStore(spark, str(tmp_path / "store"))
    old_consumer, new_consumer = (
        CounterConsumer(spark, str(tmp_path / name), key_value_store=store)
        for name in "ab"
    )
    start_offsets = [("top-up", 0, 0), ("top-up", 1, 7)]
    old_consumer.begin_at(
        table(
            spark,
            "topic string, partition_id bigint, next_offset bigint",
            start_offsets,
        )
    )
    old_consumer.catch_up(
        topic.send(notification())
        if first_records
        else read_log_stream(spark, topic.folder)
    )
    assert_rows(
        store.positions("monitor"), [("top-up", 0, first_records), ("top-up", 1, 7)]
    )

    idle_partition_records = log(spark, [notification()] * 3, first_offset=6).replace(
        0, 1, ["partition_id"]
    )
    idle_partition_records.write.parquet(topic.folder, "append")
    new_consumer.take_over().catch_up(read_log_stream(spark, topic.folder))
    assert ("A-20240101", "total", first_records + 2) in collect_rows(store.counters())
    assert_rows(
        store.positions("monitor"), [("top-up", 0, first_records), ("top-up", 1, 9)]
    )


def test_reads_end_offsets_of_all_kafka_partitions_from_checkpoint(spark, tmp_path):
    # Handwritten entry in Spark's offset log format for a Kafka source.
    metadata = '{"batchWatermarkMs":0,"conf":{"spark.sql.shuffle.partitions":"8"}}'
    lines = ["v1", metadata, '{"top-up":{"1":7,"0":4294967296}}']
    (tmp_path / "offsets").mkdir()
    (tmp_path / "offsets" / "3").write_text("\n".join(lines))
    assert_rows(
        batch_end_positions(spark, str(tmp_path), 3),
        [("top-up", 0, 2**32), ("top-up", 1, 7)],
    )
