"""Test batch job reruns on identical and incremental input. Malformed payloads are synthetic."""

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from airtally.jobs.backfill import Backfill, store_top_failing_provinces
from airtally.jobs.corrections import CounterRepair, DailyTotals
from airtally.jobs.intake import FileReplay, MessageArchive, ValidatedLog, archive_log
from airtally.jobs.minute_report import MinuteReport, write_compacted_report
from airtally.jobs.order_status import OrderStatusTable
from airtally.jobs.order_summaries import OrderSummaries
from airtally.jobs.recovery import QuarantineRecovery
from airtally.operators.orders import order_status
from airtally.periods import DayRange
from airtally.sinks.batch_table import BatchTable
from airtally.sources.tables import COUNTER_HASHES_SCHEMA, MINUTE_REPORT_SCHEMA
from airtally.sources.text_files import read_log_files
from tests.builders import (
    START,
    archive,
    at,
    facts,
    log,
    notification,
    payload,
    request,
    table,
)
from tests.compare import assert_rows, collect_rows
from tests.streams import fail_once_after

ONE, TWO = "20240101", "20240102"
NEXT_DAY = at(days=1)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


def test_validating_overlapping_logs_adds_no_duplicates(spark, folder):
    validated_log = ValidatedLog(spark, folder)
    messages = [request(), None, request(service_name="ping"), None, request()]
    validated_log.load(log(spark, messages[:2]))
    validated_log.load(log(spark, messages))
    assert collect_rows(
        validated_log.tables["valid_messages"].read(), "record_offset", "order_id"
    ) == [(0, "o1"), (4, "o1")]
    assert collect_rows(
        validated_log.tables["quarantine"].read(), "record_offset", "reason"
    ) == [
        (1, "bad_json"),
        (3, "bad_json"),
    ]


def test_archive_deduplicates_rows_and_stores_unreadable_records_separately(
    spark, folder
):
    message_archive = MessageArchive(spark, folder)
    message_archive.load_rows(archive(spark, [request(order_id=None)] * 2))
    log_df = log(
        spark,
        [
            request(order_id=None),
            request(order_id=None, append_time=NEXT_DAY),
            "{}",
            "{}",
            "{cut",
            "{cut",
        ],
    )
    for _ in range(2):
        message_archive.load_log(log_df)
        assert collect_rows(
            message_archive.tables["archive"].read(), "arrival_day", "chargefee"
        ) == [
            (ONE, None),
            (ONE, "10"),
            (TWO, "10"),
        ]
        assert collect_rows(
            message_archive.tables["unreadable"].read(), "record_offset", "payload"
        ) == [(4, "{cut"), (5, "{cut")]


def test_archive_log_reports_added_and_dropped_counts_per_run(spark, folder):
    first_df = archive_log(
        folder,
        archive(spark, [request()] * 2),
        log(spark, [request(), request(NEXT_DAY), None]),
    )
    assert_rows(first_df, [(ONE, 1, 0, 2), (TWO, 1, 1, 0)])
    second_df = archive_log(
        folder,
        archive(spark, []),
        log(spark, [request(NEXT_DAY), notification(NEXT_DAY)], 3),
    )
    assert_rows(second_df, [(ONE, 1, 0, 0), (TWO, 2, 1, 1)])


def test_weekly_order_estimates_combine_summaries_from_separate_runs(spark, folder):
    for day, order_ids in ((START, "abx"), (NEXT_DAY, "bcc"), (START, "ab")):
        OrderSummaries(spark, folder).store(
            facts(spark, [request(day, order_id=order_id) for order_id in order_ids])
        )
    assert_rows(
        OrderSummaries(spark, folder).estimates(),
        [(ONE, "100", 2, 2, 2), (TWO, "100", 3, 2, 3)],
    )


def test_replaying_corrected_file_overwrites_day_partition_in_all_tables(
    spark, folder, tmp_path
):
    def replay(name, day, *lines):
        path = tmp_path / name / f"arrival_day={day}" / "gateway.log"
        path.parent.mkdir(parents=True)
        path.write_text("".join(f"{line}\n" for line in lines))
        job.load(read_log_files(spark, str(tmp_path / name)))

    job = FileReplay(spark, folder)
    replay(
        "first",
        ONE,
        payload(notification()),
        payload(request()),
        '{"serviceName":"ping"}',
        "",
    )
    replay("second", TWO, "{cut")
    assert_rows(job.summary(), [(ONE, 4, 1, 1, 1, 1, 10), (TWO, 1, 0, 0, 0, 1, 0)])
    ((file_name, *rejected),) = collect_rows(job.tables["quarantine"].read({TWO}))
    assert file_name.endswith(f"second/arrival_day={TWO}/gateway.log") and rejected == [
        "{cut",
        "bad_json",
        TWO,
    ]
    replay("mended", TWO, payload(notification(chargefee="3")))
    assert_rows(job.summary(), [(ONE, 4, 1, 1, 1, 1, 10), (TWO, 1, 0, 1, 0, 0, 3)])


def test_backfill_overwrites_only_days_in_range(spark, folder, provinces):
    backfill = Backfill(spark, folder)
    initial_messages = [
        notification(),
        notification(NEXT_DAY),
        request(NEXT_DAY),
        request(chargefee=""),
        request(NEXT_DAY, chargefee=""),
    ]
    backfill.run(archive(spark, initial_messages), provinces)
    assert collect_rows(backfill.quarantine.read(), "arrival_day", "reason") == [
        (ONE, "bad_fee"),
        (TWO, "bad_fee"),
    ]

    corrected_messages = [
        notification(chargefee="99"),
        notification(NEXT_DAY, ok=False, province_code="200"),
    ]
    backfill.run(archive(spark, corrected_messages), provinces, DayRange(TWO, TWO))
    assert_rows(
        backfill.summary(),
        [
            (ONE, 1, 0, 10, 1000, 1, 0, 0, 0, 0, None),
            (TWO, 1, 1, 0, 0, 1, 0, 0, 0, 0, None),
        ],
    )
    assert collect_rows(
        backfill.top_provinces.read(), "rank", "province", "order_count"
    ) == [(1, "北京", 1), (2, "广东", 1)]
    assert_rows(
        backfill.reports["hourly_volume"].read(),
        [(ONE, "10", 1, 10), (TWO, "10", 0, 0)],
    )
    assert collect_rows(backfill.quarantine.read(), "arrival_day") == [(ONE,)]


def test_backfill_aggregates_by_request_day_and_keeps_duplicate_rejects_by_arrival_day(
    spark, folder, provinces
):
    late = [
        notification(append_time=NEXT_DAY),
        *[notification(append_time=NEXT_DAY, chargefee="")] * 3,
    ]
    early = [
        notification(NEXT_DAY, append_time=START),
        notification(NEXT_DAY, append_time=START, chargefee=""),
    ]
    backfill = Backfill(spark, folder)
    backfill.run(
        archive(spark, [*late, *early, request(NEXT_DAY, request_id=None)]),
        provinces,
        DayRange(TWO, TWO),
    )
    assert collect_rows(backfill.summary(), "day", "order_count") == [(TWO, 1)]
    rejected_df = backfill.quarantine.read().select("arrival_day", "reason")
    assert_rows(rejected_df, [(TWO, "bad_fee")] * 3 + [(TWO, "bad_request_time")])


def test_daily_ranking_overwrite_preserves_other_days(spark, folder, provinces):
    def make_two_day_log(code):
        return log(
            spark,
            [
                request(province_code=code, order_id=TWO),
                request(NEXT_DAY, province_code=code),
            ],
        )

    store_top_failing_provinces(folder, make_two_day_log("100"), provinces)
    stored_df = store_top_failing_provinces(
        folder, make_two_day_log("200"), provinces, day=TWO
    )
    assert collect_rows(stored_df, "day", "province", "rank") == [
        (ONE, "北京", 1),
        (TWO, "广东", 1),
    ]


def test_incremental_merge_is_idempotent(spark, folder, provinces):
    initial_df = table(
        spark,
        MINUTE_REPORT_SCHEMA,
        [("北京", "20240101-10-00", 1, Decimal(5))] * 2 + [("x", "y", 0, Decimal(0))],
    )
    requests_df = facts(spark, [request(), request(ok=False, province_code=None)])
    merge_results = []
    for name in ("monday", "monday", "tuesday", "monday"):
        report = MinuteReport(spark, folder)
        report.start_from(initial_df)
        merge_results.append(report.merge(name, requests_df, provinces))
    assert merge_results == [True, False, True, False]
    expected = [
        ("北京", "20240101-10-00", 4, 30, "updated"),
        ("未知省份", "20240101-10-00", 0, 0, "updated"),
    ]
    assert_rows(report.read(), [*expected, ("x", "y", 0, 0, "kept")])


def test_compaction_does_not_overwrite_existing_table(spark, folder):
    report_df = table(spark, MINUTE_REPORT_SCHEMA, [("a", "b", 1, Decimal(5))] * 2)
    assert_rows(write_compacted_report(report_df, folder), [("a", "b", 2, 10, 2)])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_compacted_report(report_df, folder)


def test_order_status_upsert_is_idempotent_and_independent_of_load_order(
    spark, folder, rough
):
    status_table = OrderStatusTable(spark, folder)
    for batch_df in (rough.log_facts(), rough.archive_facts(), rough.log_facts()):
        status_table.upsert(batch_df)
    assert_rows(status_table.read(), order_status(rough.all_facts()))


def test_order_status_uses_min_result_code_as_final_tiebreaker(spark):
    codes = {
        "prefix": ["10", "1", "100"],
        "empty": ["a", ""],
        "wide": ["📶", "￮", "失"],
    }
    messages = [
        request(order_id=order_id, bussiness_rst=code)
        for order_id in codes
        for code in codes[order_id]
    ]
    expected = [
        (order_id, min(result_codes)) for order_id, result_codes in codes.items()
    ]
    assert_rows(
        order_status(facts(spark, messages)).select("order_id", "result_code"), expected
    )


def test_counter_repair_is_idempotent(spark, folder):
    job = CounterRepair(spark, folder)
    corrupt_counters = [
        ("A-20240101", "total", 9),
        ("B-20240101", "total-30", 9),
        ("A-1", "x", 9),
    ]
    job.store.seed(table(spark, COUNTER_HASHES_SCHEMA, corrupt_counters))
    notifications_df = facts(spark, [notification()])
    changes_df = job.repair(notifications_df)
    assert {action for (action,) in collect_rows(changes_df, "merge_action")} == {
        "inserted",
        "updated",
        "deleted",
        "kept",
    }
    repaired_rows = collect_rows(job.store.read())
    assert repaired_rows == collect_rows(
        changes_df.filter("new_value IS NOT NULL"),
        "hash_key",
        "hash_field",
        "new_value",
    )
    assert set(collect_rows(job.repair(notifications_df), "merge_action")) == {
        ("kept",)
    }
    assert collect_rows(job.store.read()) == repaired_rows


def test_daily_totals_use_midnight_cutoff_and_restatement_is_idempotent(spark, folder):
    totals = DailyTotals(spark, folder)
    midnight = at(hours=14)
    messages = [
        notification(),
        notification(append_time=midnight),
        notification(province_code=None, append_time=START),
    ]
    totals.restate(facts(spark, messages))
    assert_rows(
        totals.published.read(before=1), [(ONE, "100", 1, 10), (ONE, None, 1, 10)]
    )
    totals.restate(facts(spark, messages))
    assert totals.published.next_batch_id() == 2
    assert_rows(totals.published.read(), [(ONE, "100", 2, 20), (ONE, None, 1, 10)])
    assert_rows(totals.corrections.read(), [(ONE, "100", 1, 10, 2, 20, midnight)])


def test_backfill_clears_day_without_valid_messages(spark, folder, provinces):
    backfill = Backfill(spark, folder)
    backfill.run(
        archive(
            spark,
            [notification(), request(), notification(NEXT_DAY, province_code="200")],
        ),
        provinces,
    )
    backfill.run(
        archive(spark, [notification(chargefee="")]), provinces, DayRange(ONE, ONE)
    )
    assert collect_rows(backfill.summary(), "day") == [(TWO,)]
    assert_rows(backfill.top_provinces.read(), [("200", "广东", 1, 1, 1.0, 1.0, 1)])
    backfill.run(archive(spark, []), provinces)
    assert backfill.summary().isEmpty() and backfill.top_provinces.read().isEmpty()


def test_daily_ranking_is_deleted_for_day_without_valid_requests(
    spark, folder, provinces
):
    store_top_failing_provinces(
        folder, log(spark, [request(), request(NEXT_DAY)]), provinces
    )
    stored_df = store_top_failing_provinces(
        folder, log(spark, [request(chargefee="")]), provinces, day=ONE
    )
    assert collect_rows(stored_df, "day") == [(TWO,)]


def run_repair_and_get_total(job, notification_count):
    changes_df = job.repair(
        facts(job.changes.spark, [notification()] * notification_count)
    ).filter("hash_field = 'total'")
    return (
        changes_df.first().new_value,
        job.store.read().filter("hash_field = 'total'").first().counter_value,
    )


def test_counter_repair_applies_changes_after_noop_run(spark, folder):
    assert [
        run_repair_and_get_total(CounterRepair(spark, folder), n) for n in (1, 1, 3, 5)
    ] == [(1, 1), (1, 1), (3, 3), (5, 5)]


def test_counter_repair_recovers_from_interruption_between_writes(
    spark, folder, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    interrupted_job = CounterRepair(spark, folder)
    monkeypatch.setattr(interrupted_job.store, "upsert", raise_interrupted)
    with pytest.raises(InterruptedError):
        run_repair_and_get_total(interrupted_job, 2)
    assert run_repair_and_get_total(CounterRepair(spark, folder), 3) == (3, 3)


def test_published_totals_match_corrections_after_source_messages_change(spark, folder):
    totals = DailyTotals(spark, folder)
    for fee in (10, 70):
        late = notification(append_time=NEXT_DAY, chargefee=str(fee))
        totals.restate(facts(spark, [notification(), late, notification(NEXT_DAY)]))
        assert_rows(
            totals.corrections.read(), [(ONE, "100", 1, 10, 2, 10 + fee, NEXT_DAY)]
        )
        assert_rows(
            totals.published.read(), [(ONE, "100", 2, 10 + fee), (TWO, "100", 1, 10)]
        )
    totals.restate(facts(spark, [notification(province_code=None)]))
    assert_rows(totals.corrections.read(), [])
    assert_rows(totals.published.read(), [(ONE, None, 1, 10), (TWO, "100", 1, 10)])


def test_order_status_upsert_reads_no_stored_files_and_compaction_preserves_rows(
    spark, folder, monkeypatch
):
    status_table = OrderStatusTable(spark, folder)
    written_dfs = []
    write = BatchTable.write
    status_table.start_from(facts(spark, [request(), request(order_id="o2")]))
    with monkeypatch.context() as patch:
        patch.setattr(
            BatchTable,
            "write",
            lambda self, df, *args: written_dfs.append(df) or write(self, df, *args),
        )
        status_table.upsert(facts(spark, [notification(append_time=NEXT_DAY)]))
    assert [df.inputFiles() for df in written_dfs] == [[]]
    expected = [("o1", "completed", START, NEXT_DAY), ("o2", "pending", START, START)]
    assert_rows(status_table.read().drop("request_id", "result_code"), expected)
    status_table.fold()
    assert_rows(status_table.read().drop("request_id", "result_code"), expected)
    assert all("/folded/" in file for file in status_table.read().inputFiles())


def test_recovery_releases_records_with_unambiguous_fee_exactly_once_after_interruption(
    spark, folder, monkeypatch
):
    recoverable = [notification(chargefee="?")] * 2 + [
        request(ok=False, chargefee=None)
    ]
    unrecoverable = [
        request(chargefee="", order_id=order_id)
        for order_id in (None, "disputed", "alone")
    ]
    unrecoverable += [notification(chargefee="", receive_notify_time=""), "{cut"]
    fee_sources = [
        request(ok=False, chargefee="7.5"),
        request(chargefee="7.50"),
        request(order_id=None),
    ]
    fee_sources = facts(
        spark,
        fee_sources + [request(order_id="disputed", chargefee=fee) for fee in "12"],
    )
    log_df = log(spark, [*recoverable, *unrecoverable, request(chargefee="7.5")])

    job = QuarantineRecovery(spark, folder)
    job.start_from(log_df)
    fail_once_after(monkeypatch, job.totals, "add", 0)
    with pytest.raises(InterruptedError):
        job.release(fee_sources)
    for _ in range(2):
        job.start_from(log_df)
        job.release(fee_sources)
        expected = [
            (ONE, "reChargeNotifyReq", 2, 15, 2, 15),
            (ONE, "sendRechargeReq", 2, Decimal("7.5"), 1, 0),
        ]
        assert_rows(job.totals.read(), expected)
        assert_rows(job.quarantine.read().select("record_offset"), zip(range(3, 8)))
        released_df = job.released.read().select("record_offset", "payload", "fee")
        assert_rows(
            released_df,
            [
                (n, payload(message), Decimal("7.5"))
                for n, message in enumerate(recoverable)
            ],
        )
