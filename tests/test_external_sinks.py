"""Tests for the JDBC and key-value sinks, using Derby embedded in Spark's JVM and a fake key-value client."""

import sys
from decimal import Decimal
from uuid import uuid4

import pytest

from airtally.sinks.hash_stores import RemoteHashStore
from airtally.sinks.hashes import FIELDS_PER_REQUEST, publish_hashes, make_redis_factory
from airtally.sinks.jdbc import Database
from airtally.sinks.schemas import COUNTER_SCHEMA
from airtally.sources.stored_log import read_log_stream
from airtally.streaming.monitor import Monitor
from airtally.streaming.running_totals import RunningCounters
from tests.builders import log, notification, request, table
from tests.compare import assert_rows, collect_rows
from tests.key_value_store import make_fake_store_factory

SCHEMA = "province string, amount decimal(28,2), rank int"


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:{uuid4().hex};create=true")


@pytest.fixture
def store(tmp_path):
    return make_fake_store_factory(tmp_path / "store")


@pytest.fixture
def two_batches(spark, tmp_path):
    folder = str(tmp_path / "log")
    for first_offset in (0, 2):
        records_df = log(
            spark, [notification(chargefee="0.25"), request()], first_offset
        )
        records_df.coalesce(1).write.parquet(folder, "append")
    return read_log_stream(spark, folder, files_per_batch=1)


def test_replay_overwrites_only_matching_job_and_batch(spark, database):
    report, other_job_report = (
        database.table(spark, job_id, "report", SCHEMA)
        for job_id in ("o'ours", "theirs")
    )
    df = table(spark, SCHEMA, [("北京", Decimal("10.60"), 1), (None, Decimal(0), 2)])
    other_job_report.write(df, 1)
    report.write(df.filter("rank = 1"), 0)
    report.write(df.filter("rank = 2"), 1)
    report.write(df, 1)
    assert_rows(
        report.read(),
        [
            ("北京", Decimal("10.60"), 1, 0),
            ("北京", Decimal("10.60"), 1, 1),
            (None, 0, 2, 1),
        ],
    )
    assert other_job_report.read().count() == 2


def test_duplicate_inserts_fail_batch_and_are_removed_on_replay(
    spark, database, monkeypatch
):
    report = database.table(spark, "job", "report", SCHEMA)
    df = table(spark, SCHEMA, [("a", Decimal(1), 1)])
    original_append = report._append
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="2 rows of batch 0 instead of 1"
    ):
        patch.setattr(
            report,
            "_append",
            lambda batch_df: original_append(batch_df.union(batch_df)),
        )
        report.write(df, 0)
    report.write(df, 0)
    assert_rows(report.read(), [("a", 1, 1, 0)])


def test_report_supports_table_and_column_name_mappings(spark, database):
    column_mapping = {"province": "region", "amount": "takings"}
    mapped_database = Database(
        database.url,
        table_names={"report": "board"},
        column_names={"report": column_mapping},
    )
    report = mapped_database.table(spark, "job", "report", SCHEMA)
    report.write(table(spark, SCHEMA, [("a", Decimal(5), 1)]), 0)
    assert spark.read.jdbc(database.url, "board").columns == [
        "region",
        "takings",
        "batch_id",
        "job_id",
    ]
    assert collect_rows(report.read(), "province", "amount") == [("a", 5)]


def test_job_id_is_stable_and_unique_per_directory(spark, tmp_path):
    first_id, reloaded_id, other_id = (
        RunningCounters(spark, str(tmp_path / name)).job_id() for name in "aab"
    )
    assert first_id == reloaded_id != other_id


def test_publish_hashes_limits_fields_per_request(spark, store):
    counters = [
        ("A-1", f"f{n}", Decimal(n) / 2) for n in range(2 * FIELDS_PER_REQUEST + 1)
    ]
    publish_hashes(
        table(spark, COUNTER_SCHEMA, counters).repartition(3, "hash_key"), store
    )
    assert [len(fields) for fields in store().requests()] == [
        FIELDS_PER_REQUEST,
        FIELDS_PER_REQUEST,
        1,
    ]
    assert len(store().content()) == len(counters)
    assert (store().content()["A-1", "f200"], store().content()["A-1", "f3"]) == (
        "100",
        "1.50",
    )


def test_missing_redis_package_raises_descriptive_error(monkeypatch):
    monkeypatch.setitem(sys.modules, "redis", None)
    with pytest.raises(RuntimeError, match="'redis' package"):
        make_redis_factory("redis://store.invalid")()


def test_monitor_writes_to_database_and_key_value_store(
    spark, tmp_path, provinces, database, store, two_batches
):
    monitor = Monitor(
        spark,
        str(tmp_path / "job"),
        provinces,
        "group",
        database,
        RemoteHashStore(spark, store),
    )
    monitor.catch_up(two_batches)
    assert collect_rows(
        monitor.reports["province_minute_volume"].read(), "province", "batch_id"
    ) == [
        ("北京", 0),
        ("北京", 1),
    ]
    assert ("hourly_volume", "20240101", 1, 2, Decimal("0.50")) in collect_rows(
        monitor.summary()
    )
    assert store().content() == {
        ("A-20240101", "total"): "2",
        ("A-20240101", "success"): "2",
        ("A-20240101", "money"): "0.50",
        ("A-20240101", "time"): "2000",
        ("B-20240101", "total-00"): "2",
        ("B-20240101", "success-00"): "2",
        ("group", "top-up-0"): "4",
    }


def test_counter_stream_publishes_running_totals(spark, tmp_path, store, two_batches):
    RunningCounters(
        spark, str(tmp_path / "job"), RemoteHashStore(spark, store)
    ).catch_up(two_batches)
    assert store().content()["A-20240101", "total"] == "2"


@pytest.mark.parametrize("in_database", [True, False])
def test_monitor_populates_dashboard_tables(
    spark, tmp_path, provinces, database, two_batches, in_database
):
    folder = str(tmp_path / "job")
    monitor = Monitor(
        spark,
        folder,
        provinces,
        database=database if in_database else None,
        dashboard_layout=True,
    )
    monitor.catch_up(two_batches)
    expected = {
        "api_general_province": {
            "date": "20240101",
            "province": "北京",
            "hour": "10",
            "failCount": 0,
        },
        "api_general_top": {
            "province": "北京",
            "total": 1,
            "failNum": 1,
            "successRate": 1.0,
            "rank": 1,
        },
        "api_realtime_hour": {
            "date": "20240101",
            "hour": "10",
            "money": Decimal("0.25"),
            "count": 1,
        },
        "api_failProvince": {"province": "北京", "failCount": 0},
        "api_minuteCount": {
            "province": "北京",
            "date": "20240101-10-00",
            "Count": 1,
            "money": 10,
        },
        "api_hourCount": {
            "province": "北京",
            "date": "20240101-10",
            "Count": 1,
            "money": 10,
        },
    }
    for table_name, row in expected.items():
        stored_df = (
            spark.read.jdbc(database.url, table_name)
            if in_database
            else spark.read.parquet(f"{folder}/{table_name}")
        )
        assert stored_df.columns[: len(row)] == list(row)
        assert_rows(
            stored_df.select(*row, "batch_id"),
            [(*row.values(), batch_id) for batch_id in (0, 1)],
        )
    assert collect_rows(monitor.reports["top_provinces"].read(), "success_count") == [
        (1,),
        (1,),
    ]
