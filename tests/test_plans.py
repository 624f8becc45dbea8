"""Test the physical plan properties that determine how the queries scale."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from airtally.cli import QUERIES
from airtally.operators.skew import lookup_join
from airtally.periods import TimeSpan, TimeSpans
from airtally.sinks.keyed_table import KeyedTable
from tests.builders import at


@pytest.fixture
def plan_of(spark, sample):
    return lambda name: physical_plan(QUERIES[name](spark, sample.folder))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        *(
            name
            for name, query in QUERIES.items()
            if query.__module__.endswith("reporting")
        ),
        *(
            "decode_log",
            "notification_facts",
            "service_routing_counts",
            "payload_key_profile",
            "volume_rollup",
        ),
        *(
            "intraday_running_totals",
            "week_over_week_volume",
            "order_reconciliation",
            "approx_latency_quantiles",
        ),
    ],
)
def test_payloads_are_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_report_scans_only_payload_and_aggregates_before_shuffle(plan_of):
    plan = plan_of("daily_overview")
    assert (
        "ReadSchema: struct<payload:string>" in plan
        and "StringContains(payload,reChargeNotifyReq)" in plan
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_sum"
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_log_is_parsed_without_repartitioning_at_any_scale(spark, data_dir, scale):
    assert (
        physical_plan(QUERIES["daily_overview"](spark, str(data_dir / scale))).count(
            "Exchange"
        )
        == 1
    )


def test_archive_filters_are_pushed_down(plan_of, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = plan_of("latency_percentiles")
    assert (
        "EqualTo(service_name,reChargeNotifyReq)" in plan
        and "EqualTo(bussiness_rst,0000)" in plan
    )


@pytest.mark.parametrize("name", ["consumer_lag", "offset_gaps"])
def test_offset_queries_prune_payload_column(plan_of, name):
    assert "payload" not in plan_of(name)


@pytest.mark.parametrize("name", ["slowest_orders", "audit_sample"])
def test_rankings_apply_partial_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_province_lookup_is_broadcast_only_below_threshold(plan_of, settings):
    assert "BroadcastHashJoin" in plan_of("province_success")
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "Broadcast" not in plan_of("province_success")


@pytest.mark.parametrize(
    ("how", "joined_rows"), [("inner", 200_000), ("left", 300_000)]
)
def test_lookup_join_splits_hot_key_across_tasks(spark, settings, how, joined_rows):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(0, 300_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(0, 300_000, 2).selectExpr("id AS key", "-id AS value")
    joined_pdf = (
        lookup_join(skewed_df, lookup_df, ["key"], how)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        len(joined_pdf) == joined_rows
        and (joined_pdf.value == -joined_pdf.key).sum() == 200_000
    )
    assert joined_pdf.task.value_counts().max() < 40_000


def test_keyed_table_skips_files_when_filtering_on_timestamp_key(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    keyed_table = KeyedTable(
        spark, str(tmp_path), "id bigint, seen timestamp", ["id", "seen"]
    )
    for hour in range(3):
        keyed_table.upsert(
            spark.range(100).withColumn("seen", lit(at(hours=hour))), hour
        )
    spans = TimeSpans(
        [TimeSpan(at(hours=2), at(hours=2)), TimeSpan(at(days=-2), at(days=-1))]
    )
    recent_df = keyed_table.read().where(spans.holds("seen"))
    assert len(recent_df.collect()) == 100
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.longMetric("numOutputRows").value() == 100
