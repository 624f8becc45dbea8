"""Schemas of the tables written by more than one job."""

POSITION_COLUMNS = "topic string, partition_id bigint, record_offset bigint"
QUARANTINE_SCHEMA = f"{POSITION_COLUMNS}, payload string, reason string"
COUNTER_SCHEMA = "hash_key string, hash_field string, counter_value decimal(28,2)"
MEASURE_COLUMNS = (
    "order_count bigint, success_count bigint, amount decimal(28,2), latency_ms bigint"
)

REQUEST_FACT_COLUMNS = (
    "day string, hour string, minute string, event_time timestamp, province_code string, order_id string, "
    "is_success boolean, amount decimal(18,2)"
)
NOTIFICATION_FACT_COLUMNS = f"{REQUEST_FACT_COLUMNS}, latency_ms bigint"

_PROVINCE_COLUMNS = "province_code string, province string"
_VOLUME_COLUMNS = "success_count bigint, amount decimal(28,2)"
REPORT_SCHEMAS = {
    "province_hourly_failures": "day string, province string, hour string, fail_count bigint",
    "top_provinces": (
        f"{_PROVINCE_COLUMNS}, order_count bigint, success_count bigint, success_rate double, success_rate_1dp double, rank int"
    ),
    "hourly_volume": f"day string, hour string, {_VOLUME_COLUMNS}",
    "top_failing_provinces": f"{_PROVINCE_COLUMNS}, order_count bigint, fail_count bigint, fail_rate double, rank int",
    "province_minute_volume": f"{_PROVINCE_COLUMNS}, bucket string, {_VOLUME_COLUMNS}",
    "province_hourly_volume": f"{_PROVINCE_COLUMNS}, bucket string, {_VOLUME_COLUMNS}",
}
