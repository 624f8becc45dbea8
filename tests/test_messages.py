"""Test message decoding, validation and fact extraction. Malformed payloads are synthetic."""

from decimal import Decimal

from airtally.operators.digest import (
    build_digest,
    get_digest_offset_ranges,
    get_rejected_records,
    validate_records,
    get_digest_totals,
)
from airtally.operators.facts import (
    NOTIFICATION_FACT_FIELDS,
    REQUEST_FACT_FIELDS,
    parse_facts,
    parse_failure_facts,
)
from airtally.operators.messages import NOTIFICATION, REQUEST, classify, decode
from airtally.operators.offsets import consumed_ranges
from airtally.operators.payload_profile import payload_key_profile
from airtally.operators.reports import daily_overview
from tests.builders import at, log, notification, payload, request
from tests.compare import assert_rows, collect_rows

MALFORMED_PAYLOADS = [
    *(None, "", " ", "null", "5", '"text"', "[]", '[{"serviceName":"a"}]'),
    *(
        "{bad",
        '{"serviceName":"a"',
        '{"serviceName":"a",}',
        '{"serviceName":"a","more":[1,',
        '{"serviceName":"a\tb"}',
    ),
]


def collect_in_offset_order(df, *columns):
    return [row[1:] for row in collect_rows(df, "record_offset", *columns)]


def test_decode_marks_malformed_and_non_object_json_unreadable_with_null_fields(spark):
    decoded_df = decode(log(spark, MALFORMED_PAYLOADS))
    assert collect_in_offset_order(decoded_df, "is_readable", "service_name") == [
        (False, None)
    ] * len(MALFORMED_PAYLOADS)


def test_decode_extracts_top_level_values_unchanged(spark):
    order_ids = {
        "{}": None,
        '{"orderId":null}': None,
        '{"ORDERID":"a"}': None,
        '{"inner":{"orderId":"a"}}': None,
        '{"orderId":"a","orderId":"b"}': "b",
        '{"orderId":"a","orderId":null}': None,
        '{"orderId":12345678901234567890123}': "12345678901234567890123",
        '\n { "order\\u0049d" :\t" \\u5317\\"\\ud83d\\udcf6 " }': ' 北"📶 ',
        '{"unread_text":"x","orderId":""}': "",
        '{"trace":"' + "x" * 60_000 + '","orderId":"far"}': "far",
    }
    assert collect_in_offset_order(
        decode(log(spark, order_ids)), "is_readable", "order_id"
    ) == [(True, v) for v in order_ids.values()]


def test_classify_uses_first_failed_validation_rule(spark):
    cases = [
        ("{bad", "bad_json"),
        (notification(service_name=None, chargefee=None), "missing_service"),
        (notification(service_name="rechargenotifyreq", chargefee=None), "ignored"),
        (notification(service_name=""), "ignored"),
        (notification(bussiness_rst=None, chargefee=None), "missing_result"),
        (notification(ok=False, chargefee="abc", request_id=None), "bad_fee"),
        (notification(chargefee="NaN"), "bad_fee"),
        (
            notification(request_id="20241301100500000", receive_notify_time=None),
            "bad_request_time",
        ),
        (notification(request_id="202401011005"), "bad_request_time"),
        (request(request_id=None), "bad_request_time"),
        (notification(receive_notify_time=None), "bad_notify_time"),
        (notification(receive_notify_time="20240101240000000"), "bad_notify_time"),
        (request(request_id="202401011005", receive_notify_time="junk"), "valid"),
        (
            notification(
                province_code=None, order_id=None, bussiness_rst="", latency=-5
            ),
            "valid",
        ),
        (payload(notification()).replace('"10"', "1000"), "valid"),
    ]
    classified_df = classify(decode(log(spark, [message for message, _ in cases])))
    assert collect_in_offset_order(classified_df, "fate") == [
        (status,) for _, status in cases
    ]


def test_facts_use_request_time_and_zero_measures_for_failures(spark):
    sent_at = at(hours=13, minutes=59, seconds=59.9)
    log_df = log(
        spark,
        [
            notification(sent_at, latency=250, chargefee="10.605"),
            notification(sent_at, ok=False),
            request(sent_at),
        ],
    )
    assert collect_in_offset_order(
        parse_facts(log_df, NOTIFICATION), *NOTIFICATION_FACT_FIELDS
    ) == [
        (
            "20240101",
            "23",
            "59",
            sent_at.replace(tzinfo=None),
            "100",
            "o1",
            True,
            Decimal("10.61"),
            250,
        ),
        (
            "20240101",
            "23",
            "59",
            sent_at.replace(tzinfo=None),
            "100",
            "o1",
            False,
            0,
            0,
        ),
    ]
    requests_df = parse_facts(log_df, REQUEST).select(*REQUEST_FACT_FIELDS)
    assert_rows(
        requests_df,
        [("20240101", "23", "59", at(hours=13, minutes=59), "100", "o1", True, 10)],
    )


def test_service_prefilter_does_not_change_results(spark):
    escaped_payload = payload(notification()).replace("Notify", "N\\u006ftify")
    log_df = log(spark, [escaped_payload, request(order_id=NOTIFICATION)])
    assert collect_rows(parse_facts(log_df, NOTIFICATION), "record_offset") == [(0,)]


def test_failure_prefilter_does_not_change_results(spark):
    suffix = payload(request(bussiness_rst=None))[1:]
    failure_prefixes = [
        '{"bussinessRst":"00000",',
        '{"bussinessRst":0,',
        '{"bussinessRst":"0000","bussinessRst":"1",',
        '{"bussinessRst":"0000","bussiness\\u0052st":"1",',
        '{"bussinessRst":"1","upstream":{"bussinessRst":"0000"},',
    ]
    success_prefixes = [
        '{"bussinessRst":"0000",',
        '{"bussinessRst" : "0000",',
        '{"bussinessRst":"1","bussinessRst":"0000",',
    ]
    failures_df = parse_failure_facts(
        log(spark, [prefix + suffix for prefix in failure_prefixes + success_prefixes])
    )
    assert collect_rows(failures_df, "record_offset") == list(
        zip(range(len(failure_prefixes)))
    )


def test_digest_results_match_source_records(rough):
    log_df = rough.log()
    for service in (None, NOTIFICATION):
        digest = build_digest(validate_records(log_df, service))
        assert_rows(get_digest_offset_ranges(digest), consumed_ranges(log_df))
        assert_rows(
            daily_overview(get_digest_totals(digest, NOTIFICATION)),
            daily_overview(rough.log_facts(NOTIFICATION)),
        )
    rejected_df = (
        classify(decode(log_df))
        .filter("fate NOT IN ('valid', 'ignored')")
        .withColumnRenamed("fate", "reason")
    )
    assert_rows(get_rejected_records(validate_records(log_df)), rejected_df)


def test_key_profile_distinguishes_json_types_and_uses_last_duplicate_key(spark):
    payloads = [
        '{"serviceName":" s ","n":-1.5e3,"q":"12","t":true,"f":"true","o":{"k":1,"k":2},"a":[],"z":null,"e":""}',
        '{"serviceName":"x","serviceName":7,"k":1,"k":"{","\\" \\\\":"\\\\"," ":false}',
        '{"serviceName":null,"":0}',
        '{"":0}',
        "{}",
        *MALFORMED_PAYLOADS,
    ]
    types = {
        "n": "number",
        "q": "string",
        "t": "boolean",
        "f": "string",
        "o": "object",
        "a": "array",
        "z": "null",
    }
    expected = [
        *(
            (" s ", key, json_type, 1)
            for key, json_type in (
                types | {"e": "string", "serviceName": "string"}
            ).items()
        ),
        *(("7", "serviceName", "number", 1), ("7", "k", "string", 1)),
        *(("7", '" \\', "string", 1), ("7", " ", "boolean", 1)),
        *((None, "serviceName", "null", 1), (None, "", "number", 2)),
    ]
    assert_rows(
        payload_key_profile(log(spark, payloads)).drop("first_seen", "last_seen"),
        expected,
    )
