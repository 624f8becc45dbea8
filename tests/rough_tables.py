"""Generate small synthetic input tables with a high density of edge cases.

Timestamps are coarse-grained, so ties and exact boundary values are common. One hot order ID accounts
for a third of the messages, offsets are not in timestamp order, and the log files are unsorted.
"""

import os
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import format_timestamp, notification, payload, request

LOG_FILES = 3

_CODES = [
    None,
    "",
    "017",
    "17",
    "777",
    *(str(code) for code in range(100, 112)),
    *["100"] * 10,
]
_PROVINCE_LINES = [
    "100 Old",
    "017 岚珀",
    "",
    "777",
    "111\tTabbed",
    " 110 Indented",
    "101 Twin",
    "102 Twin and more",
    *(f"{code} Name{code}" for code in range(103, 110)),
    "555 Idle",
    "100 Élan",
]
_RESULTS = [*["0000"] * 8, "9999", "999", "E206", "e206", "", "0000 ", "失败", None]
_FEES = [
    *["10", "50", "50.00", "5e1"] * 4,
    " 20 ",
    "-7.5",
    "0",
    "1.005",
    "9999999999999999.99",
    "NaN",
    None,
]
_LATENCIES = [
    0,
    1,
    -100,
    250,
    250,
    1500,
    1500,
    3000,
    60_000,
    600_000,
    7_200_000,
    10**11,
]
_DELAYS = [0, 0, 0, 1, 2, 10, 11, 20, 30, 31, 60, -10, 1440]
_UNUSABLE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "not json",
    '{"serviceName":"sendRechargeReq"',
    '{"serviceName":"ping","up":true}',
]
_TEXT = pa.string()
_NUMBER = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")


def write_edge_case_tables(folder: Path, seed: int = 7, messages: int = 1500) -> None:
    """Write all six input tables to ``folder`` as Parquet."""
    rng = random.Random(seed)
    archive_messages = _generate_messages(
        rng, datetime(2024, 3, 18, tzinfo=UTC), 11, messages
    )
    log_messages = (
        _generate_messages(rng, datetime(2024, 3, 28, tzinfo=UTC), 3, messages)
        + archive_messages[: messages // 20]
    )
    records = _generate_records(rng, log_messages)
    fields = dict.fromkeys(request(), _TEXT) | {"append_time": _INSTANT}
    _write_parquet(
        folder / "topup_archive.parquet",
        [[message[name] for name in fields] for message in archive_messages],
        **fields,
    )

    (folder / "topup_log.parquet").mkdir()
    for part in range(LOG_FILES):
        path = folder / "topup_log.parquet" / f"part-{part}.parquet"
        position_fields = {
            "topic": _TEXT,
            "partition_id": _NUMBER,
            "record_offset": _NUMBER,
        }
        _write_parquet(
            path,
            records[part::LOG_FILES],
            **position_fields,
            append_time=_INSTANT,
            record_key=_TEXT,
            payload=_TEXT,
        )
        os.utime(path, (part + 1, part + 1))

    commits = [
        (
            rng.choice(["monitor", "Monitor", "billing"]),
            topic,
            partition * 2,
            offset,
            time,
        )
        for topic, partition, offset, time, *_ in rng.choices(records, k=messages // 10)
    ]
    commit_fields = {
        "group_id": _TEXT,
        "topic": _TEXT,
        "partition_id": _NUMBER,
        "next_offset": _NUMBER,
    }
    _write_parquet(
        folder / "offset_commits.parquet",
        commits + commits[:5],
        **commit_fields,
        saved_at=_INSTANT,
    )

    hashes = [
        ("A-", "total"),
        ("A-", "money"),
        ("B-", "total-00"),
        ("B-", "success-07"),
    ]
    counters = [
        (prefix + day, field, 3)
        for day in ("20240101", "20240320", "20240329")
        for prefix, field in hashes
    ]
    _write_parquet(
        folder / "counter_hashes.parquet",
        counters[:messages],
        hash_key=_TEXT,
        hash_field=_TEXT,
        counter_value=_NUMBER,
    )

    labels = ["20240328-00-00", "20240328-23-50", "20240101-00-00", "no label"]
    rows = [
        (
            rng.choice(["Élan", "Twin", "未知省份"]),
            rng.choice(labels),
            n % 3,
            Decimal(n % 3),
        )
        for n in range(40)
    ]
    report_fields = {
        "province": _TEXT,
        "minute_label": _TEXT,
        "success_count": _NUMBER,
        "amount": pa.decimal128(18, 2),
    }
    _write_parquet(
        folder / "minute_report_rows.parquet", rows[:messages], **report_fields
    )
    _write_parquet(
        folder / "province_lines.parquet",
        list(enumerate(_PROVINCE_LINES))[::-1],
        line_no=_NUMBER,
        line_text=_TEXT,
    )


def _generate_messages(
    rng: random.Random, first_day: datetime, days: int, count: int
) -> list[dict]:
    messages = []
    while len(messages) < count:
        sent_at = first_day + timedelta(
            days=rng.randrange(days),
            hours=rng.choice([0, 1, 12, 23]),
            minutes=rng.choice([0, 10, 30, 50, 59]),
        )
        event_time = (
            sent_at.replace(year=rng.choice([1969, 2031]))
            if rng.random() < 0.02
            else sent_at
        )
        attempt = {
            "order_id": rng.choice(
                ["HOT"] * 7 + [None, ""] + [f"o{rng.randrange(count // 4)}"] * 12
            ),
            "request_id": format_timestamp(
                event_time + timedelta(seconds=rng.choice([0, 0, 59.999]))
            )
            + str(rng.randrange(4)),
            "province_code": rng.choice(_CODES),
        }
        for _ in range(rng.choice([1, 2, 2, 3, 8])):
            details = attempt | {
                "bussiness_rst": rng.choice(_RESULTS),
                "chargefee": rng.choice(_FEES),
            }
            message = (
                notification(event_time, latency=rng.choice(_LATENCIES))
                if rng.random() < 0.5
                else request()
            )
            for _ in range(rng.choice([1, 1, 1, 2])):
                delay = timedelta(
                    minutes=rng.choice(_DELAYS),
                    microseconds=rng.choice([0, 0, 0, 0, 1, -1]),
                )
                messages.append(message | details | {"append_time": sent_at + delay})
    return messages


def _generate_records(rng: random.Random, messages: list[dict]) -> list[tuple]:
    """Build log records with non-contiguous offsets that cross 2^32. Some payloads are invalid or use JSON escapes."""
    topic_partitions = [
        (topic, partition) for topic in ("top-up", "top-up-1") for partition in (0, 1)
    ]
    span = len(messages) // 6
    positions = [
        (*tp, offset)
        for tp in topic_partitions
        for offset in range(2**32 - span, 2**32 + span)
    ]
    records = []
    for position, message in zip(rng.sample(positions, len(messages)), messages):
        plain_json = payload(message)
        escaped_json = plain_json.replace("Req", "Re\\u0071").replace(
            "{", '{"orderId": 7, "via": {"chargefee": ["1"]},\n', 1
        )
        record_payload = rng.choice(
            [plain_json] * 16 + [escaped_json] * 3 + [rng.choice(_UNUSABLE_PAYLOADS)]
        )
        records.append((*position, message["append_time"], None, record_payload))
    rng.shuffle(records)
    return records


def _write_parquet(path: Path, rows: list, **fields: pa.DataType) -> None:
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        ),
        path,
    )
