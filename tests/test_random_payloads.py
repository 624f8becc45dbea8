"""Check decoding and key profiling against Python's JSON parser using random payloads, some of them malformed."""

import json
import random
from collections import Counter

import pytest

from airtally.operators.messages import COLUMN_BY_KEY, MESSAGE_FIELDS, decode
from airtally.operators.payload_profile import payload_key_profile
from tests.builders import log
from tests.compare import assert_rows

TEXT_FRAGMENTS = [
    '"',
    "\\",
    " ",
    "\n",
    "{",
    "]",
    ":",
    ",",
    "0",
    "-",
    "true",
    "null",
    "\\u0022",
    "北",
    "📶",
    "\N{LINE SEPARATOR}",
]
TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(13)

    def random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4)))

    def random_scalar():
        return rng.choice(
            [random_text(), random_text(), rng.randrange(-(10**20), 10**20), None]
        )

    def serialize(value):
        return json.dumps(value, ensure_ascii=rng.random() < 0.5) + rng.choice(
            ["", "", " ", "\r\n\t"]
        )

    def random_entry():
        if rng.random() < 0.6:
            return (
                serialize(rng.choice(list(COLUMN_BY_KEY)))
                + ":"
                + serialize(random_scalar())
            )
        nested = {"serviceName": random_scalar(), random_text(): [random_scalar()]}
        return (
            serialize(random_text())
            + ":"
            + serialize(
                rng.choice(
                    [random_scalar(), -1.5e300, True, False, nested, [nested], []]
                )
            )
        )

    def maybe_corrupt(payload):
        index = rng.randrange(len(payload))
        return rng.choice(
            [payload] * 4 + [payload[:index], payload[:index] + payload[index + 1 :]]
        )

    candidates = [
        maybe_corrupt(
            "{" + ",".join(random_entry() for _ in range(rng.randrange(7))) + "}"
        )
        for _ in range(4000)
    ]
    return [payload for payload in candidates if is_unambiguous_payload(payload)]


def parsed(payload):
    try:
        value = json.loads(payload)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_unambiguous_payload(payload):
    """Return False where JSON parsers disagree: trailing text, unpaired surrogates and nested field serialization."""
    try:
        value, end = json.JSONDecoder().raw_decode(payload)
    except ValueError:
        return True
    fields = (
        [value.get(key) for key in COLUMN_BY_KEY] if isinstance(value, dict) else []
    )
    has_lone_surrogate = any(
        "\ud800" <= char <= "\udfff" for char in json.dumps(value, ensure_ascii=False)
    )
    return (
        end == len(payload)
        and not has_lone_surrogate
        and all(isinstance(field, str | int | None) for field in fields)
    )


def get_field_text(message, key):
    value = (message or {}).get(key)
    return None if value is None else str(value)


def test_decode_matches_python_json_parser(spark, payloads):
    expected = [
        (
            offset,
            message is not None,
            *(get_field_text(message, key) for key in COLUMN_BY_KEY),
        )
        for offset, message in enumerate(map(parsed, payloads))
    ]
    assert_rows(
        decode(log(spark, payloads)).select(
            "record_offset", "is_readable", *MESSAGE_FIELDS
        ),
        expected,
    )


def test_key_profile_matches_python_json_parser(spark, payloads):
    counts = Counter(
        (
            get_field_text(message, "serviceName"),
            key,
            TYPE_NAMES.get(type(value), "null"),
        )
        for message in filter(None, map(parsed, payloads))
        for key, value in message.items()
    )
    profile = payload_key_profile(log(spark, payloads)).drop("first_seen", "last_seen")
    assert_rows(profile, [(*group_key, count) for group_key, count in counts.items()])
