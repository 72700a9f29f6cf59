"""Test message validation against Python's standard JSON parser."""

import json
import random
from collections import Counter

import pytest

from pacegrid.operators.relational import create_local_df
from pacegrid.streaming.messages import decode_records
from tests import awkward
from tests.awkward import access_message, activity_message
from tests.support import assert_rows_equal, sorted_rows

NUMERIC_TYPES = int, float
REQUIRED_FIELD_TYPES = {
    "activities": {
        "timestamp": NUMERIC_TYPES,
        "city_code": [int],
        "type": [str],
        "activity": [list],
    },
    "facilities": {
        "timestamp": NUMERIC_TYPES,
        "city_code": [int],
        "id": [int],
        "accesses": NUMERIC_TYPES,
    },
}
READING_FIELD_TYPES = {"device": [str, type(None)], "quantity": [int, type(None)]}


def decode_to_rows(spark, records, *columns):
    records_df = create_local_df(spark, records, "topic string, payload string")
    return sorted_rows(decode_records(records_df), "payload", *columns)


@pytest.mark.parametrize(
    ("topic", "payloads", "reason"),
    [
        ("facilities", awkward.BAD_JSON, "bad_json"),
        ("facilities", awkward.BAD_ACCESS_FIELDS, "bad_field"),
        ("activities", awkward.BAD_ACTIVITY_FIELDS, "bad_field"),
        ("facilities", awkward.EDGE_CASE_ACCESS_MESSAGES, None),
        ("activities", awkward.EDGE_CASE_ACTIVITY_MESSAGES, None),
        ("Activities", [activity_message(), None], "unknown_topic"),
    ],
)
def test_decode_assigns_expected_rejection_reason(spark, topic, payloads, reason):
    actual = decode_to_rows(spark, [(topic, payload) for payload in payloads], "reason")
    assert_rows_equal(actual, [(payload, reason) for payload in payloads])


def has_types(record, field_types: dict) -> bool:
    def matches_type(value, allowed_types):
        return type(value) in allowed_types and (
            float in allowed_types or value != 2**63
        )

    return isinstance(record, dict) and all(
        matches_type(record.get(field), field_types[field]) for field in field_types
    )


def reference_decode(topic: str, payload: str) -> tuple:
    """Validate a record in plain Python and return its (rejection reason, region)."""
    try:
        message = json.loads(payload, parse_constant=int)
    except ValueError:
        message = None
    if not isinstance(message, dict):
        return "bad_json", None
    if not has_types(message, REQUIRED_FIELD_TYPES[topic]):
        return "bad_field", None
    if topic == "activities" and not all(
        has_types(reading, READING_FIELD_TYPES) for reading in message["activity"]
    ):
        return "bad_field", None
    region = message.get("region")
    return None, region if isinstance(region, str) else None


def corrupt_payload(rng: random.Random, payload: str) -> str:
    """Randomly corrupt a payload by replacing one field value or editing its raw text."""
    if rng.random() < 0.5:
        message = json.loads(payload)
        record = rng.choice([message, *message.get("activity", [])])
        replacements = [
            None,
            True,
            0,
            -1.5,
            2**63,
            "",
            "7",
            "true",
            "NaN",
            "[",
            [],
            [{}],
            [[]],
            {"a": 1},
        ]
        record[rng.choice(list(record))] = rng.choice(replacements)
        return json.dumps(message)
    position = rng.randrange(len(payload) + 1)
    noise = rng.choice([*"{}[]\",:\\' \n\t0-.e/", "", "null", "NaN", "[" * 30])
    return (
        payload[:position] + noise + payload[position + rng.choice([0, 0, 1, 3, 999]) :]
    )


def test_decode_matches_reference_on_fuzzed_payloads(spark):
    rng = random.Random(8)
    valid_records = [
        ("activities", activity_message(quantities=[4, 5])),
        ("facilities", access_message()),
    ]
    records = {
        (topic, corrupt_payload(rng, payload))
        for topic, payload in valid_records * 8000
    }
    expected = [
        (payload, *reference_decode(topic, payload)) for topic, payload in records
    ]
    assert min(Counter(reason for _, reason, _ in expected).values()) > 300
    assert_rows_equal(decode_to_rows(spark, records, "reason", "region"), expected)
