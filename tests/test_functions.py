"""Tests for column expressions."""

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacegrid.functions.days import (
    list_days,
    is_epoch_in_days,
    truncate_to_hour,
    midnight_epoch,
    utc_day,
)
from pacegrid.functions.geo import geo_point
from pacegrid.functions.numeric import ceil_to, rate_per, round_half_even
from pacegrid.functions.strict_json import (
    decode_json,
    is_json_object,
    parse_object_array,
    coerce_fields,
)
from pacegrid.functions.text import contains_any, normalize_name, build_record_key
from pacegrid.operators.relational import create_local_df

X = "x"


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, *inputs):
        df = create_local_df(spark, [(value,) for value in inputs], f"{X} {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_round_half_even_matches_numpy_on_ties(spark):
    value = (F.col("id") - 20_000) / 1000
    rounded = (
        spark.range(40_001).select(round_half_even(value, 2)).toArrow()[0].to_numpy()
    )
    assert (rounded == np.round(np.arange(-20_000, 20_001) / 1000, 2)).all()


def test_round_half_even_does_not_return_negative_zero(evaluate):
    (zero,) = evaluate(round_half_even(F.col(X), 2), "double", -0.001)
    assert math.copysign(1, zero) == 1


def test_ceil_to_ignores_floating_point_error(evaluate):
    actual = evaluate(
        ceil_to(F.col(X), 3), "double", (0.317 - 0.283) / 2, 0.0170001, None
    )
    assert actual == [Decimal("0.017"), Decimal("0.018"), None]


def test_rate_is_null_for_zero_denominator(evaluate):
    assert evaluate(rate_per(F.lit(1), F.col(X)), "bigint", 50_000, 0) == [2.0, None]


def test_days_use_utc_regardless_of_session_time_zone(evaluate):
    epochs = 1659312000.0, 1659398399.999, -0.5, 1e300, math.nan
    day = date(2022, 8, 1)
    assert evaluate(utc_day(X), "double", *epochs) == [
        day,
        day,
        date(1969, 12, 31),
        None,
        None,
    ]
    assert evaluate(midnight_epoch(X), "date", day) == [1659312000]


def test_truncate_to_hour_handles_dst_gap_in_session_time_zone(evaluate):
    dst_gap_timestamp = datetime(2022, 9, 25, 3, 10, 5)
    actual = evaluate(truncate_to_hour(F.col(X)), "timestamp_ntz", dst_gap_timestamp)
    assert actual == [datetime(2022, 9, 25, 3)]


def test_day_filter_can_match_null_days(evaluate):
    days = [date(2022, 8, 1), date(2022, 8, 3)]
    epochs = [1659312000.0 + n * 86400 for n in range(4)]
    assert evaluate(is_epoch_in_days(days, X), "double", *epochs) == [
        True,
        False,
        True,
        False,
    ]
    assert evaluate(is_epoch_in_days([None], X), "double", epochs[0], 1e300) == [
        False,
        True,
    ]


def test_list_days_rejects_reversed_range():
    with pytest.raises(ValueError, match="before it starts"):
        list_days((date(2022, 8, 2), date(2022, 8, 1)))


def test_contains_any_ignores_case_but_not_accents(evaluate):
    actual = evaluate(
        contains_any(X, ["sud", "0"]), "string", "SUD", "Südtirol", "2.001", None
    )
    assert actual == [True, False, True, None]


def test_normalize_name_lowercases_and_strips_punctuation(evaluate):
    assert evaluate(normalize_name(X), "string", ' Lidò, "Da  Noi" ', " - ") == [
        "lidò da noi",
        None,
    ]


def test_record_key_avoids_scientific_notation(evaluate):
    assert evaluate(build_record_key([], X, "t"), "double", 1659312000.0) == [
        "1659312000.0_t"
    ]


def test_geo_point_requires_both_coordinates(evaluate):
    point = geo_point(F.lit(45.5), F.col(X)).cast("string")
    assert evaluate(point, "double", 9.25, None) == ["{45.5, 9.25}", None]


def test_decode_json_distinguishes_strings_from_other_types(evaluate):
    name = decode_json(F.col(X), "name string NOT NULL")["name"]
    literals = ["12", "-1", "true", "[]", "{}"]
    assert (
        evaluate(name, "string", *(f'{{"name": "{x}"}}' for x in literals)) == literals
    )
    assert (
        evaluate(name, "string", *(f'{{"name": {x}}}' for x in literals)) == [None] * 5
    )


def test_is_json_object_accepts_only_standard_json(evaluate):
    # Intentionally malformed JSON.
    malformed = [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        "{a: 1}",
        '{"a": "\t"}',
        '{"a": [1}',
        "{} 1",
    ]
    assert (
        evaluate(is_json_object(F.col(X)), "string", "{}", *malformed)
        == [True] + [False] * 7
    )


def test_coerce_fields_casts_valid_values_and_nulls_invalid_ones(evaluate):
    first_object = parse_object_array(F.col(X), ["a", "b", "c", "d"])[0]
    record = coerce_fields(first_object, "a bigint, b double, c decimal(3,2), d string")
    actual = evaluate(
        record,
        "string",
        '[{"a": "007", "b": " 1.5 ", "c": 0.125, "d": 4}]',
        '[{"a": 7.0, "b": "1.5d", "c": "0.5", "d": ""}]',
    )
    assert actual == [(7, 1.5, Decimal("0.13"), "4"), (None,) * 4]
