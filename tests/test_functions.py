"""Tests for parsing timestamps, IPs, payloads, counters and days. Invalid values are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import START, timestamp_at, override_spark_conf
from tillwatch.days import validate_day, validate_days, day_range
from tillwatch.functions.addresses import ipv4_to_long
from tillwatch.functions.columns import parse_counter
from tillwatch.functions.payloads import parse_event
from tillwatch.functions.times import (
    epoch_second,
    is_within_clock_tolerance,
    format_epoch_time,
    utc_day,
    format_utc_timestamp,
)


def assert_expression_results(spark, expression, cases: dict) -> None:
    """Assert that an expression over column ``x`` maps each key in ``cases`` to its value."""
    input_df = spark.range(1).select(F.explode(F.array(*map(F.lit, cases))).alias("x"))
    results = [row[0] for row in input_df.select(expression).collect()]
    assert dict(zip(cases, results, strict=True)) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_epoch_second_requires_valid_timestamp_in_exact_format(spark, ansi):
    valid = {
        "1970-01-01 00:00:00": 0,
        "1969-12-31 23:59:59": -1,
        "2024-02-29 00:00:00": 1709164800,
    }
    invalid = [
        None,
        "",
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:60",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00.0",
        "2025-01-01 00:00:00\n",
        " 2025-01-01 00:00:00",
        "2025-1-1 00:00:00",
        "0000-01-01 00:00:00",
        "２０２５-01-01 00:00:00",
    ]
    with override_spark_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark, epoch_second("x"), valid | dict.fromkeys(invalid)
        )


def test_timestamps_round_trip_through_epoch_seconds(spark):
    timestamps = ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "2025-03-09 02:30:00"]
    timestamps.append("9999-12-31 23:59:59")
    assert_expression_results(
        spark, format_epoch_time(epoch_second("x")), {ts: ts for ts in timestamps}
    )


def test_timestamps_are_formatted_in_utc_without_trailing_zeros(spark):
    cases = {
        timestamp_at(10): "2025-03-01 00:00:10",
        timestamp_at(0.25): "2025-03-01 00:00:00.25",
    }
    assert_expression_results(
        spark,
        format_utc_timestamp("x"),
        cases | {timestamp_at(-1e-6): "2025-02-28 23:59:59.999999"},
    )
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    assert_expression_results(
        spark, utc_day("x"), {timestamp_at(0): "2025-03-01", before_epoch: "1969-12-31"}
    )


def test_clock_tolerance_has_microsecond_precision(spark):
    expected_by_delay = {600: True, -600: True, 600.000001: False, -600.000001: False}
    cases = {
        timestamp_at(delay): expected for delay, expected in expected_by_delay.items()
    }
    assert_expression_results(
        spark,
        is_within_clock_tolerance(F.lit(int(START.timestamp())).cast("bigint"), "x"),
        cases,
    )


def test_ipv4_to_long_accepts_only_canonical_dotted_decimal(spark):
    valid = {"0.0.0.0": 0, "1.2.3.4": 0x01020304, "255.255.255.255": 2**32 - 1}
    invalid = [
        None,
        "",
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.256",
        "01.2.3.4",
        "1.2.3.4\n",
        "::1",
    ]
    assert_expression_results(spark, ipv4_to_long("x"), valid | dict.fromkeys(invalid))


def test_parse_counter_returns_zero_for_invalid_values(spark):
    valid = {"007": 7, "9" * 18: 10**18 - 1}
    invalid = [None, "", "-1", "1.0", " 1", "1\n", "9" * 19, "１"]
    assert_expression_results(
        spark, parse_counter("x"), valid | dict.fromkeys(invalid, 0)
    )


def test_parse_event_reads_json_fields_as_strings(spark):
    cases = {
        ' { "other" : [1, {"user_id": "no"}], "user_id" : " \\u7528\\"" } ': (' 用"',),
        '{"user_id":17}': ("17",),
        '{"user_id":1753689600.123}': ("1753689600.123",),
        '{"user_id" : 1.50 ,"a":2.50}': ("1.50",),
        '{"user_id":-1e999}': ("-1e999",),
        '{"user_id":"\\"user_id\\":1.50,"}': ('"user_id":1.50,',),
        '{"user_id":true}': ("true",),
        '{"user_id":{"a": [1, null]}}': ('{"a":[1,null]}',),
        '{"user_id":""}': ("",),
        '{"user_id":null}': (None,),
        '{"USER_ID":"a"}': (None,),
        "{}": (None,),
    }
    assert_expression_results(spark, parse_event("x", ["user_id"]), cases)


def test_parse_event_returns_null_unless_payload_is_single_json_object(spark):
    payloads = [
        None,
        "",
        "null",
        "17",
        '"a"',
        "[]",
        "[{}]",
        "{",
        "{} junk",
        "{}{}",
        "{},{}",
        "{},",
    ]
    payloads += ["{'user_id':'a'}", '{"user_id":NaN}', '{}],"seal":1}', '{}],"x":[{}']
    assert_expression_results(spark, parse_event("x"), dict.fromkeys(payloads))
    assert_expression_results(spark, parse_event("x"), {b'{"user_id":"\xff"}': None})


def test_parse_event_matches_strict_parser_on_fuzzed_json(make_tables):
    def make_fuzzed_json() -> str:
        characters = list('{"a":[1.5,{"b":null}],"user_id":"x\\u00e9\\n", "c":"y"}')
        for _ in range(rng.randrange(1, 4)):
            start = rng.randrange(len(characters) + 1)
            inserted = rng.choices('{}[]",:\\ \t01e-/', k=rng.randrange(2))
            characters[start : start + rng.randrange(3)] = inserted
        return "".join(characters)

    def parse_strict(text: str) -> tuple | None:
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return (value.get("user_id"),) if isinstance(value, dict) else None

    rng = random.Random(0)
    tables = make_tables(
        log_lines=[{"line_text": make_fuzzed_json()} for _ in range(20_000)]
    )
    parsed_df = tables.read("log_lines").select(
        "line_text", parse_event("line_text", ["user_id"])
    )
    assert [
        text for text, event in parsed_df.collect() if event != parse_strict(text)
    ] == []


@pytest.mark.parametrize(
    "day", [None, "", "2025-02-30", "20250301", "2025-03-01' OR '1'='1"]
)
def test_day_parameters_are_validated(day):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        validate_day(day)


def test_day_range_and_day_list_validation():
    assert day_range("2024-02-28", "2024-03-01") == [
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
    ]
    with pytest.raises(ValueError, match="lies before"):
        day_range("2024-03-01", "2024-02-28")
    with pytest.raises(ValueError, match="list of days"):
        validate_days("2024-03-01")
