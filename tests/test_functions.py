"""Tests for column expressions against hand-computed values. The malformed JSON and requests are synthetic."""

import json
import random
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count_if

from spanloom.functions import attributes, json_text, numbers, payload_times, times, web
from spanloom.functions.fields import resolve_fields
from spanloom.functions.predicates import (
    all_of,
    any_of,
    compare,
    equals,
    negate,
    phrase,
    wildcard,
)
from tests.builders import T0, at, make_df, table
from tests.support import assert_rows, physical_plan

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column `x` maps each input to its expected output."""

    def assert_expression(expression, cases, x_type="string"):
        cases = list(cases.items()) if isinstance(cases, dict) else cases
        df = make_df(
            spark,
            f"n int, x {x_type}",
            [(n, value) for n, (value, _) in enumerate(cases)],
        )
        assert_rows(
            df.select("n", expression),
            [(n, expected) for n, (_, expected) in enumerate(cases)],
        )

    return assert_expression


def test_parse_number_accepts_only_plain_decimals(check):
    invalid = [
        "",
        "-",
        "NaN",
        "12,50",
        " 1",
        "1\n",
        "1e3",
        "1d",
        ".5",
        "5.",
        "+5",
        "١٢",
        None,
    ]
    check(
        numbers.parse_number("x"),
        {"0": 0.0, "-4.50": -4.5, "007": 7.0, **dict.fromkeys(invalid)},
    )


def test_is_finite_excludes_nan_and_infinities(check):
    check(
        numbers.is_finite("x"),
        {1e308: True, NAN: False, INF: False, -INF: False, None: None},
        "double",
    )


def test_whole_numbers_are_formatted_without_fraction_or_exponent(check):
    cases = {
        200.0: "200",
        -0.0: "0",
        1e15: "1" + "0" * 15,
        1e21: "1" + "0" * 21,
        2.5: "2.5",
        NAN: "NaN",
    }
    check(numbers.number_to_string(col("x")), cases, "double")


def test_nanos_to_millis_rounds_half_up(check):
    check(
        numbers.nanos_to_millis("x"),
        {1_005_000: 1.01, 1_004_999: 1.0, 0: 0.0},
        "bigint",
    )


def test_nanosecond_conversion_truncates_instead_of_rounding(check):
    cases = {
        1748908800999999999: at(0.999999),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
    }
    check(times.from_nanos("x"), cases, "bigint")
    check(
        times.to_nanos("x"),
        {T0: 1748908800 * 10**9, datetime(2300, 1, 1, tzinfo=UTC): None},
        "timestamp",
    )


def test_buckets_and_dates_are_utc_and_half_open(check):
    check(
        times.bucket_start(times.HOUR, "x"),
        {at(3599.999): T0, at(3600): at(3600), at(-1): at(-3600)},
        "timestamp",
    )
    check(
        times.utc_date("x"),
        {at(86399): date(2025, 6, 3), at(-1): date(2025, 6, 2)},
        "timestamp",
    )
    with pytest.raises(ValueError, match="positive width"):
        times.bucket_start(timedelta(0))


def test_period_includes_start_and_excludes_end(check):
    day = times.Period.of_day(date(2025, 6, 3))
    check(
        day.holds("x"),
        {at(-1e-6): False, T0: True, at(86399.999999): True, at(86400): False},
        "timestamp",
    )
    check(day.touches("x"), {date(2025, 6, n): n == 3 for n in (2, 3, 4)}, "date")


def test_parse_access_time_requires_valid_timestamp_with_utc_offset(check):
    invalid = [
        "31/Jun/2025:00:00:00 +0000",
        "03/Jun/2025:24:00:00 +0000",
        "03/Jun/2025:00:00:00",
        "-",
        "",
        None,
    ]
    invalid += [
        "03/Jun/+999999999:00:00:00 +0000",
        "03/June/2025:00:00:00 +0000",
        "03/Jun/25:00:00:00 +0000",
    ]
    valid = {"03/Jun/2025:02:00:00 +0200": T0, "2/Jun/2025:18:30:00 -0530": T0}
    check(web.parse_access_time("x"), {**valid, **dict.fromkeys(invalid)})


def test_parse_request_line_requires_exactly_three_tokens(check):
    malformed = [
        "GET /a",
        "GET  /a HTTP/1.1",
        "GET /a b HTTP/1.1",
        " GET /a",
        "-",
        "",
        None,
    ]
    cases = {
        "GET /a?b=c?d HTTP/1.1": ("GET", "/a", "HTTP/1.1"),
        "GET ?q X": ("GET", "", "X"),
    }
    check(web.parse_request_line("x"), {**cases, **dict.fromkeys(malformed)})
    check(web.status_class("x"), {"404": "4xx", None: None})


def test_is_json_object_requires_single_well_formed_object(check):
    valid = ["{}", ' \t{"a": [1, {"b": null}]}\r', '{"a":1,"a":2}', '{"text":"}] {"}']
    invalid = [
        "",
        "null",
        "404",
        '"{}"',
        "[]",
        "[{}]",
        '{"a":1',
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{}]",
        '{"a":1,}',
    ]
    non_standard = [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":tru}',
        '{"a":"\\q"}',
        "{a:1}",
        None,
    ]
    check(
        json_text.is_json_object("x"),
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid + non_standard, False)},
    )


def test_parse_string_map_preserves_literal_formatting(check):
    cases = {
        '{"a":0.040,"b":1e3,"c":-0,"d":true,"e":0.0001}': dict(
            a="0.040", b="1e3", c="-0", d="true", e="0.0001"
        ),
        '{"k1":"say \\"x\\":1.50, 7\\\\","k2" : 2.50}': {
            "k1": 'say "x":1.50, 7\\',
            "k2": "2.50",
        },
        '{"a":"first","gone":"soon","a":"last","gone":null,"empty":""}': {
            "a": "last",
            "empty": "",
        },
        json.dumps({"long": '"1' * 100_000, "n": 1.5}): {
            "long": '"1' * 100_000,
            "n": "1.5",
        },
    }
    check(json_text.parse_string_map("x"), cases)


def test_labels_sort_by_key_not_concatenated_string(check):
    check(
        attributes.labels("x"),
        [({"a.b": "1", "a": "2"}, "a=2,a.b=1"), ({}, "")],
        "map<string,string>",
    )


def test_with_entries_overwrites_existing_keys(check):
    updated_map = attributes.with_entries("x", {"source": "web"}, without=("time",))
    check(
        updated_map,
        [({"source": "old", "time": "t", "k": "v"}, {"k": "v", "source": "web"})],
        "map<string,string>",
    )


def test_resolve_fields_derives_default_alias_from_map_key(spark):
    assert list(resolve_fields(["body", "log_attributes.exception.message"])) == [
        "body",
        "exception_message",
    ]


def test_earliest_time_reads_only_quoted_digits_under_timestamp_keys(check):
    cases = {
        '{"timeUnixNano": "30", "startTimeUnixNano"\t:"4"}': 4,
        '{"endTimeUnixNano":"5","x":{"observedTimeUnixNano":"0"': 0,
        '{"timeUnixNano":"99999999999999999999","endTimeUnixNano":"7"}': 7,
        '{"timeUnixNano": 30, "uptimeUnixNano": "1", "timeUnixNano": "-1"}': None,
        '{"body":"{\\"timeUnixNano\\":\\"9\\"}"}': None,
    }
    check(payload_times.earliest_time("x"), cases)


def test_shift_times_modifies_only_timestamp_fields(check):
    cases = {
        '{"timeUnixNano" : "30","n":"30", "$1":"é😀"}': '{"timeUnixNano":"35","n":"30", "$1":"é😀"}',
        '"timeUnixNano":"0""endTimeUnixNano":"18446744073709551615"': (
            '"timeUnixNano":"5""endTimeUnixNano":"18446744073709551620"'
        ),
        '{"timeUnixNano":30}': '{"timeUnixNano":30}',
    }
    check(payload_times.shift_times("x", 5), cases)


def test_shift_times_matches_regex_substitution_on_random_input(check):
    tokens = [
        *(f'"{key}"' for key in payload_times.TIME_KEYS),
        ":",
        " : ",
        '"17"',
        '"0"',
        "17",
        ",",
        '"x"',
        "UnixNano",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(tokens, k=200)) for _ in range(100)]
    time_pattern = re.compile(
        f'("(?:{"|".join(payload_times.TIME_KEYS)})") *: *"([0-9]+)"'
    )
    expected = {
        text: time_pattern.sub(lambda match: f'{match[1]}:"{int(match[2]) + 3}"', text)
        for text in texts
    }
    check(payload_times.shift_times("x", 3), expected)


def test_wildcard_treats_only_asterisk_as_special(check):
    check(
        wildcard("x", "*50%_off"),
        {"a\n50%_off": True, "50xyoff": False, "50%_off ": False},
    )
    check(wildcard("x", "c:\\*.?"), {"c:\\dir.?": True, "c:\\dir.x": False})


def test_predicates_default_to_case_sensitive_except_for_severity(spark, check):
    check(phrase("x", "Refused"), {"was Refused here": True, "refused": False})
    check(equals("x", "cart", ignore_case=True), {"Cart": True})
    logs = table(
        spark,
        "log_records",
        [{"severity_text": text} for text in ("ERROR", "Error", "FATAL", None)],
    )
    assert logs.where(equals("severity_text", "error")).count() == 2


def test_compare_supports_string_and_numeric_columns(check):
    check(
        compare("x", ">=", 400), {"400": True, "399.5": False, "4e9": None, "-": None}
    )
    check(compare("x", ">", 0.5), {1.0: True, NAN: False}, "double")
    check(compare("x", ">", 2**60), {2**60 + 1: True, 2**60: False}, "bigint")
    with pytest.raises(ValueError, match="unknown comparison"):
        compare("x", "=>", 1)


def test_predicate_and_its_negation_are_complementary(spark):
    statuses = [{"status": "200"}, {"status": "404"}, {"status": "503"}, {}]
    logs = table(
        spark, "log_records", [{"log_attributes": attrs} for attrs in statuses]
    )
    is_error = any_of(
        wildcard(web.STATUS_FIELD, "4*"), "log_attributes.status LIKE '5%'"
    )
    counts = logs.select(
        *map(
            count_if,
            (is_error, negate(is_error), all_of(), any_of(), all_of(is_error, None)),
        )
    )
    assert_rows(counts, [(2, 2, 4, 0, 2)])


def test_column_predicates_are_pushed_down(spark, data_dir):
    spans = spark.read.parquet(str(data_dir / "sf0.001" / "spans.parquet"))
    predicate = all_of(
        equals("span_name", "a"),
        wildcard("service_name", "front*"),
        compare("duration_ns", ">", 5),
    )
    plan = physical_plan(spans.where(predicate))
    for pushed_filter in (
        "EqualTo(span_name,a)",
        "StringStartsWith(service_name,front)",
        "GreaterThan(duration_ns,5)",
    ):
        assert pushed_filter in plan
