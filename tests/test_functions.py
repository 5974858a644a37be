import csv
import io
import math
import random
import re
from contextlib import suppress
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, transform

from obsync.functions import csv_fields, dates, geo, values
from obsync.functions.json_fields import mark_strings, parse_typed_value
from obsync.runs import DayRange, Run
from obsync.schemas import BOOLEAN, DOUBLE, LONG, STRING, struct_of
from tests.support import NAN, final_plan, march


@pytest.fixture
def apply(spark):
    def evaluate_expression(
        expression: Column, inputs, data_type: str = "string"
    ) -> list:
        df = spark.createDataFrame([(value,) for value in inputs], f"v {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


@pytest.fixture
def check(apply):
    def assert_cases(
        expression: Column, cases: dict, data_type: str = "string"
    ) -> None:
        assert dict(zip(cases, apply(expression, cases, data_type))) == cases

    return assert_cases


def test_rounded_matches_numpy_half_even_rounding(apply):
    numbers = np.round(np.random.default_rng(1).uniform(-200, 200, 20_000), 6)
    assert (
        apply(values.rounded("v"), numbers.tolist(), "double")
        == np.round(numbers, 5).tolist()
    )


def test_nan_becomes_null_and_only_finite_nulls_infinity(check):
    check(
        values.number("v"),
        {NAN: None, None: None, math.inf: math.inf, 1.5: 1.5},
        "double",
    )
    check(
        values.rounded("v"),
        {NAN: None, -math.inf: -math.inf, 0.1234567: 0.12346},
        "double",
    )
    check(
        values.finite("v"),
        {NAN: None, -math.inf: None, math.inf: None, -1e308: -1e308},
        "double",
    )


def test_null_placeholders_require_exact_match(check):
    check(
        values.text("v"),
        {"": None, "nan": None, "None": None, None: None, "NaN": "NaN", " ": " "},
    )
    check(values.text_or_empty("v"), {"nan": "", "None": "", None: "", "e": "e"})


def test_whole_numbers_are_formatted_as_integer_strings(check):
    cases = {12.0: "12", -0.0: "0", 1e15: "1000000000000000", -(2.0**63): str(-(2**63))}
    check(
        values.whole_number_text("v"),
        cases | dict.fromkeys([12.5, 2.0**63, math.inf, NAN, None]),
        "double",
    )


def test_measure_names_are_not_trimmed(check):
    check(
        values.measure_name("v"),
        {"Water Level": "water_level", "PRESSURE ": "pressure_", "É": "é", None: None},
    )


def test_parse_date_prefix_ignores_utc_offset(check):
    valid = [
        "2024-03-01",
        "2024-03-01T23:30:00-08:00",
        "2024-03-01T00:30:00+14:00",
        "2024-03-01 junk",
    ]
    invalid = [
        "2023-02-29",
        "2024-3-1",
        "2024-03",
        " 2024-03-01",
        "0000-01-01",
        "None",
        "",
        None,
    ]
    check(
        dates.parse_date_prefix("v"),
        dict.fromkeys(valid, march(1)) | dict.fromkeys(invalid),
    )


def test_parse_date_prefix_slices_bytes_and_handles_multibyte_characters(spark, check):
    day = "2024-03-01"
    invalid = [
        day[:pos] + char + day[pos + removed :]
        for char in "é٣😀"
        for pos in range(10)
        for removed in range(5)
    ]
    check(
        dates.parse_date_prefix("v"),
        {f"{day}é": march(1), f"{day}😀T": march(1)} | dict.fromkeys(invalid),
    )
    plan = final_plan(
        spark.createDataFrame([(day,)], "v string").select(
            dates.parse_date_prefix("v").alias("day")
        )
    )
    assert not re.search(r"substr(ing)?\(v#", plan)


def test_parse_date_prefix_matches_strict_parser_on_fuzzed_dates(apply):
    def parse_strict(text: str) -> date | None:
        with suppress(ValueError):
            return (
                date.fromisoformat(text[:10])
                if re.match(r"\d{4}-\d\d-\d\d", text)
                else None
            )

    rng, texts = random.Random(1), []
    for _ in range(20_000):
        chars = list("2024-02-28T1")
        for _ in range(rng.randrange(4)):
            chars[rng.randrange(len(chars))] = rng.choice([*"0139-+ T\t", "", "", "1-"])
        texts.append("".join(chars))
    assert apply(dates.parse_date_prefix("v"), texts) == [
        parse_strict(text) for text in texts
    ]


def test_hour_start_ignores_session_time_zone_dst_gap(check):
    check(
        dates.hour_start("v"),
        {datetime(2024, 3, 10, 2, 59, 59, 999999): datetime(2024, 3, 10, 2)},
        "timestamp_ntz",
    )


def test_run_covers_run_date_and_previous_31_days():
    assert Run(march(31)).days == DayRange(date(2024, 2, 29), march(31))
    assert Run(march(31), start=march(5)).days.widened() == DayRange(
        march(4), date(2024, 4, 1)
    )
    with pytest.raises(ValueError, match="after its end"):
        DayRange(march(2), march(1))


def test_day_range_bounds_are_inclusive_to_the_microsecond(check):
    cases = {
        datetime(2024, 2, 29, 23, 59, 59, 999999): False,
        datetime(2024, 3, 1): True,
        datetime(2024, 3, 2, 23, 59, 59, 999999): True,
        datetime(2024, 3, 3): False,
        None: False,
    }
    check(
        DayRange(march(1), march(2)).covers("v", "timestamp_ntz"),
        cases,
        "timestamp_ntz",
    )


def test_time_of_day_bounds_apply_to_timestamps_but_not_date_strings(check):
    days = Run(march(31), datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 31)).days
    cases = {
        datetime(2024, 3, 10, 2, 29, 59, 999999): False,
        datetime(2024, 3, 10, 2, 30): True,
        datetime(2024, 3, 31): True,
        datetime(2024, 3, 31, 0, 0, 0, 1): False,
    }
    check(days.covers("v", "timestamp_ntz"), cases, "timestamp_ntz")
    check(
        days.covers("v", "string"),
        {
            "2024-03-10T00:00:00Z": True,
            "2024-03-31T23:00:00Z": True,
            "2024-04-01": False,
        },
    )


def test_csv_fields_round_trip_through_stdlib_writer(apply):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('ab," \\é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    records.append(['x"' * 50_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = transform(csv_fields.split_fields(col("v")), csv_fields.unquote)
    assert apply(fields, buffer.getvalue().splitlines()) == records


def test_csv_quotes_open_only_at_field_start_and_must_be_closed(check):
    valid_lines = ['5" pipe,b', ",", '"Upper" Creek,1', '"a,"b",c', '"a""b" c""d']
    cases = {
        "": [""],
        **dict(zip(valid_lines, csv.reader(valid_lines))),
        **dict.fromkeys(['a,"b', '"a"",b']),
    }
    check(transform(csv_fields.split_fields(col("v")), csv_fields.unquote), cases)


def test_parse_decimal_accepts_only_decimal_literals(check):
    cases = {"+1": 1.0, "-.5e1": -5.0, "3.": 3.0} | dict.fromkeys(
        [" 1", "1\n", "1d", "inf", "0x1", "1e", "."]
    )
    check(csv_fields.parse_decimal(col("v")), cases)


def test_json_field_with_mismatched_type_is_null(spark):
    documents = [
        '{"x": 1}',
        '{"x": 1.5}',
        '{"x": "1"}',
        '{"x": true}',
        '{"x": [1]}',
        '{"x": null}',
        "{}",
        "5",
    ]
    df = spark.createDataFrame([(text,) for text in documents], "text string")
    fields = [
        parse_typed_value(mark_strings("text"), struct_of(x=data_type))["x"]
        for data_type in (LONG, DOUBLE, STRING, BOOLEAN)
    ]
    assert [tuple(row) for row in df.select(fields).collect()] == [
        (1, 1.0, None, None),
        (None, 1.5, None, None),
        (None, None, "1", None),
        (None, None, None, True),
        *[(None, None, None, None)] * 4,
    ]


def test_great_circle_distances(spark):
    pairs = [
        (0.0, 0.0, 90.0, 0.0),
        (0.0, 179.5, 0.0, -179.5),
        (50.0, 8.0, 50.0, 8.0),
        (math.inf, 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    metres_per_degree = geo.EARTH_RADIUS_M * math.pi / 180
    distances = [
        row[0] for row in df.select(geo.distance_m("a", "b", "c", "d")).collect()
    ]
    assert distances == [
        pytest.approx(90 * metres_per_degree),
        pytest.approx(metres_per_degree),
        0,
        None,
    ]
