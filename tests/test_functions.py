"""Test column expressions against their Python equivalents."""

import sys
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, lit

from moodwire.functions import display, labels, text, time
from moodwire.schemas import DOUBLE, FLOAT_ARRAY, LONG, STRING, TIMESTAMP, build_schema
from tests.support import brute_force as brute
from tests.support.folders import make_df


def apply(spark, function, values, data_type=STRING):
    df = make_df(
        spark, [{"value": value} for value in values], build_schema(value=data_type)
    )
    return df.select(function(col("value"))).toArrow().column(0).to_pylist()


def assert_maps(spark, function, cases, data_type=STRING):
    assert dict(zip(cases, apply(spark, function, list(cases), data_type))) == cases


def test_strip_matches_python_strip(spark):
    chars = [chr(code) for code in range(0x3100)]
    chars += [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    texts = [f"{char}{char}a{char}b{char}" for char in chars] + chars
    assert apply(spark, text.strip, texts) == [value.strip() for value in texts]


def test_strip_is_linear_in_long_runs_of_spaces(spark):
    inner = "a" + " " * 1_000_000 + "b"
    assert apply(spark, text.strip, [f" {inner}\n"]) == [inner]


def test_words(spark):
    texts = [f"A{chr(code)}b" for code in range(0x700)] + [
        None,
        "",
        "ΟΔΟΣ İ",
        " 👍 لا، ",
    ]
    assert apply(spark, text.words, texts) == [brute.tokenize(value) for value in texts]


def test_clean_title_and_clean_id(spark):
    assert_maps(spark, text.clean_title, {' "a" “b” ': "a “b”", '" a "': "a", None: ""})
    assert_maps(
        spark, text.clean_id, {"comment-comment-5": "5", "007": "007", None: ""}
    )


def test_read_integer(spark):
    valid_cases = {
        "+4": 4,
        " -3\xa0": -3,
        "1_000": 1000,
        "١٢": 12,
        "۱2": 12,
        "0" * 30 + "7": 7,
    }
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
    }
    invalid_cases = dict.fromkeys(
        ["1,200", "1e2", "1.5", "_1", "1_", "1__0", "- 1", "−1", "", None]
    )
    assert_maps(spark, text.read_integer, valid_cases | boundary_cases | invalid_cases)


def test_one_decimal_rounds_exact_binary_value(spark):
    values = [number / 200 for number in range(-2100, 2100)] + [
        1e-9,
        1e15 + 0.25,
        2.0**62,
    ]
    expected = [
        str(Decimal(value).quantize(Decimal("0.1"), ROUND_HALF_UP)) for value in values
    ]
    assert apply(spark, display.one_decimal, [*values, None], DOUBLE) == [
        *expected,
        None,
    ]


def test_percentage_rounds_half_to_even(spark):
    assert_maps(
        spark,
        lambda count: display.percentage(count, lit(32)),
        {1: 3.12, 3: 9.38},
        LONG,
    )


def test_engagement_bands_and_arabic_localization(spark):
    bands = {0.61: "green", 0.6: "yellow", 0.4: "red", None: "red"}
    assert_maps(spark, display.engagement_band, bands, DOUBLE)
    assert_maps(spark, display.localize, {"Positive or NEUTRAL": "إيجابي or محايد"})


def test_best_label_breaks_ties_by_label_order(spark):
    scores = [[0.4, 0.4, 0.2], [0.2, 0.4, 0.4], [0.0, 0.0, 0.1]]
    assert apply(spark, labels.best_label, scores, FLOAT_ARRAY) == list(labels.LABELS)


def test_timestamp_truncation_rounds_down_in_utc(spark):
    timestamps = [
        datetime(2025, 3, 9, 1, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 1, 1, 1, UTC),
    ]
    assert apply(spark, time.utc_day, timestamps, TIMESTAMP) == [
        ts.date() for ts in timestamps
    ]
    hours = apply(
        spark, lambda ts: time.truncate_to_period(ts, time.HOUR), timestamps, TIMESTAMP
    )
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]


def test_clock_time_defaults_to_current_timestamp(spark):
    (now,) = apply(spark, lambda _: time.clock_time(None), [""])
    assert abs(now - datetime.now(UTC)) < timedelta(minutes=1)
