"""Tests for column functions against hand-computed values and plain Python equivalents."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size, struct

from cliplake.functions import figures, numbers, scales, text, times
from tests.support import table


def assert_column_function_results(spark, function, expected, data_type="string"):
    df = table(
        spark,
        f"n int, value {data_type}",
        *({"n": n, "value": value} for n, value in enumerate(expected)),
    )
    results = df.select("n", function(col("value"))).orderBy("n").collect()
    assert dict(zip(expected, (row[1] for row in results), strict=True)) == expected


def test_parse_count(spark):
    valid = {
        "61.81M": 61_810_000,
        "4.1M": 4_100_000,
        "2.5B": 2_500_000_000,
        "1,234": 1234,
        "\t88 ": 88,
        "+.5K": 500,
    }
    edge_cases = {
        "-5": -5,
        "7.9": 7,
        "-7.9": -7,
        "1.2e3K": 1_200_000,
        "9223372036854775807": 2**63 - 1,
        "1e-9999": 0,
    }
    invalid = [
        "1.7k",
        "12d",
        "5 K",
        "5KK",
        "n/a",
        "",
        None,
        "١٢",
        "9223372036854775808",
        "1e99999999999",
        "NaN",
        ".",
    ]
    assert_column_function_results(
        spark, figures.parse_count, valid | edge_cases | dict.fromkeys(invalid, 0)
    )


def test_parse_rate(spark):
    rates = {
        "2.75%": "0.0275",
        "100%": "1",
        "5": "0.05",
        "1,250%": "12.5",
        "0.005%": "0.0001",
        "-0.005": "-0.0001",
    }
    invalid = dict.fromkeys(["10000%", "2K%", "%", None], 0)
    assert_column_function_results(
        spark,
        figures.parse_rate,
        {value: Decimal(rate) for value, rate in rates.items()} | invalid,
    )


def test_parse_usd(spark):
    amounts = {
        "$28,900": 28_900,
        "$503.98K": 503_980,
        "-$40": -40,
        "$-1.5K": -1500,
        " $12.345 ": Decimal("12.35"),
    }
    assert_column_function_results(
        spark,
        figures.parse_usd,
        amounts | dict.fromkeys(["Rp5K", "$", "$2.5k", "$10000B", None], 0),
    )


def test_currency_is_detected_even_when_amount_is_unparseable(spark):
    expected = {
        "Rp1.3B": (1_300_000_000, "IDR"),
        "Rp 5K": (5000, "IDR"),
        "Rp?": (0, "IDR"),
        "Rp¥5": (0, "IDR"),
        "¥12.46": (Decimal("12.46"), "JPY"),
        "￥2K": (2000, "JPY"),
        "$3": (3, "USD"),
        "7": (7, "UNKNOWN"),
        "€9": (0, "UNKNOWN"),
        None: (0, "UNKNOWN"),
    }
    assert_column_function_results(
        spark,
        lambda value: struct(
            figures.parse_local_money(value), figures.detect_currency(value)
        ),
        expected,
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.from_regex(
                r"[+-]?[0-9]{1,12}(\.[0-9]{0,8})?(e-?[0-9])?", fullmatch=True
            ),
            st.sampled_from(["", "K", "M", "B"]),
        ),
        min_size=40,
        max_size=60,
    )
)
def test_parsed_numbers_match_decimal_arithmetic(spark, cases):
    with localcontext(prec=60):
        exact = {
            digits + unit: Decimal(digits) * 1000 ** ["", "K", "M", "B"].index(unit)
            for digits, unit in cases
        }
        rounded = {
            key: value.quantize(Decimal("0.01"), ROUND_HALF_UP)
            for key, value in exact.items()
        }
    assert_column_function_results(
        spark,
        figures.parse_count,
        {key: int(value) if abs(value) < 2**63 else 0 for key, value in exact.items()},
    )
    assert_column_function_results(
        spark,
        figures.parse_usd,
        {key: value if abs(value) < 10**13 else 0 for key, value in rounded.items()},
    )


def test_parse_duration(spark):
    expected = {
        "37s": 37,
        "1m30s": 90,
        "1m 5s": 65,
        "1h2m": 120,
        "12.5s": 5,
        " 45 ": 45,
        "-7": -7,
    }
    invalid = ["01:30", "0s", "", None, "9" * 20 + "s", "9" * 18 + "m"]
    assert_column_function_results(
        spark, figures.parse_duration, expected | dict.fromkeys(invalid, 0)
    )


def test_parse_integer_preserves_precision(spark):
    expected = {"10000079373624467": 10000079373624467, " -1\n": -1}
    assert_column_function_results(
        spark,
        figures.parse_integer,
        expected | dict.fromkeys(["1.0", "1e3", "", None, "9" * 20]),
    )


def test_parse_feed_timestamp(spark):
    expected = {
        "2026-04-14 19:19:29": datetime(2026, 4, 14, 19, 19, 29),
        " 2026-4-5 1:2:3.25\t": datetime(2026, 4, 5, 1, 2, 3, 250_000),
        "2026/4/5": datetime(2026, 4, 5),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid = [
        "2026-04-14T19:19:29",
        "2026/4/5 1:2:3.5",
        "2026-4/5",
        "2026-02-30",
        "2026-1-1 24:00:00",
        "0000-01-01",
    ]
    assert_column_function_results(
        spark,
        times.parse_feed_timestamp,
        expected | dict.fromkeys([*invalid, "2026", "yesterday", "", None]),
    )


def test_hours_between_truncates_toward_zero(spark):
    now = times.timestamp_lit(datetime(2026, 5, 24, 1, 58))
    expected = {
        datetime(2026, 5, 24, 0, 59): 0,
        datetime(2026, 5, 20, 1, 58): 96,
        datetime(2026, 5, 24, 3, 50): -1,
    }
    assert_column_function_results(
        spark,
        lambda start: times.hours_between(start, now),
        expected | {None: None},
        "timestamp_ntz",
    )


def test_run_ids_match_between_spark_and_python_and_round_trip(spark):
    timestamps = [
        datetime(2026, 5, 24),
        datetime(2026, 5, 20, 12, 30, 10),
        datetime(2026, 5, 24, 1, 2, 3, 500),
    ]
    assert_column_function_results(
        spark,
        lambda _: times.run_id_column("value"),
        {ts: times.format_run_id(ts) for ts in timestamps},
        "timestamp_ntz",
    )
    assert [
        datetime.fromisoformat(times.format_run_id(ts)) for ts in timestamps
    ] == timestamps


def test_caption_features(spark):
    caption = "Why? #café #café#Next_1 @bo 😀😀 x ❤️❤"
    assert_column_function_results(
        spark,
        text.hashtags,
        {caption: ["café", "café", "Next_1"], "#áb # #❤️": ["a"], None: []},
    )
    counts = {
        caption: (3, 1, len(caption), 1, 3),
        "？": (0, 0, 1, 0, 0),
        None: (0, 0, 0, 0, 0),
    }
    assert_column_function_results(
        spark,
        lambda value: struct(*text.compute_caption_counts(value).values()),
        counts,
    )


def test_whitespace_trimming_and_blank_detection(spark):
    assert_column_function_results(
        spark,
        text.trim_whitespace,
        {" \ta  b\r\n": "a  b", "　x ": "x", " \n": "", None: None},
    )
    assert_column_function_results(
        spark, text.is_not_blank, {"a": True, " \t\n": False, "": False, None: False}
    )


def test_parse_tag_list(spark):
    expected = {
        "['A', \" b \", '', 'A']": ["a", "b", "a"],
        "É, b,,": ["é", "b"],
        '["it\'s, ok"]': ["it's, ok"],
    }
    assert_column_function_results(
        spark,
        text.parse_tag_list,
        expected | {value: [] for value in ["[]", "['a", "[a]", "['a'] x", "", None]},
    )
    assert_column_function_results(
        spark,
        lambda value: size(text.parse_tag_list(value)),
        {str(["tag"] * 20_000): 20_000},
    )


@pytest.mark.parametrize(
    ("scale", "expected"),
    [
        (
            scales.FOLLOWER_TIERS,
            {
                None: None,
                "0": None,
                "1": "nano",
                "999": "nano",
                "1000": "micro",
                "1000000": "mega",
            },
        ),
        (
            scales.FEED_REVENUE_TIERS,
            {"-1": "no_sales", "0.01": "low", "10000": "high", "100000": "top"},
        ),
        (
            scales.SUMMARY_REVENUE_TIERS,
            {None: "no_sales", "99.99": "low", "100": "medium", "10000": "top"},
        ),
        (
            scales.FEED_ENGAGEMENT_TIERS,
            {"0.0499": "low", "0.05": "medium", "0.1": "high", "0.15": "viral"},
        ),
        (
            scales.CATEGORY_ENGAGEMENT_TIERS,
            {"0.02": "low", "0.05": "medium", "0.0501": "high"},
        ),
    ],
)
def test_tier_labels_at_thresholds(spark, scale, expected):
    assert_column_function_results(
        spark,
        scale.label,
        {value and Decimal(value): tier for value, tier in expected.items()},
        "decimal(12,4)",
    )


def test_round_half_up_tolerates_floating_point_error(spark):
    expected = {0.21084999999999998: Decimal("0.2109"), 0.210849: Decimal("0.2108")}
    assert_column_function_results(
        spark,
        lambda score: numbers.round_half_up(score, numbers.RATE_TYPE),
        expected,
        "double",
    )
