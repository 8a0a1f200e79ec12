"""Test parsing, rounding, labels and timezone-naive timestamps. Malformed inputs are synthetic."""

from __future__ import annotations

import math
import re
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from gridtally import Period, Policy
from gridtally.functions import clock, indicators, labels, numeric, parsing
from tests.records import at, create_df, collect_tuples


def evaluate_expression(spark, data_type, values, expression) -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(spark, data_type, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, data_type, cases, expression)))
        == cases
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parse_time_requires_complete_valid_date(spark, any_mode):
    accepted = {
        "2025-01-02 03:04:05": at("2025-01-02 03:04:05"),
        " 2025-01-02T03:04:05 ": at("2025-01-02 03:04:05"),
        "2024-02-29": at("2024-02-29"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
    }
    rejected = [
        *(
            None,
            "",
            "2025",
            "2025-03",
            "2025-1-2",
            "17/03/2025",
            "0000-01-01",
            "2025-02-29",
        ),
        *(
            "2025-01-02 24:00:00",
            "2025-01-02 03:04:60",
            "2025-01-02 03:04",
            "2025-01-02\n",
        ),
        *(
            "2025-01-02 03:04:05.5",
            "2025-01-02T03:04:05Z",
            "\t2025-01-02",
            "٢٠٢٥-01-02",
        ),
    ]
    assert_expression_results(
        spark, "string", parsing.parse_time("value"), accepted | dict.fromkeys(rejected)
    )


def test_parse_date_and_parse_month_apply_timestamp_validation(spark):
    date_cases = {"2025-01-02T23:59:59": date(2025, 1, 2), "2025-01-02 25:00:00": None}
    assert_expression_results(spark, "string", parsing.parse_date("value"), date_cases)
    month_cases = {" 2025-02-28": "2025-02", "2025-02-30": None, "2025-02": None}
    assert_expression_results(
        spark, "string", parsing.parse_month("value"), month_cases
    )


def test_parse_number_accepts_only_finite_decimals(spark, any_mode):
    accepted = {"1e2": 100.0, " +30 ": 30.0, ".5": 0.5, "5.": 5.0, "-1.5E-1": -0.15}
    rejected = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "12,5",
        "٤٥",
        ".",
        "0x1p3",
        "1\n",
    ]
    assert_expression_results(
        spark,
        "string",
        parsing.parse_number("value"),
        accepted | dict.fromkeys(rejected),
    )


def test_parse_count_requires_integers_and_preserves_64_bit_precision(spark, any_mode):
    accepted = {
        "12.0": 12,
        "1.2e1": 12,
        "-0.0": 0,
        "007": 7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
        "9007199254740993.0": 2**53 + 1,
    }
    rejected = [
        "12.5",
        "9223372036854775808",
        "1e19",
        "1e-30",
        "1e999999999",
        "N/A",
        None,
    ]
    assert_expression_results(
        spark,
        "string",
        parsing.parse_count("value"),
        accepted | dict.fromkeys(rejected),
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(st.text("0123456789.eE+- d", max_size=6), min_size=100, max_size=100)
)
def test_number_parsing_matches_python(spark, texts):
    def reference_parse(text: str) -> tuple:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            return None, None
        number, exact = float(text), Decimal(text.strip())
        is_count = number == 0 or (abs(exact) < 2**63 and exact == int(exact))
        return number if math.isfinite(number) else None, (
            int(exact) if is_count else None
        )

    parsed_struct = struct(parsing.parse_number("value"), parsing.parse_count("value"))
    assert evaluate_expression(spark, "string", texts, parsed_struct) == [
        reference_parse(text) for text in texts
    ]


def test_null_if_missing_requires_exact_token_match(spark):
    cases = dict.fromkeys(parsing.MISSING_TOKENS) | {" NA": " NA", "Null": "Null"}
    assert_expression_results(spark, "string", parsing.null_if_missing("value"), cases)


def test_display_round_matches_numpy(spark):
    assert_expression_results(
        spark,
        "double",
        numeric.display_round("value", 2),
        {1.015: 1.01, 2.675: 2.68, 0.125: 0.12},
    )
    values = (np.arange(-2000, 2000) / 2000).tolist()
    rounded = evaluate_expression(
        spark, "double", values, numeric.display_round("value", 3)
    )
    assert rounded == np.round(values, 3).tolist()


def test_undefined_values_become_null_and_nulls_propagate(spark, any_mode):
    cases = {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None}
    assert_expression_results(spark, "double", numeric.finite_or_null("value"), cases)
    assert_expression_results(
        spark,
        "double",
        numeric.clamp("value", 1, 2),
        {0.0: 1, 1.5: 1.5, 9.0: 2, None: None},
    )
    assert_expression_results(
        spark,
        "double",
        numeric.percent(lit(1), "value"),
        {4.0: 25, 0.0: None, None: None},
    )


def test_row_mean_skips_nulls(spark):
    df = create_df(spark, "a double, b double", [(1.0, 2.0), (None, 2.0), (None, None)])
    assert collect_tuples(df.select(numeric.row_mean(["a", "b"]))) == [
        (1.5,),
        (2.0,),
        (None,),
    ]


def test_management_flag_uses_exclusive_thresholds_and_prioritizes_data_quality(spark):
    cases = [
        (92.0, 1.2, 18.0, "OK"),
        (92.0, None, None, "OK"),
        (92.0, 1.2, 18.1, "High losses"),
        (92.0, 1.3, 18.1, "Reliability concern"),
        (91.9, 1.3, 18.1, "Data quality risk"),
    ]
    df = create_df(
        spark, "score double, hours double, loss double", [case[:3] for case in cases]
    )
    assert (
        collect_tuples(
            df.select("*", indicators.management_flag("score", "hours", "loss"))
        )
        == cases
    )

    strict_flag = indicators.management_flag(
        "score", "hours", "loss", Policy(quality_floor_pct=95)
    )
    assert set(collect_tuples(df.select(strict_flag))) == {("Data quality risk",)}


def test_billing_error_penalty_is_capped_at_its_weight(spark):
    perfect_pct = lit(100.0)
    score = F.round(
        indicators.quality_score(perfect_pct, perfect_pct, perfect_pct, "value"), 9
    )
    assert_expression_results(
        spark, "double", score, {0.0: 100, 20.0: 97, 250.0: 85, None: 85}
    )


def test_labels_format_serial_ids_and_normalize_causes(spark):
    assert_expression_results(
        spark,
        "bigint",
        labels.format_serial_id("F-", "value", 3),
        {7: "F-007", 12345: "F-12345"},
    )
    cause_cases = {
        " STORM : wet: x": "storm",
        ": note": None,
        "Undetermined": None,
        None: None,
    }
    assert_expression_results(
        spark, "string", labels.determined_cause("value"), cause_cases
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_functions_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    shifted_time = clock.add_minutes("value", 60)
    result_struct = struct(
        clock.format_time(shifted_time),
        clock.seconds_between("value", clock.timestamp_ntz_lit(at("2024-03-10 03:45"))),
        clock.floor_to_minutes(shifted_time, 30),
        clock.month_key(shifted_time),
    )
    expected = ("2024-03-10 02:45:00", 7200, at("2024-03-10 02:30"), "2024-03")
    assert_expression_results(
        spark, "timestamp_ntz", result_struct, {at("2024-03-10 01:45"): expected}
    )


def test_period_spans_year_boundary_and_rejects_invalid_bounds():
    assert Period("2024-11", "2025-01").months == ["2024-11", "2024-12", "2025-01"]
    with pytest.raises(ValueError):
        Period("2025-02", "2025-01")
    with pytest.raises(ValueError):
        Period("2025-13", "2026-01")
