"""Parse raw records and assign each exactly one validation flag, without dropping rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, when

from gridtally.config import DEFAULT_POLICY, Policy
from gridtally.functions import evaluate_once, alias_columns
from gridtally.functions.labels import first_match
from gridtally.functions.numeric import percent, total
from gridtally.functions.parsing import (
    extract_month_prefix,
    parse_count,
    parse_date,
    parse_number,
    parse_time,
)
from gridtally.operators.joins import union_all
from gridtally.operators.versions import SUBMITTED_MEASURES
from gridtally.schemas import COMPANY_MONTH

VALID = "valid"
IS_VALID = f"validation_flag = '{VALID}'"

# Energy is submitted to two decimal places, so allow for rounding error in the last digit.
ENERGY_TOLERANCE_MWH = 0.005

# Rules for monthly submissions that pass the null and negative-value checks, most severe first.
SUBMISSION_RULES = {
    "energy": {
        "zero_injection": "energy_injected_mwh = 0",
        "billed_above_injected": "energy_billed_mwh > energy_injected_mwh",
        "technical_above_total": (
            "estimated_technical_loss_mwh - (energy_injected_mwh - energy_billed_mwh)"
            f" > {ENERGY_TOLERANCE_MWH}"
        ),
    },
    "billing": {
        "errors_above_records": "billing_error_count > billing_records_count",
        "collected_above_billed": "revenue_collected_egp_m > revenue_billed_egp_m",
    },
    "meter": {"reads_above_expected": "actual_meter_reads > expected_meter_reads"},
}


def validate_events(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Parse telemetry event timestamps and durations; add ``validation_flag`` and ``month``."""
    duration = col("duration_min")
    return _validate(
        events,
        parsed={
            "event_start": parse_time("event_start"),
            "event_end": parse_time("event_end"),
            "duration_min": parse_number("duration_min"),
        },
        rules={
            "missing_end_time": isnull("event_end"),
            "duration_above_24h": duration > policy.max_duration_min,
            "negative_or_zero_duration": duration <= 0,
            "missing_duration": duration.isNull(),
            "missing_start_time": isnull("event_start"),
        },
        dated_by="event_start",
    )


def validate_reports(reports: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Parse outage report dates, counts and durations; add ``validation_flag`` and ``month``."""
    duration = col("reported_duration_min")
    customers = col("customers_interrupted")
    return _validate(
        reports,
        parsed={
            "outage_date": parse_date("outage_date"),
            "customers_interrupted": parse_count(customers),
            "reported_duration_min": parse_number(duration),
        },
        rules={
            "duration_above_24h": duration > policy.max_duration_min,
            "invalid_duration": duration.isNull() | (duration <= 0),
            "invalid_customer_count": customers.isNull() | (customers < 0),
            "missing_outage_date": isnull("outage_date"),
        },
        dated_by="outage_date",
    )


def _validate(
    raw_df: DataFrame,
    parsed: Mapping[str, Column],
    rules: Mapping[str, Column],
    dated_by: str,
) -> DataFrame:
    """Replace string columns with parsed values, then flag each row with its first failed rule.

    The month is extracted from the raw ``dated_by`` string, which is cheaper than formatting the
    parsed date.
    """
    input_cols = raw_df.columns
    parsed_df = raw_df.select(
        *(name for name in input_cols if name not in parsed),
        extract_month_prefix(dated_by).alias("month"),
        evaluate_once(**parsed),
    )
    return parsed_df.select(
        *input_cols,
        first_match(rules, VALID).alias("validation_flag"),
        when(isnotnull(dated_by), col("month")).alias("month"),
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(IS_VALID)


def flag_counts(validated: DataFrame, tally: Column | None = None) -> DataFrame:
    """Count rows (``flagged``) and records (``records``) per month, company and validation flag.

    ``tally`` is the aggregate expression for ``records`` and defaults to the row count.
    """
    record_count = count("*") if tally is None else tally
    grouped = validated.groupBy(*COMPANY_MONTH, "validation_flag")
    return grouped.agg(*alias_columns(flagged=count("*"), records=record_count))


def source_validity(event_counts: DataFrame, report_counts: DataFrame) -> DataFrame:
    """Compute the percentage of valid events and reports per month and company from flag counts.

    A null month or company forms its own group, so undated records do not lower any month's rate.
    """
    sources = {"scada": event_counts, "oms": report_counts}
    counts = union_all(
        df.selectExpr(
            *COMPANY_MONTH,
            f"records AS {source}_records",
            f"if({IS_VALID}, flagged, 0) AS valid_{source}_records",
        )
        for source, df in sources.items()
    )
    measures = {}
    for source in sources:
        records_col = f"{source}_records"
        valid_col = f"valid_{source}_records"
        measures |= {records_col: total(records_col), valid_col: total(valid_col)}
        measures[f"{source}_validity_pct"] = percent(
            measures[valid_col], measures[records_col]
        )
    return counts.groupBy(*COMPANY_MONTH).agg(*alias_columns(**measures))


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Add ``energy_flag``, ``billing_flag`` and ``meter_flag`` to merged monthly submissions."""

    def build_flag_column(feed: str) -> Column:
        measures = SUBMITTED_MEASURES[feed]
        rules = {
            "missing_record": f"{feed}_received_at IS NULL",
            "missing_value": " OR ".join(f"{name} IS NULL" for name in measures),
            "negative_value": " OR ".join(f"{name} < 0" for name in measures),
            **SUBMISSION_RULES[feed],
        }
        return first_match({label: expr(rule) for label, rule in rules.items()}, VALID)

    return submissions.withColumns(
        {f"{feed}_flag": build_flag_column(feed) for feed in SUBMISSION_RULES}
    )
