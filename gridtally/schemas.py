"""Table definitions: schemas, constraints and storage layout.

The company column is named ``company`` in source data and ``company_name`` after ingestion.
"""

from __future__ import annotations

from dataclasses import dataclass

Columns = dict[str, str]

REGION_TYPES = ("Urban", "Mixed", "Rural")
KNOWN_REGION = f"region_type IN {REGION_TYPES}"
CUSTOMERS_NOT_NEGATIVE = "connected_customers >= 0"


def columns(ddl: str) -> dict[str, str]:
    """Parse ``"name type, name type"`` into an ordered mapping of column name to Spark type."""
    return dict(field.split() for field in ddl.split(","))


def to_ddl(schema: Columns) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def delivered_name(name: str) -> str:
    """Return the column's name in the source systems."""
    return "company" if name == "company_name" else name


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, mart constraints and storage layout.

    ``required`` lists the non-nullable columns besides the key, ``check`` is a row-level SQL
    constraint, and ``parent`` is the table this one references by foreign key.
    The last three fields define the storage layout; see :mod:`gridtally.sources.parquet_tables`.
    """

    name: str
    columns: Columns
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    check: str | None = None
    parent: Table | None = None
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    rebalance: bool = False

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def not_null(self) -> tuple[str, ...]:
        return self.key + self.required

    @property
    def delivered_columns(self) -> dict[str, str]:
        return {
            delivered_name(name): data_type for name, data_type in self.columns.items()
        }


FEEDER_MONTH = ("month", "feeder_id")
COMPANY_MONTH = ("month", "company_name")
COMPANY_REGION = ("company_name", "region_type")
FACT_GRAIN = ("month", "company_name", "region_type")

ENERGY_MEASURES = columns(
    "energy_injected_mwh double, energy_billed_mwh double, estimated_technical_loss_mwh double"
)
REVENUE_MEASURES = columns(
    "revenue_billed_egp_m double, revenue_collected_egp_m double"
)
BILLING_COUNTS = columns("billing_records_count bigint, billing_error_count bigint")
BILLING_MEASURES = REVENUE_MEASURES | BILLING_COUNTS
METER_MEASURES = columns(
    """expected_meter_reads bigint, actual_meter_reads bigint, estimated_reads bigint,
    manual_corrections bigint"""
)
COMMERCIAL_MEASURES = (
    ENERGY_MEASURES | REVENUE_MEASURES | METER_MEASURES | BILLING_COUNTS
)

RELIABILITY_INDICES = columns(
    """saidi_hours_per_customer double, saifi_interruptions_per_customer double,
    caidi_minutes_per_interruption double"""
)
COMMERCIAL_RATIOS = columns(
    """total_loss_pct double, technical_loss_pct double, non_technical_loss_pct double,
    collection_efficiency_pct double, meter_read_completeness_pct double"""
)

_RECEIVED_AT_COLUMN = columns("received_at timestamp_ntz")
_VALIDATION_COLUMNS = columns("validation_flag string, month string")
_FACT_GRAIN_COLUMNS = dict.fromkeys(FACT_GRAIN, "string")

COMPANIES = Table(
    "company_dimension",
    columns("company_id bigint, company_name string, region_type string"),
    key=("company_name",),
    required=("company_id", "region_type"),
    check=KNOWN_REGION,
    order_by=("company_id",),
)

FEEDERS = Table(
    "feeders",
    columns(
        """feeder_id string, company_name string, region_type string, voltage_level string,
        feeder_name string, connected_customers bigint, line_length_km double,
        transformer_count bigint, technical_loss_factor double"""
    ),
    key=("feeder_id",),
    required=("company_name", "region_type", "voltage_level", "connected_customers"),
    check=CUSTOMERS_NOT_NEGATIVE,
    parent=COMPANIES,
)


def _define_feeder_table(
    name: str, schema: Columns, key: tuple[str, ...], **layout
) -> Table:
    """Define a table whose rows each belong to one company and one registered feeder."""
    required = tuple(
        column for column in ("company_name", "feeder_id") if column not in key
    )
    return Table(name, schema, key, required, parent=FEEDERS, **layout)


def _define_monthly_feed(name: str, measures: Columns) -> Table:
    dimensions = columns("month string, company_name string, feeder_id string")
    return _define_feeder_table(
        name, {**dimensions, **measures, **_RECEIVED_AT_COLUMN}, FEEDER_MONTH
    )


def _define_validated_table(raw_table: Table, parsed_columns_ddl: str) -> Table:
    """Define a feed's typed table, laid out for efficient reads by month and company."""
    return _define_feeder_table(
        f"{raw_table.name}_validated",
        {**raw_table.columns, **columns(parsed_columns_ddl), **_VALIDATION_COLUMNS},
        raw_table.key,
        partition_by=("month",),
        order_by=("company_name",),
    )


CUSTOMERS = _define_feeder_table(
    "customer_master",
    columns(
        """customer_id string, feeder_id string, company_name string, customer_type string,
        meter_type string, active bigint"""
    ),
    ("customer_id",),
)

EVENTS = _define_feeder_table(
    "scada_events",
    columns(
        """scada_event_id string, source_system string, company_name string, feeder_id string,
        event_start string, event_end string, duration_min string, cause string,
        breaker_status string, voltage_before_kv double, voltage_after_kv double,
        received_at timestamp_ntz"""
    ),
    ("scada_event_id",),
)

REPORTS = _define_feeder_table(
    "oms_reports",
    columns("""oms_report_id string, linked_scada_event_id string, source_system string,
        company_name string, feeder_id string, outage_date string, customers_interrupted string,
        reported_duration_min string, planned_flag bigint, complaints_count bigint,
        received_at timestamp_ntz"""),
    ("oms_report_id",),
)

ENERGY = _define_monthly_feed("energy_balance", ENERGY_MEASURES)
BILLING = _define_monthly_feed("billing_collection", BILLING_MEASURES)
METER = _define_monthly_feed("meter_quality", METER_MEASURES)

UPLOADS = Table(
    "feed_files",
    columns("file_id bigint, feed string, file_name string, content string")
    | _RECEIVED_AT_COLUMN,
    key=("file_id",),
)

RATES = Table(
    "company_rates",
    columns(
        "company_name string, tariff_egp_kwh double, collection_rate double, loss_rate double"
    ),
    key=("company_name",),
)

TARGET_TERMS = columns(
    """saidi_target_hours double, loss_target_pct double, saidi_rate_egp_customer_hour double,
    loss_rate_egp_mwh double"""
)

TARGETS = Table(
    "regulatory_targets",
    columns("company_name string, year string") | TARGET_TERMS | _RECEIVED_AT_COLUMN,
    key=("company_name", "year"),
)

# Raw columns that no KPI depends on. They are optional in source data.
DESCRIPTIVE_COLUMNS = (
    "voltage_level",
    "feeder_name",
    "line_length_km",
    "transformer_count",
    "technical_loss_factor",
    "source_system",
    "cause",
    "breaker_status",
    "voltage_before_kv",
    "voltage_after_kv",
    "linked_scada_event_id",
)

VALIDATED_EVENTS = _define_validated_table(
    EVENTS, "event_start timestamp_ntz, event_end timestamp_ntz, duration_min double"
)
VALIDATED_REPORTS = _define_validated_table(
    REPORTS,
    "outage_date date, customers_interrupted bigint, reported_duration_min double",
)


def _define_company_month_table(name: str, measures: Columns) -> Table:
    schema = {**_FACT_GRAIN_COLUMNS, **measures}
    return Table(name, schema, key=COMPANY_MONTH, order_by=("company_name", "month"))


OUTAGE_MEASURES = columns(
    """outage_events bigint, interrupted_customers bigint, customer_minutes_interrupted double,
    planned_events bigint, complaints_count bigint"""
)

OUTAGE_FACT = _define_company_month_table(
    "fact_monthly_outages",
    OUTAGE_MEASURES | columns("total_customers bigint, feeder_count bigint"),
)

COMMERCIAL_FACT = _define_company_month_table(
    "fact_monthly_commercial", COMMERCIAL_MEASURES | columns("total_customers bigint")
)

KPI_MART = _define_company_month_table(
    "kpi_monthly_company",
    {
        **OUTAGE_FACT.columns,
        **COMMERCIAL_MEASURES,
        **RELIABILITY_INDICES,
        **COMMERCIAL_RATIOS,
        **columns(
            """billing_error_rate_pct double, scada_validity_pct double, oms_validity_pct double,
            data_quality_score_pct double, management_flag string"""
        ),
    },
)

RANKING = Table(
    "company_benchmark",
    columns(
        """company_name string, region_type string, saidi_ytd double, saifi_avg double,
        caidi_avg double, total_loss_pct_avg double, non_technical_loss_pct_avg double,
        collection_efficiency_pct_avg double, meter_read_completeness_pct_avg double,
        data_quality_score_pct_avg double, saidi_ytd_rank double, total_loss_pct_avg_rank double,
        non_technical_loss_pct_avg_rank double, collection_efficiency_pct_avg_rank double,
        data_quality_score_pct_avg_rank double, benchmark_score double, overall_rank bigint"""
    ),
    key=("company_name",),
    order_by=("overall_rank", "company_name", "region_type"),
)

FEEDER_MART = Table(
    "feeder_monthly_kpis",
    columns("feeder_id string")
    | _FACT_GRAIN_COLUMNS
    | columns("outage_events bigint")
    | RELIABILITY_INDICES
    | COMMERCIAL_RATIOS,
    key=FEEDER_MONTH,
    partition_by=("month",),
    order_by=("company_name",),
    rebalance=True,
)

SUBMISSIONS = Table(
    "commercial_submissions",
    dict.fromkeys(FEEDER_MONTH, "string")
    | COMMERCIAL_MEASURES
    | columns(
        """energy_received_at timestamp_ntz, billing_received_at timestamp_ntz,
        meter_received_at timestamp_ntz"""
    ),
    key=FEEDER_MONTH,
)

VALIDATED_SUBMISSIONS = Table(
    "commercial_records_validated",
    {
        **SUBMISSIONS.columns,
        **columns("energy_flag string, billing_flag string, meter_flag string"),
    },
    key=FEEDER_MONTH,
)

RELEASE_CHANGES = Table(
    "mart_release_changes",
    columns(
        "table_name string, record_id string, month string, change string, changed_columns string"
    ),
    key=("table_name", "record_id", "month"),
)

MONTHLY_FEEDS = (ENERGY, BILLING, METER)
FEEDS = (EVENTS, REPORTS, *MONTHLY_FEEDS)
KPI_INPUTS = (FEEDERS, *FEEDS)
RAW_TABLES = (FEEDERS, CUSTOMERS, *FEEDS)
PROCESSED_TABLES = (
    VALIDATED_EVENTS,
    VALIDATED_REPORTS,
    OUTAGE_FACT,
    COMMERCIAL_FACT,
    KPI_MART,
    RANKING,
)

# Maps each mart table to its SQL table name.
MART_TABLES = {
    COMPANIES: "dim_company",
    FEEDERS: "dim_feeder",
    CUSTOMERS: "customer_master_sample",
    EVENTS: "scada_events_raw",
    REPORTS: "oms_outage_reports_raw",
    ENERGY: "monthly_energy_balance_raw",
    BILLING: "billing_collection_raw",
    METER: "meter_reading_quality_raw",
    VALIDATED_EVENTS: "scada_events_validated",
    VALIDATED_REPORTS: "oms_reports_validated",
    OUTAGE_FACT: "fact_monthly_outages",
    COMMERCIAL_FACT: "fact_monthly_commercial",
    KPI_MART: "kpi_monthly_company",
    RANKING: "benchmark_distribution_companies",
}
