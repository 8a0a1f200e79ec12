"""Reconcile outage reports with telemetry events and group related reports into incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from gridtally.functions import alias_columns
from gridtally.functions.clock import date_of
from gridtally.functions.labels import first_match, null_if_empty
from gridtally.operators.components import connected_components
from gridtally.operators.joins import (
    lookup_join,
    semi_join,
    enable_exchange_reuse,
    sparse_lookup_join,
    union_all,
)
from gridtally.operators.ordering import (
    REVERSE_CUMULATIVE_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    WindowAggregate,
    with_window_aggregates,
)
from gridtally.operators.validation import IS_VALID, filter_valid
from gridtally.operators.versions import get_latest_events, get_latest_reports, latest
from gridtally.sources.workspace import materialize

_FEEDER_DAY_KEY = ["feeder_id", "outage_date"]


def _with_link(reports: DataFrame) -> DataFrame:
    """Add ``link``: the linked event ID, or null if the report references no event."""
    return reports.withColumn("link", null_if_empty("linked_scada_event_id"))


def _null_if_invalid(col_name: str) -> Column:
    return when(expr(IS_VALID), col(col_name))


def reconcile(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Assign a ``status`` to each current report and add a row for each unreported event.

    A full outer join would give the same result, but Spark cannot split its skewed keys. Instead,
    the report links are unioned into the aggregation that selects each event's latest version,
    which also identifies the events that no current report links to.
    """
    prepared_reports = _with_link(reports).withColumn(
        "reported_min", _null_if_invalid("reported_duration_min")
    )
    latest_reports = enable_exchange_reuse(
        get_latest_reports(prepared_reports, "link", *_FEEDER_DAY_KEY, "reported_min")
    )
    event_exprs = {
        "event_feeder": col("feeder_id"),
        "event_date": date_of("event_start"),
        "event_min": _null_if_invalid("duration_min"),
    }
    event_versions = events.withColumns(event_exprs)
    event_refs = latest_reports.selectExpr(
        "link AS scada_event_id", "true AS is_mention"
    ).dropna()
    latest_events = enable_exchange_reuse(
        latest(
            union_all([event_versions, event_refs]),
            ["scada_event_id"],
            list(event_exprs),
            is_event=bool_or(isnull("is_mention")),
            is_reported=bool_or(isnotnull("is_mention")),
        ).filter("is_event")
    ).withColumn("link", col("scada_event_id"))
    mismatch_conditions = {
        "unlinked": isnull("link"),
        "unknown_event": isnull("scada_event_id"),
        "feeder_mismatch": expr("(feeder_id = event_feeder) IS NOT TRUE"),
        "date_mismatch": expr("(outage_date = event_date) IS NOT TRUE"),
    }
    report_statuses = sparse_lookup_join(latest_reports, latest_events, "link").select(
        "oms_report_id",
        "scada_event_id",
        first_match(mismatch_conditions, "matched").alias("status"),
        expr("reported_min - event_min AS duration_gap_min"),
    )
    unreported_events = latest_events.filter("NOT is_reported").selectExpr(
        "scada_event_id", "'unreported_event' AS status"
    )
    return union_all([report_statuses, unreported_events])


def match_unlinked_reports(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Match each valid unlinked report to the event nearest in duration on the same feeder-day.

    To avoid joining each report to all its candidates, both sides are reduced to distinct durations
    per feeder-day and sorted together, so the nearest event is the preceding or following one.
    A skewed feeder-day is sorted across many tasks. Ties are broken by earliest start, then by
    smallest ID.
    """
    match_key = [*_FEEDER_DAY_KEY, "minutes"]
    prepared_reports = _with_link(reports).withColumn(
        "minutes", _null_if_invalid("reported_duration_min")
    )
    latest_reports = get_latest_reports(prepared_reports, "link", *match_key)
    unlinked = materialize(
        latest_reports.filter("link IS NULL AND minutes IS NOT NULL"), "unlinked"
    )
    valid_events = filter_valid(
        get_latest_events(
            events, "feeder_id", "event_start", "duration_min", "validation_flag"
        )
    ).select(
        "feeder_id",
        date_of("event_start").alias("outage_date"),
        col("duration_min").alias("minutes"),
        struct("event_start", "scada_event_id", "duration_min").alias("trip"),
    )
    distinct_durations = (
        union_all(
            [
                semi_join(valid_events, unlinked, *_FEEDER_DAY_KEY),
                unlinked.select(*match_key),
            ]
        )
        .filter("feeder_id IS NOT NULL")
        .groupBy(xxhash64(*_FEEDER_DAY_KEY).alias("day_hash"), *match_key)
        .agg(
            *alias_columns(
                trip=F.min("trip"), trips=count("trip"), asked=bool_or(isnull("trip"))
            )
        )
    )
    candidate_event = when(isnotnull("trip"), struct("minutes", "trip"))

    def build_distance_expr(side: str) -> str:
        return f"nvl2({side}, struct(abs(minutes - {side}.minutes), {side}.trip AS trip), NULL)"

    nearest_events = (
        with_window_aggregates(
            distinct_durations,
            ["day_hash", *_FEEDER_DAY_KEY],
            ["minutes"],
            shorter=WindowAggregate("max", candidate_event, CUMULATIVE_FRAME),
            longer=WindowAggregate("min", candidate_event, REVERSE_CUMULATIVE_FRAME),
            candidates=WindowAggregate("sum", "trips", UNBOUNDED_FRAME),
        )
        .filter("asked")
        .selectExpr(
            *match_key,
            "candidates",
            f"least({build_distance_expr('shorter')}, {build_distance_expr('longer')}).trip AS nearest",
        )
    )
    return lookup_join(unlinked, nearest_events, match_key).selectExpr(
        "oms_report_id",
        "nvl(candidates, 0) AS candidates",
        "nearest.scada_event_id",
        "minutes - nearest.duration_min AS duration_gap_min",
    )


def incident_groups(reports: DataFrame) -> DataFrame:
    """Group current valid reports that are transitively connected by event link or feeder-day.

    The graph is contracted before computing connected components. All reports for a feeder-day form
    one node, and a link adds one edge per additional node it connects, not one per pair of reports.
    Most links stay within one feeder-day and add no edges.
    """
    node_id = coalesce(
        concat(lit("day "), col("outage_date").cast("string"), "feeder_id"),
        concat(lit("link "), "link"),
        concat(lit("report "), "oms_report_id"),
    )
    latest_reports = get_latest_reports(
        _with_link(reports), "link", *_FEEDER_DAY_KEY, "validation_flag"
    )
    report_nodes = materialize(
        filter_valid(latest_reports).select(
            "oms_report_id", "feeder_id", "link", node_id.alias("node")
        ),
        "incident-reports",
    )
    link_nodes = report_nodes.select("link", "node").dropna().distinct()
    hubs = (
        link_nodes.groupBy(xxhash64("link"), "link")
        .agg(F.min("node").alias("hub"), F.max("node").alias("farthest"))
        .filter("hub <> farthest")
        .select("link", "hub")
    )
    roots = connected_components(
        lookup_join(link_nodes, hubs, "link", "inner").select("node", "hub")
    )
    members = lookup_join(report_nodes, roots, "node").withColumn(
        "root", coalesce("root", "node")
    )
    incidents = members.groupBy(xxhash64("root"), "root").agg(
        *alias_columns(
            incident_id=F.min("oms_report_id"),
            incident_reports=count("*"),
            incident_feeders=count_distinct("feeder_id"),
        )
    )
    return lookup_join(members, incidents, "root", "inner").select(
        "oms_report_id", "incident_id", "incident_reports", "incident_feeders"
    )
