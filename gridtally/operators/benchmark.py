"""Rank companies and feeders by individual measures and overall.

Each measure is ranked independently, with ties assigned their average rank. The benchmark
score is the mean of a row's ranks, and the overall rank is the rank of that score.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, rank, when

from gridtally.functions.numeric import row_mean
from gridtally.operators.ordering import with_average_rank
from gridtally.schemas import COMPANY_REGION, RANKING
from gridtally.sources.workspace import materialize

# KPI aggregates for a period, which spans the whole input. Means of monthly ratios are unweighted.
PERIOD_AGGREGATES = {
    "saidi_ytd": "nvl(sum(saidi_hours_per_customer), 0)",
    "saifi_avg": "avg(saifi_interruptions_per_customer)",
    "caidi_avg": "avg(caidi_minutes_per_interruption)",
    "total_loss_pct_avg": "avg(total_loss_pct)",
    "non_technical_loss_pct_avg": "avg(non_technical_loss_pct)",
    "collection_efficiency_pct_avg": "avg(collection_efficiency_pct)",
    "meter_read_completeness_pct_avg": "avg(meter_read_completeness_pct)",
    "data_quality_score_pct_avg": "avg(data_quality_score_pct)",
}

LOWER_IS_BETTER = ("saidi_ytd", "total_loss_pct_avg", "non_technical_loss_pct_avg")
FEEDER_MEASURES = (*LOWER_IS_BETTER, "collection_efficiency_pct_avg")
COMPANY_MEASURES = (*FEEDER_MEASURES, "data_quality_score_pct_avg")

# Round feeder KPIs so that floating-point summation order does not break true ties.
FEEDER_DECIMALS = 9


def average_rank(value: Column) -> Column:
    """Rank a small table in ascending order. Ties get their average rank and nulls stay null."""
    window = Window.orderBy(value.asc_nulls_last())
    min_rank = rank().over(window)
    max_rank = count("*").over(window)
    return when(value.isNotNull(), (min_rank + max_rank) / 2)


def _ranking_sort_key(measure: str) -> Column:
    return col(measure) if measure in LOWER_IS_BETTER else -col(measure)


def _rank_column_names(measures: Iterable[str]) -> list[str]:
    return [f"{measure}_rank" for measure in measures]


def company_ranking(mart: DataFrame) -> DataFrame:
    """Return period KPIs and ranks per company, best first. Windows run on one row per company."""
    agg_exprs = (F.expr(expr).alias(name) for name, expr in PERIOD_AGGREGATES.items())
    return (
        mart.groupBy(*COMPANY_REGION)
        .agg(*agg_exprs)
        .withColumns(
            {
                f"{name}_rank": average_rank(_ranking_sort_key(name))
                for name in COMPANY_MEASURES
            }
        )
        .withColumn("benchmark_score", row_mean(_rank_column_names(COMPANY_MEASURES)))
        .withColumn("overall_rank", floor(average_rank(col("benchmark_score"))))
        .orderBy(*RANKING.order_by)
    )


def aggregate_feeder_kpis(feeder_mart: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Aggregate the given period KPIs per feeder, excluding rows with null SAIDI (no customers)."""
    return (
        feeder_mart.filter("saidi_hours_per_customer IS NOT NULL")
        .groupBy("feeder_id", *COMPANY_REGION)
        .agg(*(F.expr(PERIOD_AGGREGATES[name]).alias(name) for name in measures))
    )


def feeder_ranking(feeder_mart: DataFrame) -> DataFrame:
    """Rank all feeders globally, using a single distributed sort for the four measures."""
    rank_cols = _rank_column_names(FEEDER_MEASURES)
    kpis = materialize(
        aggregate_feeder_kpis(feeder_mart, FEEDER_MEASURES).withColumns(
            {name: F.round(name, FEEDER_DECIMALS) for name in FEEDER_MEASURES}
        ),
        "feeder-figures",
    )
    unpivoted = (
        kpis.select(
            "feeder_id",
            *(_ranking_sort_key(m).alias(f"{m}_rank") for m in FEEDER_MEASURES),
        )
        .unpivot("feeder_id", rank_cols, "measure", "value")
        .dropna(subset="value")
    )
    ranks = (
        with_average_rank(unpivoted, "value", "feeder_id", "rank", group="measure")
        .groupBy("feeder_id")
        .agg(
            *(
                F.expr(f"max(rank) FILTER (WHERE measure = '{n}') AS {n}")
                for n in rank_cols
            )
        )
    )
    scored = kpis.join(ranks, "feeder_id").withColumn(
        "benchmark_score", row_mean(rank_cols)
    )
    return with_average_rank(
        scored, "benchmark_score", "feeder_id", "overall_rank"
    ).select(*scored.columns, floor("overall_rank").alias("overall_rank"))
