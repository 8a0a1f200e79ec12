"""Efficiency scoring using two-input data envelopment analysis (DEA).

With two inputs no linear program is needed. The efficient frontier is the lower-left convex hull
of a peer group's points, and a unit's efficiency is given by where the ray from the origin to its
point intersects that hull. The hull is built from aggregates, as in QuickHull, and each unit is
then joined to one facet. On measured data the hull has few vertices: their number grows
logarithmically with the number of points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lead,
    least,
    lit,
    row_number,
    struct,
)

from gridtally.operators.benchmark import aggregate_feeder_kpis
from gridtally.operators.joins import lookup_join
from gridtally.sources.workspace import materialize

# Input weights used to seed the hull with minimum-cost points. They only reduce the number of
# iterations: any vertices they miss are found later.
_COST_WEIGHTS = [(1.0, 0.0), (0.0, 1.0), *((2.0**power, 1.0) for power in range(-8, 9))]

# Floating-point tolerance for deciding whether a point lies outside the frontier.
_EPSILON = 1e-12


def radial_efficiency(
    units: DataFrame, group_col: str, first_input: str, second_input: str
) -> DataFrame:
    """Add ``efficiency``: the smallest fraction of both inputs achievable by a convex mix of peers.

    Both inputs must be positive.
    """
    points = materialize(units, "frontier-units").withColumns(
        {"_x": col(first_input), "_y": col(second_input)}
    )
    weights_sql = ", ".join(
        f"struct({x}D AS _x_price, {y}D AS _y_price)" for x, y in _COST_WEIGHTS
    )
    with_weights = points.selectExpr("*", f"inline(array({weights_sql}))")
    vertices = _get_min_cost_points(
        with_weights,
        group_col,
        ["_x_price", "_y_price"],
        "_x * _x_price + _y * _y_price",
    )

    candidates = points
    while True:
        vertices = materialize(vertices, "frontier-corners")
        outside_hull = _score_against_facets(candidates, vertices, group_col).filter(
            col("efficiency") > 1 + _EPSILON
        )
        outside_hull = materialize(
            outside_hull.select(group_col, "_x", "_y", "_from", "efficiency"),
            "frontier",
        )
        if outside_hull.isEmpty():
            break
        vertices = vertices.union(
            _get_min_cost_points(outside_hull, group_col, ["_from"], "-efficiency")
        )
        candidates = outside_hull.select(group_col, "_x", "_y")

    return _score_against_facets(points, vertices, group_col).select(
        *units.columns, least("efficiency", lit(1.0)).alias("efficiency")
    )


def _get_min_cost_points(
    points: DataFrame, group_col: str, subgroup_cols: list[str], cost_expr: str
) -> DataFrame:
    """Return the distinct minimum-cost points. A linear cost is always minimized on the hull."""
    return (
        points.groupBy(group_col, *subgroup_cols)
        .agg(
            expr(f"min_by(_x, {cost_expr}) AS _x"),
            expr(f"min_by(_y, {cost_expr}) AS _y"),
        )
        .select(group_col, "_x", "_y")
        .distinct()
    )


def _score_against_facets(
    points: DataFrame, vertices: DataFrame, group_col: str
) -> DataFrame:
    """Score each point against the facet that its ray from the origin intersects.

    A facet extends from a vertex along (``_dx``, ``_dy``) and covers rays with a slope in
    [``_from``, ``_to``). Beyond the outermost vertices the frontier is parallel to the axes.
    """
    slope = expr("_y / _x")
    slope_window = Window.partitionBy(group_col).orderBy(slope)
    facets = (
        vertices.withColumns(
            {
                "_slope": slope,
                "_next": lead(struct("_x", "_y", slope.alias("_slope"))).over(
                    slope_window
                ),
                "_is_first": row_number().over(slope_window) == 1,
            }
        )
        .selectExpr(
            group_col,
            "_x",
            "_y",
            """stack(
                2,
                _slope, _next._slope, nvl(_next._x - _x, 0D), nvl(_next._y - _y, 1D),
                if(_is_first, 0D, NULL), _slope, -1D, 0D
            ) AS (_from, _to, _dx, _dy)""",
        )
        .selectExpr(
            group_col, "_from", "_to", "_dx", "_dy", "_x * _dy - _y * _dx AS _level"
        )
    )
    return (
        lookup_join(points, facets, group_col, "inner")
        .filter((slope >= col("_from")) & (isnull("_to") | (slope < col("_to"))))
        .withColumn("efficiency", expr("try_divide(_level, _x * _dy - _y * _dx)"))
    )


def feeder_efficiency(feeder_mart: DataFrame) -> DataFrame:
    """Score each feeder's SAIDI and mean total loss against feeders of the same region type."""
    input_cols = ("saidi_ytd", "total_loss_pct_avg")
    units = (
        aggregate_feeder_kpis(feeder_mart, input_cols)
        .filter(" AND ".join(f"{name} > 0" for name in input_cols))
        .select("feeder_id", "region_type", *input_cols)
    )
    return radial_efficiency(units, "region_type", *input_cols)
