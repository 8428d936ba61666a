"""Approximate statistics: sketches where exact answers would need a full shuffle.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), whose rank
error is at most ``n / accuracy``; distinct counts use HyperLogLog++
(``approx_count_distinct``). Both merge partial sketches map-side, so a hot group
costs one small sketch per task, not a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.functions.spreading import spread

# Rank error of the quantile sketch is at most n / QUANTILE_ACCURACY, well inside 1% of n.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (five of them fit within 5%).
DISTINCT_RSD = 0.01


def approx_salary_quantiles(employees: DataFrame, bands: DataFrame) -> DataFrame:
    """Exact count and approximate median and 90th percentile of salary per pay category."""
    rows = employees.distinct().filter(F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        rows.join(bands.select("position_id", "cat_name"), "position_id")
        .groupBy("cat_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("cat_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_department_median_salary(employees: DataFrame) -> DataFrame:
    """Exact count and approximate median of salary per department (NULL department included)."""
    rows = employees.distinct().filter(F.col("salary").isNotNull())
    return rows.groupBy("dep_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("salary", 0.5, QUANTILE_ACCURACY).alias("p50"),
    )


def approx_paid_employees_by_month(paychecks: DataFrame) -> DataFrame:
    """Approximate distinct people paid per calendar month."""
    return paychecks.groupBy(F.trunc("pay_check_day", "month").alias("month")).agg(
        F.approx_count_distinct("eid", DISTINCT_RSD).alias("n_employees")
    )


def approx_active_boards_by_day(moves: DataFrame) -> DataFrame:
    """Approximate distinct boards with moves per UTC day."""
    return moves.groupBy(F.to_date("moved_at").alias("day")).agg(
        F.approx_count_distinct("board_id", DISTINCT_RSD).alias("n_boards")
    )


def heavy_boards(moves: DataFrame, share: float = 0.01) -> DataFrame:
    """Boards receiving at least ``share`` of all distinct moves, with their move counts.

    Rows per board and a sketch of the number of distinct moves need no shuffle of the
    moves. Only boards with enough rows can qualify, at most a few over ``1 / share``, and
    only their moves are then counted exactly. The bound lies five standard errors of the
    sketch below ``share``, so no board above it is missed; one just below it may appear.
    """
    total = moves.agg(F.approx_count_distinct("move_id", DISTINCT_RSD)).scalar()
    least = F.lit(share * (1 - 5 * DISTINCT_RSD)) * total
    rows = moves.groupBy(F.col("board_id").alias("_board")).agg(F.count("move_id").alias("_rows"))
    busy = rows.filter(F.col("_rows") >= least)
    found = (
        moves.filter(F.col("move_id").isNotNull())
        .join(F.broadcast(busy), F.col("board_id").eqNullSafe(F.col("_board")), "left_semi")
        .select("move_id", "board_id")
    )
    return (
        spread(found, "move_id")
        .distinct()
        .groupBy("board_id")
        .agg(F.count(F.lit(1)).alias("n_moves"))
        .filter(F.col("n_moves") >= least)
    )
