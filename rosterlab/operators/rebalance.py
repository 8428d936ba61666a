"""Transfers that fill open seats with surplus staff of the same position.

People and seats are numbered per position, and equal numbers meet. The numbers come from
running totals over the slots, so no position's staff has to sit in one task although there
are only a few dozen positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.functions.ranking import ranked_by_bucket
from rosterlab.operators.staffing import slot_headcount

_SLOT = ["dep_id", "position_id"]
_EIDS_PER_BUCKET = 10_000


def _movable(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """People with one department and position in all their rows who are not a chief."""
    place = F.struct("dep_id", "position_id")
    return (
        employees.groupBy("eid")
        .agg(F.min(place).alias("_a"), F.max(place).alias("_b"))
        .filter(F.col("_a").eqNullSafe(F.col("_b")))
        .join(departments.select(F.col("chief_id").alias("eid")), "eid", "left_anti")
        .select("eid", "_a.dep_id", "_a.position_id")
        .filter("dep_id is not null and position_id is not null")
    )


def rebalance_staff(vacancies: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """As many transfers as surplus staff and open seats of each position allow.

    A slot's quota is its largest quantity, at least 0. Headcount above it is surplus, below it
    leaves open seats. Chiefs stay, and so do people whose rows disagree about their place.
    """
    quota = vacancies.groupBy(*_SLOT).agg(F.greatest(F.max("quantity"), F.lit(0)).cast("bigint").alias("quota"))
    movable = _movable(employees, departments)
    slots = (
        quota.join(slot_headcount(employees), _SLOT, "left")
        .join(movable.groupBy(*_SLOT).agg(F.count(F.lit(1)).alias("movable")), _SLOT, "left")
        .withColumn("over", F.coalesce("headcount", F.lit(0)) - F.col("quota"))
        .select(*_SLOT, F.greatest(F.least("over", F.coalesce("movable", F.lit(0))), F.lit(0)).alias("leaving"),
                F.greatest(-F.col("over"), F.lit(0)).alias("open"))
    )
    position = Window.partitionBy("position_id")
    before = position.orderBy("dep_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = slots.select(
        "*",
        F.coalesce(F.sum("leaving").over(before), F.lit(0)).alias("leaving_before"),
        F.coalesce(F.sum("open").over(before), F.lit(0)).alias("open_before"),
        F.sum("leaving").over(position).alias("leaving_in_all"),
    )
    ranked = ranked_by_bucket(movable, _SLOT, F.floor(F.col("eid") / _EIDS_PER_BUCKET), ["eid"], "rank")
    people = (
        ranked.join(numbered.filter("leaving > 0"), _SLOT)
        .filter("rank <= leaving")
        .select("position_id", (F.col("leaving_before") + F.col("rank")).alias("turn"), "eid", F.col("dep_id").alias("from_dep_id"))
    )
    # Seats beyond the number of people leaving cannot be filled, so they get no row.
    last = F.least(F.col("open_before") + F.col("open"), F.col("leaving_in_all"))
    seats = numbered.filter((F.col("open") > 0) & (F.col("open_before") < F.col("leaving_in_all"))).select(
        "position_id", F.explode(F.sequence(F.col("open_before") + 1, last)).alias("turn"), F.col("dep_id").alias("to_dep_id")
    )
    return people.join(seats, ["position_id", "turn"]).select("eid", "position_id", "from_dep_id", "to_dep_id")
