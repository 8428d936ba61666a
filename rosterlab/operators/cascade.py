"""Pay-band changes and the salary rescaling they cause, applied in order.

A change of a band's minimum rescales every salary inside the band's *current*
bounds, whatever the person's category, and later changes see the salaries left
by earlier ones. That order dependence is a fold: the ordered list of band
changes is cut into chunks of ``CHUNK_STEPS``. Each chunk is attached to every
employee row as a sorted array (a scalar subquery), and the salary is folded
through it with ``aggregate``. Employee rows are never shuffled, and lineage is
cut between chunks.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.functions.money import MONEY_TYPE, mul_round4, rescale
from rosterlab.functions.text import rtrim
from rosterlab.session import cut_lineage

#: Changes that are folded over the salaries at once.
CHUNK_STEPS = 10_000


def _fold(salary: Column, steps: Column) -> Column:
    """Fold ``salary`` through ``steps`` (array of struct(lo, hi, new_min))."""

    def step(s: Column, c: Column) -> Column:
        hit = s.isNotNull() & (s >= c["lo"]) & (s <= c["hi"]) & (c["lo"] != 0)
        return F.when(hit, rescale(s, c["lo"], c["new_min"])).otherwise(s).cast(MONEY_TYPE)

    return F.aggregate(steps, salary.cast(MONEY_TYPE), step)


def fold_salaries(employees: DataFrame, steps: DataFrame, out_col: str = "salary_after") -> DataFrame:
    """Add ``out_col``: each salary after all ``steps`` (ord, lo, hi, new_min) in ``ord`` order."""
    place = F.dense_rank().over(Window.orderBy("ord")) - 1  # over the list of changes, not the staff
    numbered = cut_lineage(steps.withColumn("_chunk", F.floor(place / CHUNK_STEPS)))
    current = employees.withColumn(out_col, F.col("salary"))
    for k in range(1 + (numbered.agg(F.max("_chunk")).first()[0] or 0)):
        current = cut_lineage(current) if k else current
        part = numbered.filter(F.col("_chunk") == k)
        # The array is projected first: a subquery may not sit inside a lambda.
        arr = part.agg(F.array_sort(F.collect_list(F.struct("ord", "lo", "hi", "new_min")))).scalar()
        current = current.withColumn("_steps", arr).withColumn(out_col, _fold(F.col(out_col), F.col("_steps"))).drop("_steps")
    return current


# Logged band changes ---------------------------------------------------------------


def band_steps(band_changes: DataFrame, pay_categories: DataFrame) -> DataFrame:
    """Every logged change that names a band, with the band's bounds just before it.

    Bounds before a change come from the band's earlier changes (a window per
    band over the small change log): the minimum is the previous change's new
    minimum, the maximum the latest non-NULL new maximum, else the stored ones.
    """
    bands = pay_categories.select(rtrim("cat_name").alias("_cat"), "min_salary", "max_salary")
    w = Window.partitionBy("_cat").orderBy("changed_at", "change_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return (
        band_changes.withColumn("_cat", rtrim("cat_name"))
        .join(bands, "_cat")
        .select(
            "_cat",
            "change_id",
            "changed_at",
            F.struct(F.col("changed_at").alias("a"), F.col("change_id").alias("b")).alias("ord"),
            F.coalesce(F.lag("new_min_salary").over(w), F.col("min_salary")).alias("lo"),
            F.coalesce(F.last("new_max_salary", ignorenulls=True).over(before), F.col("max_salary")).alias("hi"),
            F.col("new_min_salary").alias("new_min"),
            F.coalesce("new_max_salary", F.coalesce(F.last("new_max_salary", ignorenulls=True).over(before), F.col("max_salary"))).alias("new_max"),
        )
    )


def band_history(band_changes: DataFrame, pay_categories: DataFrame) -> DataFrame:
    """Final bounds of every band after all logged changes, with the number applied."""
    steps = band_steps(band_changes, pay_categories)
    last = steps.groupBy("_cat").agg(
        F.max(F.struct("ord", "new_min", "new_max")).alias("l"), F.count(F.lit(1)).cast("int").alias("n_changes")
    )
    return pay_categories.withColumn("_cat", rtrim("cat_name")).join(last, "_cat", "left").select(
        rtrim("cat_name").alias("cat_name"),
        F.coalesce("l.new_min", "min_salary").alias("min_salary"),
        F.coalesce("l.new_max", "max_salary").alias("max_salary"),
        F.coalesce("n_changes", F.lit(0)).alias("n_changes"),
    )


BAND_HISTORY_SQL = """
WITH c AS (SELECT b.*, rtrim(b.cat_name) AS cat FROM band_changes b
           WHERE rtrim(b.cat_name) IN (SELECT rtrim(cat_name) FROM pay_categories)),
r AS (SELECT cat, count(*) AS n, arg_max(new_min_salary, (changed_at, change_id)) AS mn FROM c GROUP BY cat),
x AS (SELECT cat, arg_max(new_max_salary, (changed_at, change_id)) AS mx FROM c WHERE new_max_salary IS NOT NULL GROUP BY cat)
SELECT rtrim(p.cat_name) AS cat_name, coalesce(r.mn, p.min_salary) AS min_salary, coalesce(x.mx, p.max_salary) AS max_salary,
       coalesce(r.n, 0)::INTEGER AS n_changes
FROM pay_categories p LEFT JOIN r ON rtrim(p.cat_name) = r.cat LEFT JOIN x ON rtrim(p.cat_name) = x.cat
"""


def rescaled_rows(band_changes: DataFrame, pay_categories: DataFrame, employees: DataFrame) -> DataFrame:
    """Every employees row (all columns) with ``salary_before`` and ``salary_after``."""
    steps = band_steps(band_changes, pay_categories).filter(
        (F.col("new_min") != F.col("lo")) & (F.col("lo") != 0)
    )
    return fold_salaries(employees, steps).withColumn("salary_before", F.col("salary"))


def salary_report(rows: DataFrame) -> DataFrame:
    return rows.select("eid", "salary_before", "salary_after")


def rescale_salaries(band_changes: DataFrame, pay_categories: DataFrame, employees: DataFrame) -> DataFrame:
    """Every employees row with its salary before and after the logged band changes."""
    return salary_report(rescaled_rows(band_changes, pay_categories, employees))


# The recursive statement applies the changes one after another to every row.
RESCALE_SALARIES_SQL = """
WITH RECURSIVE c AS (
  SELECT b.*, row_number() OVER (ORDER BY changed_at, change_id) AS k FROM band_changes b
  WHERE rtrim(b.cat_name) IN (SELECT rtrim(cat_name) FROM pay_categories)),
s AS (SELECT c.k, c.new_min_salary AS new_min,
        coalesce(lag(c.new_min_salary) OVER w, p.min_salary) AS lo,
        coalesce(last_value(c.new_max_salary IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), p.max_salary) AS hi
      FROM c JOIN pay_categories p ON rtrim(c.cat_name) = rtrim(p.cat_name)
      WINDOW w AS (PARTITION BY rtrim(c.cat_name) ORDER BY c.changed_at, c.change_id)),
e AS (SELECT row_number() OVER () AS rid, eid, salary FROM employees),
f(rid, k, sal) AS (
  SELECT rid, 0, salary FROM e
  UNION ALL
  SELECT f.rid, f.k + 1,
    CASE WHEN s.new_min <> s.lo AND s.lo <> 0 AND f.sal BETWEEN s.lo AND s.hi
         THEN round((((f.sal * 10000)::HUGEINT * 10000 // (s.lo * 10000)::HUGEINT)::DECIMAL(38,0) / 10000)::DECIMAL(18,4) * s.new_min::DECIMAL(18,4), 4)::DECIMAL(19,4)
         ELSE f.sal END
  FROM f JOIN s ON s.k = f.k + 1)
SELECT e.eid, e.salary AS salary_before, f.sal AS salary_after
FROM e JOIN f ON e.rid = f.rid WHERE f.k = (SELECT count(*) FROM s)
"""


# Salary floor -----------------------------------------------------------------------


class FloorResult(NamedTuple):
    rows: DataFrame  # employees rows plus salary_before, salary_rescaled, salary_after
    bands: DataFrame  # the new pay_categories


def raise_salary_floor(employees: DataFrame, pay_categories: DataFrame, floor: Decimal, cascade: bool = True) -> FloorResult:
    """Lift bands and salaries to ``floor``.

    Bands with a minimum below the floor get it as minimum; their maximum becomes
    1.25 × floor when the old width is under 0.25 × floor or the old maximum is
    under the floor. Each changed band, in ascending binary name order, rescales
    salaries inside its old bounds (``salary_rescaled``); finally every salary
    still under the floor is lifted to it (``salary_after``).
    """
    f = F.lit(Decimal(floor)).cast(MONEY_TYPE)
    top = mul_round4(F.lit(Decimal("1.25")), f)
    changed = F.col("min_salary") < f
    widen = ((F.col("max_salary") - F.col("min_salary")) < mul_round4(F.lit(Decimal("0.25")), f)) | (F.col("max_salary") < f)
    new_bands = pay_categories.select(
        "cat_name",
        F.when(changed, f).otherwise(F.col("min_salary")).alias("min_salary"),
        F.when(changed & widen, top).otherwise(F.col("max_salary")).alias("max_salary"),
    )
    steps = pay_categories.filter(changed).select(
        F.col("cat_name").alias("ord"), F.col("min_salary").alias("lo"), F.col("max_salary").alias("hi"), f.alias("new_min")
    )
    if cascade:
        folded = fold_salaries(employees, steps, "salary_rescaled")
    else:
        folded = employees.withColumn("salary_rescaled", F.col("salary"))
    lifted = F.when(F.col("salary_rescaled") < f, f).otherwise(F.col("salary_rescaled"))
    rows = folded.withColumns({"salary_before": F.col("salary"), "salary_after": lifted})
    return FloorResult(rows, new_bands)


def floor_raise_cost(salaries: DataFrame, floor: Decimal) -> DataFrame:
    """Sum of (after - before) over rows whose salary was under the floor before."""
    f = F.lit(Decimal(floor)).cast(MONEY_TYPE)
    return salaries.agg(
        F.coalesce(F.sum(F.when(F.col("salary_before") < f, F.col("salary_after") - F.col("salary_before"))), F.lit(0))
        .cast(MONEY_TYPE)
        .alias("cost")
    )


def floor_top_up_cost(salaries: DataFrame, floor: Decimal) -> DataFrame:
    """Sum of (after - rescaled) over rows still under the floor after rescaling."""
    f = F.lit(Decimal(floor)).cast(MONEY_TYPE)
    return salaries.agg(
        F.coalesce(
            F.sum(F.when(F.col("salary_rescaled") < f, F.col("salary_after") - F.col("salary_rescaled"))), F.lit(0)
        )
        .cast(MONEY_TYPE)
        .alias("cost")
    )


_FLOOR_FOLD_SQL = """
WITH RECURSIVE s AS (
  SELECT row_number() OVER (ORDER BY cat_name) AS k, min_salary AS lo, max_salary AS hi, 10000::DECIMAL(19,4) AS new_min
  FROM pay_categories WHERE min_salary < 10000),
e AS (SELECT row_number() OVER () AS rid, eid, salary FROM employees),
f(rid, k, sal) AS (
  SELECT rid, 0, salary FROM e
  UNION ALL
  SELECT f.rid, f.k + 1,
    CASE WHEN s.lo <> 0 AND f.sal BETWEEN s.lo AND s.hi
         THEN round((((f.sal * 10000)::HUGEINT * 10000 // (s.lo * 10000)::HUGEINT)::DECIMAL(38,0) / 10000)::DECIMAL(18,4) * s.new_min::DECIMAL(18,4), 4)::DECIMAL(19,4)
         ELSE f.sal END
  FROM f JOIN s ON s.k = f.k + 1),
r AS (SELECT e.eid, e.salary AS s0, f.sal AS s1, CASE WHEN f.sal < 10000 THEN 10000::DECIMAL(19,4) ELSE f.sal END AS s2
      FROM e JOIN f ON e.rid = f.rid WHERE f.k = (SELECT count(*) FROM s))
"""

RAISE_SALARY_FLOOR_SQL = _FLOOR_FOLD_SQL + "SELECT eid, s0 AS salary_before, s2 AS salary_after FROM r"
FLOOR_RAISE_COST_SQL = _FLOOR_FOLD_SQL + "SELECT coalesce(sum(s2 - s0) FILTER (WHERE s0 < 10000), 0)::DECIMAL(19,4) AS cost FROM r"
FLOOR_TOP_UP_COST_SQL = _FLOOR_FOLD_SQL + "SELECT coalesce(sum(s2 - s1) FILTER (WHERE s1 < 10000), 0)::DECIMAL(19,4) AS cost FROM r"
