"""Payroll analyses over the monthly pay rows (``paychecks``).

The pay table is the largest workforce table. Hardly any of
its rows are equal, so the monthly totals deal them by employee before they
collapse exact repeats: a task then holds its share of the employees, and not
all rows of a file. Month-level results come from a second, small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlab.functions.spreading import never_broadcast, spread
from rosterlab.operators.bands import POSITION_BANDS_SQL, out_of_band_flag

MONEY_SUM = "decimal(29,4)"


def _month(col: str = "pay_check_day"):
    return F.trunc(F.col(col), "month")


def _money_total(col: str):
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def payroll_by_month(paychecks: DataFrame) -> DataFrame:
    """Per month: people paid, rows, salary and bonus totals; exact repeats count once."""
    return (
        spread(paychecks.withColumn("month", _month()), "eid", "month")
        .distinct()
        .groupBy("month")
        .agg(
            F.count_distinct("eid").alias("n_employees"),
            F.count(F.lit(1)).alias("n_rows"),
            _money_total("salary").alias("total_salary"),
            _money_total("bonus").alias("total_bonus"),
        )
    )


PAYROLL_BY_MONTH_SQL = """
SELECT date_trunc('month', pay_check_day)::DATE AS month, count(DISTINCT eid) AS n_employees,
       count(*) AS n_rows, coalesce(sum(salary), 0) AS total_salary, coalesce(sum(bonus), 0) AS total_bonus
FROM (SELECT DISTINCT * FROM paychecks) GROUP BY 1
"""


def department_payroll_month(paychecks: DataFrame, employees: DataFrame) -> DataFrame:
    """Monthly pay per department, by each person's current department(s)."""
    homes = employees.select("eid", "dep_id").distinct()
    return (
        spread(paychecks, "eid")
        .distinct()
        .join(never_broadcast(homes), "eid", "left")
        .groupBy("dep_id", _month().alias("month"))
        .agg(
            F.count_distinct("eid").alias("n_employees"),
            _money_total("salary").alias("total_salary"),
            _money_total("bonus").alias("total_bonus"),
        )
    )


DEPARTMENT_PAYROLL_MONTH_SQL = """
WITH p AS (SELECT DISTINCT * FROM paychecks), h AS (SELECT DISTINCT eid, dep_id FROM employees)
SELECT h.dep_id, date_trunc('month', p.pay_check_day)::DATE AS month, count(DISTINCT p.eid) AS n_employees,
       coalesce(sum(p.salary), 0) AS total_salary, coalesce(sum(p.bonus), 0) AS total_bonus
FROM p LEFT JOIN h ON p.eid = h.eid GROUP BY 1, 2
"""


def category_pay_summary(employees: DataFrame, bands: DataFrame) -> DataFrame:
    """Headcount, salary range and average, and out-of-band rows per pay category."""
    rows = employees.distinct()
    return (
        rows.join(
            bands.select(
                "position_id", "cat_name", F.col("min_salary").alias("_lo"), F.col("max_salary").alias("_hi")
            ),
            "position_id",
        )
        .groupBy("cat_name")
        .agg(
            F.count_distinct("eid").alias("n_employees"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
            F.avg("salary").cast("double").alias("avg_salary"),
            F.sum(out_of_band_flag(F.col("salary"), F.col("_lo"), F.col("_hi")))
            .cast("bigint")
            .alias("n_out_of_band"),
        )
    )


CATEGORY_PAY_SUMMARY_SQL = f"""
WITH pb AS ({POSITION_BANDS_SQL}), e AS (SELECT DISTINCT * FROM employees)
SELECT pb.cat_name, count(DISTINCT e.eid) AS n_employees, min(e.salary) AS min_salary,
       max(e.salary) AS max_salary, avg(e.salary)::DOUBLE AS avg_salary,
       sum(CASE WHEN e.salary IS NOT NULL AND e.salary BETWEEN pb.min_salary AND pb.max_salary THEN 0 ELSE 1 END)::BIGINT AS n_out_of_band
FROM e JOIN pb ON e.position_id = pb.position_id GROUP BY pb.cat_name
"""


def monthly_salary(paychecks: DataFrame) -> DataFrame:
    """The largest non-null salary of each employee and month; months without one are skipped."""
    return (
        paychecks.filter(F.col("salary").isNotNull())
        .groupBy("eid", _month().alias("month"))
        .agg(F.max("salary").alias("salary"))
    )


def salary_changes(paychecks: DataFrame) -> DataFrame:
    """Months whose paid salary differs from the employee's previous paid month."""
    w = Window.partitionBy("eid").orderBy("month")
    return (
        monthly_salary(paychecks)
        .withColumn("prev_salary", F.lag("salary").over(w))
        .filter(F.col("prev_salary").isNotNull() & (F.col("prev_salary") != F.col("salary")))
        .select("eid", "month", "prev_salary", "salary")
    )


SALARY_CHANGES_SQL = """
WITH m AS (SELECT eid, date_trunc('month', pay_check_day)::DATE AS month, max(salary) AS salary
           FROM paychecks WHERE salary IS NOT NULL GROUP BY 1, 2),
l AS (SELECT eid, month, lag(salary) OVER (PARTITION BY eid ORDER BY month) AS prev_salary, salary FROM m)
SELECT eid, month, prev_salary, salary FROM l WHERE prev_salary IS NOT NULL AND prev_salary <> salary
"""


def paycheck_gaps(paychecks: DataFrame) -> DataFrame:
    """Months missing strictly inside each employee's pay history.

    The paid months of an employee are a set bounded by the calendar, collected
    with map-side partial aggregation; the missing months are then generated
    per employee without a second shuffle.
    """
    months = paychecks.groupBy("eid").agg(F.collect_set(_month()).alias("months"))
    first = F.array_min("months")
    last = F.array_max("months")
    span = F.sequence(first, last, F.expr("interval 1 month"))
    missing = F.filter(span, lambda m: ~F.array_contains(F.col("months"), m))
    return months.select("eid", F.explode(missing).alias("missing_month"))


PAYCHECK_GAPS_SQL = """
WITH m AS (SELECT DISTINCT eid, date_trunc('month', pay_check_day)::DATE AS month FROM paychecks),
b AS (SELECT eid, min(month) AS lo, max(month) AS hi FROM m GROUP BY eid),
s AS (SELECT eid, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM b)
SELECT s.eid, s.month AS missing_month FROM s
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.eid = s.eid AND m.month = s.month)
"""


def last_paycheck(paychecks: DataFrame) -> DataFrame:
    """Each employee's latest pay row (ties broken by the largest salary, then bonus)."""
    latest = F.max(F.struct("pay_check_day", "salary", "bonus")).alias("r")
    return paychecks.groupBy("eid").agg(latest).select("eid", "r.pay_check_day", "r.salary", "r.bonus")


def paycheck_dedup(paychecks: DataFrame) -> DataFrame:
    """One row per (eid, pay_check_day) with its row count and distinct (salary, bonus) versions."""
    return (
        paychecks.groupBy("eid", "pay_check_day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.size(F.collect_set(F.struct("salary", "bonus"))).cast("bigint").alias("n_versions"),
            F.min(F.struct("salary", "bonus")).alias("v"),
        )
        .select("eid", "pay_check_day", "v.salary", "v.bonus", "n_rows", "n_versions")
    )
