"""Reviews of the pay table: pay below the band's minimum, and pay against the staff list.

Pay rows are first reduced to one row per employee and month with map-side partial
aggregation. What they are compared with has one row per employee, so a person with very
many pay rows does not slow down either join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.functions.money import MONEY_TYPE
from rosterlab.functions.text import rtrim
from rosterlab.operators.bands import POSITION_BANDS_SQL
from rosterlab.operators.payroll import MONEY_SUM, monthly_salary


def minimum_steps(band_changes: DataFrame) -> DataFrame:
    """Per band name, its logged minima in order: ``steps`` of (from_month, minimum).

    A change counts from the first month that starts at or after it. Several changes before
    the same month leave the last one in force.
    """
    month = F.trunc("changed_at", "month")
    starts = F.when(F.col("changed_at") == month.cast("timestamp"), month).otherwise(F.add_months(month, 1))
    return (
        band_changes.groupBy(rtrim("cat_name").alias("cat_name"), starts.alias("from_month"))
        .agg(F.max_by("new_min_salary", F.struct("changed_at", "change_id")).alias("minimum"))
        .groupBy("cat_name")
        .agg(F.array_sort(F.collect_list(F.struct("from_month", "minimum"))).alias("steps"))
    )


def back_pay_due(paychecks: DataFrame, employees: DataFrame, bands: DataFrame, band_changes: DataFrame) -> DataFrame:
    """Months in which someone was paid less than their band's minimum at that time.

    The band is that of the person's present position, for all months. If their rows name
    several bands, the smallest minimum of the month counts.
    """
    minima = bands.join(minimum_steps(band_changes), "cat_name", "left").select(
        "position_id", F.struct(F.col("min_salary").alias("first"), "steps").alias("band")
    )
    # A person holds at most as many different bands as there are.
    held = employees.select("eid", "position_id").join(minima, "position_id").groupBy("eid").agg(F.collect_set("band").alias("held"))

    def minimum_in_month(band):
        past = F.filter(band["steps"], lambda s: s["from_month"] <= F.col("month"))
        return F.coalesce(F.try_element_at(past, F.lit(-1))["minimum"], band["first"])

    owed = monthly_salary(paychecks).join(held, "eid").withColumn(
        "min_salary", F.array_min(F.transform("held", minimum_in_month))
    )
    return owed.filter(F.col("salary") < F.col("min_salary")).select(
        "eid", "month", "salary", "min_salary", (F.col("min_salary") - F.col("salary")).cast(MONEY_TYPE).alias("shortfall")
    )


BACK_PAY_DUE_SQL = f"""
WITH pb AS ({POSITION_BANDS_SQL}),
m AS (SELECT eid, date_trunc('month', pay_check_day)::DATE AS month, max(salary) AS salary
      FROM paychecks WHERE salary IS NOT NULL GROUP BY 1, 2),
c AS (SELECT DISTINCT pb.cat_name, pb.min_salary, m.month FROM pb, m),
low AS (SELECT c.cat_name, c.month,
               coalesce(arg_max(b.new_min_salary, (b.changed_at, b.change_id)), any_value(c.min_salary)) AS minimum
        FROM c LEFT JOIN band_changes b
          ON rtrim(b.cat_name) = c.cat_name AND b.changed_at <= c.month::TIMESTAMP AT TIME ZONE 'UTC'
        GROUP BY 1, 2),
h AS (SELECT DISTINCT e.eid, pb.cat_name FROM employees e JOIN pb ON e.position_id = pb.position_id),
d AS (SELECT m.eid, m.month, any_value(m.salary) AS salary, min(low.minimum) AS min_salary
      FROM m JOIN h ON h.eid = m.eid JOIN low ON low.cat_name = h.cat_name AND low.month = m.month GROUP BY 1, 2)
SELECT eid, month, salary, min_salary, (min_salary - salary)::DECIMAL(19,4) AS shortfall FROM d WHERE salary < min_salary
"""


def payroll_reconciliation(paychecks: DataFrame, employees: DataFrame, as_of: date) -> DataFrame:
    """Employee months whose pay rows and employment disagree.

    NOT_EMPLOYED: paid, but not on the staff list. TOO_EARLY: paid for the month of hiring or
    an earlier one. UNPAID: on the staff list and due, but without any pay row, from the first
    month of the pay table to the month of ``as_of``. A misdated row counts in its month.
    """
    zero = F.lit(0).cast(MONEY_TYPE)
    paid = (
        paychecks.distinct()
        .groupBy("eid", F.trunc("pay_check_day", "month").alias("month"))
        .agg(F.sum(F.coalesce("salary", zero) + F.coalesce("bonus", zero)).cast(MONEY_SUM).alias("paid"))
    )
    staff = employees.groupBy("eid").agg(F.trunc(F.min("hiring_date"), "month").alias("hired"))
    issue = F.when(F.col("hired").isNull(), "NOT_EMPLOYED").when(F.col("month") <= F.col("hired"), "TOO_EARLY")
    wrong = paid.join(staff, "eid", "left").select("eid", "month", issue.alias("issue"), "paid").filter("issue is not null")

    first = paychecks.agg(F.trunc(F.min("pay_check_day"), "month")).scalar()
    months = paid.groupBy("eid").agg(F.collect_set("month").alias("months"))
    since, until = F.greatest(first, F.add_months("hired", 1)), F.lit(as_of.replace(day=1))
    due = staff.withColumn("since", since).filter((F.col("since") <= until) & first.isNotNull())
    span = F.sequence("since", until, F.expr("interval 1 month"))
    missing = F.array_except(span, F.coalesce("months", F.array().cast("array<date>")))
    unpaid = due.join(months, "eid", "left").select(
        "eid", F.explode(missing).alias("month"), F.lit("UNPAID").alias("issue"), F.lit(0).cast(MONEY_SUM).alias("paid")
    )
    return wrong.unionByName(unpaid)


PAYROLL_RECONCILIATION_SQL = """
WITH p AS (SELECT eid, date_trunc('month', pay_check_day)::DATE AS month,
                  sum(coalesce(salary, 0) + coalesce(bonus, 0))::DECIMAL(29,4) AS paid
           FROM (SELECT DISTINCT * FROM paychecks) GROUP BY 1, 2),
s AS (SELECT eid, date_trunc('month', min(hiring_date))::DATE AS hired FROM employees GROUP BY eid),
c AS (SELECT unnest(generate_series((SELECT min(month) FROM p), DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT p.eid, p.month, CASE WHEN s.eid IS NULL THEN 'NOT_EMPLOYED' ELSE 'TOO_EARLY' END AS issue, p.paid
FROM p LEFT JOIN s ON p.eid = s.eid WHERE s.eid IS NULL OR p.month <= s.hired
UNION ALL
SELECT s.eid, c.month, 'UNPAID', 0 FROM s JOIN c ON c.month > s.hired
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.eid = s.eid AND p.month = c.month)
"""


SETTLEMENTS = "eid bigint, month date, reason string, amount decimal(29,4)"


def monthly_pay_run(
    paychecks: DataFrame,
    employees: DataFrame,
    bands: DataFrame,
    band_changes: DataFrame,
    month: date,
    as_of: date,
    settled: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The pay of ``month`` for everyone hired before it, with what earlier months still owe.

    Months without any pay row (up to ``as_of``) are paid at today's salary, months below the
    band's minimum are topped up. People who already have a pay row in ``month`` are left out.
    ``settled`` lists what earlier runs paid (columns of ``SETTLEMENTS``); it isn't paid again,
    but a minimum raised afterwards still leaves its difference due. Without a salary on record
    ``pay_due`` is NULL and nothing counts as settled. Returns ``(pay, settlements)``, the second
    derived from what each person is owed month by month.
    """
    owed = (
        payroll_reconciliation(paychecks, employees, as_of)
        .filter("issue = 'UNPAID'")
        .select("eid", "month", F.lit("UNPAID").alias("reason"), F.lit(None).cast(MONEY_SUM).alias("amount"))
    )
    short = back_pay_due(paychecks, employees, bands, band_changes).select(
        "eid", "month", F.lit("SHORT").alias("reason"), F.col("shortfall").cast(MONEY_SUM).alias("amount")
    )
    owed = owed.unionByName(short)
    if settled is not None:
        before = settled.groupBy("eid", "month", "reason").agg(F.sum("amount").cast(MONEY_SUM).alias("_paid"))
        left = F.when(F.col("reason") == "SHORT", F.col("amount") - F.coalesce("_paid", F.lit(0))).cast(MONEY_SUM)
        owed = (
            owed.join(before, ["eid", "month", "reason"], "left")
            .filter(F.when(F.col("reason") == "SHORT", left > 0).otherwise(F.col("_paid").isNull()))
            .select("eid", "month", "reason", left.alias("amount"))
        )

    start, end = F.lit(month.replace(day=1)), F.add_months(F.lit(month.replace(day=1)), 1)
    already = paychecks.filter((F.col("pay_check_day") >= start) & (F.col("pay_check_day") < end)).select("eid").distinct()
    staff = (
        employees.groupBy("eid")
        .agg(F.min("hiring_date").alias("hired"), F.max("salary").cast(MONEY_TYPE).alias("salary"))
        .filter(F.col("hired") < start)
        .join(already, "eid", "left_anti")
        .select("eid", "salary")
    )
    totals = owed.groupBy("eid").agg(
        F.count_if(F.col("reason") == "UNPAID").alias("unpaid_months"), F.sum("amount").cast(MONEY_SUM).alias("back_pay")
    )
    unpaid, back_pay = F.coalesce("unpaid_months", F.lit(0)), F.coalesce("back_pay", F.lit(0)).cast(MONEY_SUM)
    pay = staff.join(totals, "eid", "left").select(
        "eid",
        start.alias("month"),
        "salary",
        unpaid.cast("bigint").alias("unpaid_months"),
        back_pay.alias("back_pay"),
        (F.col("salary") * (unpaid + 1).cast("decimal(9,0)") + back_pay).cast(MONEY_SUM).alias("pay_due"),
    )
    settlements = owed.join(staff.filter("salary is not null"), "eid").select(
        "eid", "month", "reason", F.coalesce("amount", F.col("salary").cast(MONEY_SUM)).alias("amount")
    )
    return pay, settlements


MONTHLY_PAY_RUN_SQL = f"""
WITH u AS (SELECT eid, count(*) AS n FROM ({PAYROLL_RECONCILIATION_SQL}) WHERE issue = 'UNPAID' GROUP BY eid),
b AS (SELECT eid, sum(shortfall) AS owed FROM ({BACK_PAY_DUE_SQL}) GROUP BY eid),
s AS (SELECT eid, max(salary) AS salary FROM employees GROUP BY eid HAVING min(hiring_date) < DATE '2027-01-01')
SELECT s.eid, DATE '2027-01-01' AS month, s.salary, coalesce(u.n, 0) AS unpaid_months,
       coalesce(b.owed, 0)::DECIMAL(29,4) AS back_pay,
       (s.salary * (1 + coalesce(u.n, 0))::DECIMAL(9,0) + coalesce(b.owed, 0))::DECIMAL(29,4) AS pay_due
FROM s LEFT JOIN u ON u.eid = s.eid LEFT JOIN b ON b.eid = s.eid
WHERE s.eid NOT IN (SELECT eid FROM paychecks WHERE date_trunc('month', pay_check_day) = DATE '2027-01-01')
"""
