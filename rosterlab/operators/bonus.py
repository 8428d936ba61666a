"""Bonuses added to the pay rows of the current month or quarter."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlab.functions.money import MONEY_TYPE, mul_round4
from rosterlab.operators.bands import POSITION_BANDS_SQL


def _month_bounds(as_of: date) -> tuple[date, date]:
    start = as_of.replace(day=1)
    end = date(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return start, end


def category_salaries(employees: DataFrame, bands: DataFrame, cat: str) -> DataFrame:
    """Ids holding a position of category ``cat``, each with the largest salary of its rows."""
    members = employees.join(
        bands.filter(F.col("cat_name") == F.rtrim(F.lit(cat))).select("position_id"), "position_id", "left_semi"
    ).select("eid").distinct()
    return employees.join(members, "eid", "left_semi").groupBy("eid").agg(F.max("salary").alias("_salary"))


def give_bonus(
    paychecks: DataFrame, employees: DataFrame, bands: DataFrame, rate: Decimal, cat: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Add ``salary × rate`` to this month's bonus of everyone in category ``cat``.

    Returns ``(changed_rows, new_paychecks)``. A NULL bonus stays NULL and a NULL
    salary makes the bonus NULL; no pay row is created, and running again adds
    the bonus again. The month filter is pushed into the Parquet scan.
    """
    pay = category_salaries(employees, bands, cat).withColumn("_add", mul_round4(F.col("_salary"), F.lit(Decimal(rate))))
    month, new_paychecks = _add_to_month(paychecks, pay, as_of)
    return month.select("eid", "pay_check_day", F.col("_salary").alias("salary"), "old_bonus", "bonus"), new_paychecks


def _add_to_month(paychecks: DataFrame, extra: DataFrame, as_of: date) -> tuple[DataFrame, DataFrame]:
    """Add ``_add`` of each id in ``extra`` to the bonus of its pay rows of the month.

    Returns the changed rows, with ``old_bonus`` and the columns of ``extra``, and the whole
    new pay table. Rows of other months are passed on without a shuffle.
    """
    start, end = _month_bounds(as_of)
    in_month = (F.col("pay_check_day") >= F.lit(start)) & (F.col("pay_check_day") < F.lit(end))
    marked = paychecks.filter(in_month).join(extra.withColumn("_member", F.lit(True)), "eid", "left")
    added = (F.col("bonus") + F.col("_add")).cast(MONEY_TYPE)
    month = marked.withColumns(
        {"old_bonus": F.col("bonus"), "bonus": F.when(F.col("_member"), added).otherwise(F.col("bonus"))}
    )
    others = paychecks.filter(F.col("pay_check_day").isNull() | ~in_month)
    columns = ["eid", "pay_check_day", "salary", "bonus"]
    return month.filter("_member"), others.select(columns).union(month.select(columns))


GIVE_BONUS_SQL = f"""
WITH pb AS ({POSITION_BANDS_SQL}),
m AS (SELECT DISTINCT eid FROM employees WHERE position_id IN (SELECT position_id FROM pb WHERE cat_name = 'Specialist')),
s AS (SELECT eid, max(salary) AS sal FROM employees WHERE eid IN (SELECT eid FROM m) GROUP BY eid)
SELECT p.eid, p.pay_check_day, s.sal AS salary, p.bonus AS old_bonus,
       (p.bonus + round(s.sal::DECIMAL(18,4) * 0.05::DECIMAL(18,4), 4))::DECIMAL(19,4) AS bonus
FROM paychecks p JOIN s ON p.eid = s.eid
WHERE p.pay_check_day >= DATE '2026-12-01' AND p.pay_check_day < DATE '2027-01-01'
"""

# What each quarter adds to the bonus, as a share of salary: everyone, top managers, department chiefs.
QUARTERLY_RATES = {"staff": Decimal("0.04"), "top_manager": Decimal("0.02"), "chief": Decimal("0.03")}


def _bonus_tiers(employees: DataFrame, departments: DataFrame, bands: DataFrame, top_band: str) -> DataFrame:
    """(``eid``, ``_salary``, ``_staff``, ``_top_manager``, ``_chief``) for everyone on the staff list."""
    top = bands.filter(F.col("cat_name") == F.rtrim(F.lit(top_band))).select("position_id", F.lit(True).alias("_top_manager"))
    chiefs = departments.select(F.col("chief_id").alias("eid")).distinct().withColumn("_chief", F.lit(True))
    return (
        employees.select("eid", "position_id", "salary")
        .join(top, "position_id", "left")
        .groupBy("eid")
        .agg(F.max("salary").alias("_salary"), F.lit(True).alias("_staff"), F.max("_top_manager").alias("_top_manager"))
        .join(chiefs, "eid", "left")
    )


def _added_rates(salary: str) -> tuple[Column, Column]:
    """The sum of all rates that apply, and of their amounts, each rounded on its own."""
    rate, add = F.lit(Decimal("0.00")), F.lit(Decimal("0.0000"))
    for tier, share in QUARTERLY_RATES.items():
        rate += F.when(F.col(f"_{tier}"), F.lit(share)).otherwise(F.lit(Decimal("0.00")))
        add += F.when(F.col(f"_{tier}"), mul_round4(F.col(salary), F.lit(share))).otherwise(F.lit(Decimal("0.0000")))
    return rate.cast("decimal(5,2)"), add.cast(MONEY_TYPE)


def quarterly_bonus_tiers(
    paychecks: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    bands: DataFrame,
    as_of: date,
    top_band: str = "Senior Management",
) -> DataFrame:
    """What the quarterly bonus would be on the salary paid in the quarter, for each person paid.

    The quarter is the calendar quarter of ``as_of``. The rates are those of
    :func:`post_quarterly_bonus` and add up in the same way; ``tiers`` names them. Of several
    pay rows for a month the largest salary counts, and people who are no longer employed get
    nothing.
    """
    q_start = date(as_of.year, 3 * ((as_of.month - 1) // 3) + 1, 1)
    q_end = date(q_start.year + (q_start.month == 10), (q_start.month + 2) % 12 + 1, 1)
    paid = (
        paychecks.filter((F.col("pay_check_day") >= F.lit(q_start)) & (F.col("pay_check_day") < F.lit(q_end)))
        .groupBy("eid", F.trunc("pay_check_day", "month").alias("month"))
        .agg(F.max("salary").alias("salary"))
        .groupBy("eid")
        .agg(F.coalesce(F.sum("salary"), F.lit(0)).cast(MONEY_TYPE).alias("quarter_salary"))
    )
    rate, bonus = _added_rates("quarter_salary")
    tiers = F.concat_ws("+", *[F.when(F.col(f"_{tier}"), tier) for tier in QUARTERLY_RATES])
    return paid.join(_bonus_tiers(employees, departments, bands, top_band), "eid").select(
        "eid", F.lit(q_start).alias("quarter"), tiers.alias("tiers"), rate.alias("rate"), "quarter_salary", bonus.alias("bonus")
    )


QUARTERLY_BONUS_TIERS_SQL = f"""
WITH pb AS ({POSITION_BANDS_SQL}),
paid AS (SELECT eid, coalesce(sum(salary), 0)::DECIMAL(18,4) AS q
         FROM (SELECT eid, max(salary) AS salary FROM paychecks
               WHERE pay_check_day >= DATE '2026-10-01' AND pay_check_day < DATE '2027-01-01'
                 AND eid IN (SELECT eid FROM employees)
               GROUP BY eid, date_trunc('month', pay_check_day))
         GROUP BY eid),
t AS (SELECT *, eid IN (SELECT e.eid FROM employees e JOIN pb ON e.position_id = pb.position_id WHERE cat_name = 'Senior Management') AS top,
             eid IN (SELECT chief_id FROM departments WHERE chief_id IS NOT NULL) AS chief FROM paid)
SELECT eid, DATE '2026-10-01' AS quarter,
       'staff' || CASE WHEN top THEN '+top_manager' ELSE '' END || CASE WHEN chief THEN '+chief' ELSE '' END AS tiers,
       (0.04 + CASE WHEN top THEN 0.02 ELSE 0 END + CASE WHEN chief THEN 0.03 ELSE 0 END)::DECIMAL(5,2) AS rate, q::DECIMAL(19,4),
       (round(q * 0.04::DECIMAL(18,4), 4) + CASE WHEN top THEN round(q * 0.02::DECIMAL(18,4), 4) ELSE 0 END
        + CASE WHEN chief THEN round(q * 0.03::DECIMAL(18,4), 4) ELSE 0 END)::DECIMAL(19,4) AS bonus
FROM t
"""


def post_quarterly_bonus(
    paychecks: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    bands: DataFrame,
    as_of: date,
    top_band: str = "Senior Management",
) -> tuple[DataFrame, DataFrame]:
    """Pay the quarterly bonus into this month's pay rows of everyone on the staff list.

    The rates add up: a top manager who is a department's chief gets all three. Each rate's
    amount is rounded on its own. A NULL bonus stays NULL and a NULL salary makes the bonus
    NULL. Returns ``(changed_rows, new_paychecks)``.
    """
    rate, add = _added_rates("_salary")
    extra = _bonus_tiers(employees, departments, bands, top_band).select("eid", rate.alias("rate"), add.alias("_add"))
    month, new_paychecks = _add_to_month(paychecks, extra, as_of)
    return month.select("eid", "pay_check_day", "rate", "old_bonus", "bonus"), new_paychecks


POST_QUARTERLY_BONUS_SQL = f"""
WITH pb AS ({POSITION_BANDS_SQL}),
s AS (SELECT eid, max(salary)::DECIMAL(18,4) AS sal, 0.04 AS r1,
             CASE WHEN bool_or(position_id IN (SELECT position_id FROM pb WHERE cat_name = 'Senior Management'))
                  THEN 0.02 ELSE 0 END AS r2,
             CASE WHEN eid IN (SELECT chief_id FROM departments WHERE chief_id IS NOT NULL) THEN 0.03 ELSE 0 END AS r3
      FROM employees GROUP BY eid)
SELECT p.eid, p.pay_check_day, (r1 + r2 + r3)::DECIMAL(5,2) AS rate, p.bonus AS old_bonus,
       (p.bonus + round(sal * r1::DECIMAL(18,4), 4) + round(sal * r2::DECIMAL(18,4), 4)
                + round(sal * r3::DECIMAL(18,4), 4))::DECIMAL(19,4) AS bonus
FROM paychecks p JOIN s ON p.eid = s.eid
WHERE p.pay_check_day >= DATE '2026-12-01' AND p.pay_check_day < DATE '2027-01-01'
"""
