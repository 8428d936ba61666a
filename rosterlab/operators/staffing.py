"""Staffing slots: headcount against quota, open seats and department states.

A slot is a ``vacancies`` row: the total quota of one position in one
department. Headcount is the number of distinct employee ids in the slot. It is
computed once as a two-level aggregate (distinct ``(dep_id, position_id, eid)``,
then a count), which partially aggregates on every executor before the shuffle,
so a department holding a large share of all staff does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.functions.text import rtrim
from rosterlab.operators.bands import POSITION_BANDS_SQL


def slot_headcount(employees: DataFrame) -> DataFrame:
    """Distinct employee ids per ``(dep_id, position_id)``; NULL departments never count."""
    return (
        employees.filter(F.col("dep_id").isNotNull() & F.col("position_id").isNotNull())
        .select("dep_id", "position_id", "eid")
        .distinct()
        .groupBy("dep_id", "position_id")
        .agg(F.count("eid").alias("headcount"))
    )


def vacancy_count(vacancies: DataFrame, employees: DataFrame) -> DataFrame:
    """Open seats of every vacancies row: its quantity minus the slot's headcount."""
    heads = slot_headcount(employees)
    return vacancies.join(heads, ["dep_id", "position_id"], "left").select(
        "position_id",
        "dep_id",
        "quantity",
        F.coalesce(F.col("headcount"), F.lit(0)).cast("bigint").alias("headcount"),
        (F.col("quantity").cast("bigint") - F.coalesce(F.col("headcount"), F.lit(0))).alias(
            "open_seats"
        ),
    )


_HEADCOUNT_SQL = """
SELECT dep_id, position_id, count(DISTINCT eid) AS headcount
FROM employees WHERE dep_id IS NOT NULL GROUP BY dep_id, position_id
"""

VACANCY_COUNT_SQL = f"""
WITH h AS ({_HEADCOUNT_SQL})
SELECT v.position_id, v.dep_id, v.quantity, coalesce(h.headcount, 0)::BIGINT AS headcount,
       (v.quantity - coalesce(h.headcount, 0))::BIGINT AS open_seats
FROM vacancies v LEFT JOIN h ON v.dep_id = h.dep_id AND v.position_id = h.position_id
"""


def open_positions(bands: DataFrame, vacancies: DataFrame, employees: DataFrame) -> DataFrame:
    """Positions with a band and at least one slot with open seats above zero."""
    open_slots = vacancy_count(vacancies, employees).filter(F.col("open_seats") > 0)
    return bands.join(open_slots.select("position_id"), "position_id", "left_semi").select(
        "position_id", "pos_name", "min_salary", "max_salary"
    )


OPEN_POSITIONS_SQL = f"""
WITH pb AS ({POSITION_BANDS_SQL}), vc AS ({VACANCY_COUNT_SQL})
SELECT pb.position_id, pb.pos_name, pb.min_salary, pb.max_salary
FROM pb WHERE pb.position_id IN (SELECT position_id FROM vc WHERE open_seats > 0)
"""


def department_headcount(
    departments: DataFrame, employees: DataFrame, vacancies: DataFrame
) -> DataFrame:
    """Per department: distinct staff, total quota and open seats over its slots.

    A slot listed twice counts once, with its largest quantity.
    """
    staff = (
        employees.filter(F.col("dep_id").isNotNull())
        .select("dep_id", "eid")
        .distinct()
        .groupBy("dep_id")
        .agg(F.count("eid").alias("headcount"))
    )
    slots = vacancies.groupBy("dep_id", "position_id").agg(
        F.max("quantity").cast("bigint").alias("quota")
    )
    slot_open = (
        slots.join(slot_headcount(employees), ["dep_id", "position_id"], "left")
        .groupBy("dep_id")
        .agg(
            F.sum("quota").alias("quota"),
            F.sum(F.col("quota") - F.coalesce(F.col("headcount"), F.lit(0))).alias("open_seats"),
        )
    )
    return (
        departments.select("dep_id")
        .join(staff, "dep_id", "left")
        .join(slot_open, "dep_id", "left")
        .select(
            "dep_id",
            F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount"),
            F.coalesce("quota", F.lit(0)).cast("bigint").alias("quota"),
            F.coalesce("open_seats", F.lit(0)).cast("bigint").alias("open_seats"),
        )
    )


DEPARTMENT_HEADCOUNT_SQL = f"""
WITH staff AS (SELECT dep_id, count(DISTINCT eid) AS headcount FROM employees GROUP BY dep_id),
slots AS (SELECT dep_id, position_id, max(quantity) AS quota FROM vacancies GROUP BY ALL),
h AS ({_HEADCOUNT_SQL}),
so AS (SELECT s.dep_id, sum(s.quota) AS quota, sum(s.quota - coalesce(h.headcount, 0)) AS open_seats
       FROM slots s LEFT JOIN h ON s.dep_id = h.dep_id AND s.position_id = h.position_id
       GROUP BY s.dep_id)
SELECT d.dep_id, coalesce(staff.headcount, 0)::BIGINT AS headcount,
       coalesce(so.quota, 0)::BIGINT AS quota, coalesce(so.open_seats, 0)::BIGINT AS open_seats
FROM departments d LEFT JOIN staff ON d.dep_id = staff.dep_id LEFT JOIN so ON d.dep_id = so.dep_id
"""


def departments_by_staffing(
    departments: DataFrame, vacancies: DataFrame, employees: DataFrame, state: str | None = None
) -> DataFrame:
    """Departments in 'deficit', 'surplus' or 'saturated' state, judged slot by slot.

    States can overlap; a department without slots has no row. ``state`` keeps
    only departments in that state.
    """
    label = (
        F.when(F.col("open_seats") > 0, "deficit")
        .when(F.col("open_seats") < 0, "surplus")
        .otherwise("saturated")
    )
    states = vacancy_count(vacancies, employees).select("dep_id", label.alias("state")).distinct()
    if state is not None:
        states = states.filter(F.col("state") == state)
    return states.join(departments.select("dep_id", rtrim("dep_name").alias("dep_name")), "dep_id").select(
        "dep_id", "dep_name", "state"
    )


DEPARTMENTS_BY_STAFFING_SQL = f"""
WITH vc AS ({VACANCY_COUNT_SQL}),
st AS (SELECT DISTINCT dep_id, CASE WHEN open_seats > 0 THEN 'deficit'
                                    WHEN open_seats < 0 THEN 'surplus' ELSE 'saturated' END AS state
       FROM vc)
SELECT st.dep_id, rtrim(d.dep_name) AS dep_name, st.state FROM st JOIN departments d ON st.dep_id = d.dep_id
"""
