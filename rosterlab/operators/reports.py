"""Workforce reports: listings, rosters and filters over the employee table.

Reports keep every matching row, repeats included, and apply no order. Text is
returned with trailing blanks removed, because the stored fixed-width columns
are padded with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.functions.text import rtrim
from rosterlab.operators.bands import POSITION_BANDS_SQL
from rosterlab.sources.schemas import SCHEMAS

EMPLOYEE_COLUMNS = [f.name for f in SCHEMAS["employees"].fields]
_EMPLOYEE_TEXT = [f.name for f in SCHEMAS["employees"].fields if f.dataType.typeName() == "string"]


def _trimmed_employee_columns(prefix: str = "") -> list:
    return [
        rtrim(F.col(prefix + c)).alias(c) if c in _EMPLOYEE_TEXT else F.col(prefix + c).alias(c)
        for c in EMPLOYEE_COLUMNS
    ]


def _sql_trimmed_employee_columns(alias: str) -> str:
    return ", ".join(
        f"rtrim({alias}.{c}) AS {c}" if c in _EMPLOYEE_TEXT else f"{alias}.{c}" for c in EMPLOYEE_COLUMNS
    )


def list_positions(positions: DataFrame) -> DataFrame:
    """Every position with its name and description."""
    return positions.select(
        "position_id", rtrim("pos_name").alias("pos_name"), rtrim("pos_descript").alias("pos_descript")
    )


LIST_POSITIONS_SQL = (
    "SELECT position_id, rtrim(pos_name) AS pos_name, rtrim(pos_descript) AS pos_descript FROM positions"
)


def list_departments(departments: DataFrame) -> DataFrame:
    """Every department with its name."""
    return departments.select("dep_id", rtrim("dep_name").alias("dep_name"))


LIST_DEPARTMENTS_SQL = "SELECT dep_id, rtrim(dep_name) AS dep_name FROM departments"


def employees_in_category(employees: DataFrame, bands: DataFrame, cat: str) -> DataFrame:
    """Employees holding any position whose band is category ``cat``."""
    wanted = bands.filter(F.col("cat_name") == F.rtrim(F.lit(cat))).select("position_id")
    return employees.join(wanted, "position_id", "left_semi").select(
        "eid", rtrim("first_name").alias("first_name"), rtrim("last_name").alias("last_name")
    )


EMPLOYEES_IN_CATEGORY_SQL = f"""
WITH pb AS ({POSITION_BANDS_SQL})
SELECT eid, rtrim(first_name) AS first_name, rtrim(last_name) AS last_name FROM employees
WHERE position_id IN (SELECT position_id FROM pb WHERE cat_name = rtrim('Specialist'))
"""


def department_roster(employees: DataFrame, departments: DataFrame, dep_name: str) -> DataFrame:
    """Staff of every department named ``dep_name``, with their home addresses."""
    deps = departments.filter(rtrim("dep_name") == F.rtrim(F.lit(dep_name))).select("dep_id")
    return employees.join(deps, "dep_id", "left_semi").select(
        "eid", *[rtrim(c).alias(c) for c in ("first_name", "last_name", "city", "street", "house", "flat")]
    )


DEPARTMENT_ROSTER_SQL = """
SELECT eid, rtrim(first_name) AS first_name, rtrim(last_name) AS last_name, rtrim(city) AS city,
       rtrim(street) AS street, rtrim(house) AS house, rtrim(flat) AS flat
FROM employees WHERE dep_id IN (SELECT dep_id FROM departments WHERE rtrim(dep_name) = 'Human Resources')
"""


def employees_without_bonus(employees: DataFrame, positions: DataFrame) -> DataFrame:
    """Employees whose bonus is NULL (zero is a bonus), with their position name."""
    pos = positions.select("position_id", rtrim("pos_name").alias("pos_name"))
    return (
        employees.filter(F.col("bonus").isNull())
        .join(pos, "position_id", "inner")
        .select("eid", rtrim("last_name").alias("last_name"), rtrim("first_name").alias("first_name"), "pos_name")
    )


EMPLOYEES_WITHOUT_BONUS_SQL = """
SELECT e.eid, rtrim(e.last_name) AS last_name, rtrim(e.first_name) AS first_name, rtrim(p.pos_name) AS pos_name
FROM employees e JOIN positions p ON e.position_id = p.position_id WHERE e.bonus IS NULL
"""


def employees_on_office_street(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees living on the street of their own department's office (city not compared)."""
    offices = departments.select("dep_id", rtrim("street").alias("_street"))
    e = employees.withColumn("_street", rtrim("street"))
    return e.join(offices, ["dep_id", "_street"], "left_semi").select(*_trimmed_employee_columns())


EMPLOYEES_ON_OFFICE_STREET_SQL = f"""
SELECT {_sql_trimmed_employee_columns('e')} FROM employees e
WHERE EXISTS (SELECT 1 FROM departments d WHERE d.dep_id = e.dep_id AND rtrim(d.street) = rtrim(e.street))
"""


def employees_with_diploma(employees: DataFrame, diploma: str | None = None) -> DataFrame:
    """Employees with any diploma (empty or blank text counts as one), or with ``diploma``
    itself when given (compared after trailing blanks are removed)."""
    wanted = F.col("diploma").isNotNull()
    if diploma is not None:
        wanted = rtrim("diploma") == F.rtrim(F.lit(diploma))
    return employees.filter(wanted).select(*_trimmed_employee_columns())


EMPLOYEES_WITH_DIPLOMA_SQL = (
    f"SELECT {_sql_trimmed_employee_columns('e')} FROM employees e WHERE e.diploma IS NOT NULL"
)


def chief_consistency(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees whose recorded chief is not their department's chief."""
    d = departments.filter(F.col("chief_id").isNotNull()).select(
        "dep_id", F.col("chief_id").alias("dep_chief_id")
    )
    return (
        employees.select("eid", "dep_id", "chief_id")
        .join(d, "dep_id", "inner")
        .filter(
            (F.col("eid") != F.col("dep_chief_id"))
            & (F.col("chief_id").isNull() | (F.col("chief_id") != F.col("dep_chief_id")))
        )
        .select("eid", "dep_id", "chief_id", "dep_chief_id")
    )


CHIEF_CONSISTENCY_SQL = """
SELECT e.eid, e.dep_id, e.chief_id, d.chief_id AS dep_chief_id
FROM employees e JOIN departments d ON e.dep_id = d.dep_id
WHERE d.chief_id IS NOT NULL AND e.eid <> d.chief_id AND (e.chief_id IS NULL OR e.chief_id <> d.chief_id)
"""


def span_of_control(employees: DataFrame) -> DataFrame:
    """Direct reports of every chief id, and whether that chief is on file.

    References and ids are unioned and aggregated once, instead of aggregating
    the references and then joining the whole id column back.
    """
    refs = employees.filter(F.col("chief_id").isNotNull()).select(
        F.col("chief_id").alias("key"),
        F.when(F.col("eid") != F.col("chief_id"), F.col("eid")).alias("report"),
        F.lit(True).alias("is_ref"),
    )
    ids = employees.select(F.col("eid").alias("key"), F.lit(None).cast("bigint").alias("report"), F.lit(False).alias("is_ref"))
    return (
        refs.unionByName(ids)
        .groupBy("key")
        .agg(
            F.count_distinct("report").alias("n_direct"),
            F.bool_or("is_ref").alias("_has_ref"),
            F.bool_or(~F.col("is_ref")).alias("chief_exists"),
        )
        .filter("_has_ref")
        .select(F.col("key").alias("chief_id"), "n_direct", "chief_exists")
    )


SPAN_OF_CONTROL_SQL = """
SELECT c.chief_id, count(DISTINCT CASE WHEN c.eid <> c.chief_id THEN c.eid END) AS n_direct,
       bool_or(c.chief_id IN (SELECT eid FROM employees)) AS chief_exists
FROM employees c WHERE c.chief_id IS NOT NULL GROUP BY c.chief_id
"""


def hires_by_month(employees: DataFrame) -> DataFrame:
    """Distinct people hired per department and calendar month of ``hiring_date``."""
    return employees.groupBy("dep_id", F.trunc("hiring_date", "month").alias("month")).agg(
        F.count_distinct("eid").alias("n_hired")
    )


HIRES_BY_MONTH_SQL = """
SELECT dep_id, date_trunc('month', hiring_date)::DATE AS month, count(DISTINCT eid) AS n_hired
FROM employees GROUP BY ALL
"""
