"""Positions with their pay bands, and the band check of each employee."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlab.functions.text import rtrim


def position_bands(positions: DataFrame, pay_categories: DataFrame) -> DataFrame:
    """Each position whose category names a pay band, with that band's bounds.

    Category names match after trailing blanks are removed; case and leading
    blanks count. Both tables are small dimension tables, so Spark's size-checked
    automatic broadcast keeps this join shuffle-free.
    """
    bands = pay_categories.select(
        rtrim("cat_name").alias("_cat"), "min_salary", "max_salary"
    )
    return positions.join(bands, rtrim("cat_name") == F.col("_cat"), "inner").select(
        "position_id",
        rtrim("pos_name").alias("pos_name"),
        rtrim("pos_descript").alias("pos_descript"),
        rtrim("cat_name").alias("cat_name"),
        "min_salary",
        "max_salary",
    )


POSITION_BANDS_SQL = """
SELECT p.position_id, rtrim(p.pos_name) AS pos_name, rtrim(p.pos_descript) AS pos_descript,
       rtrim(p.cat_name) AS cat_name, c.min_salary, c.max_salary
FROM positions p JOIN pay_categories c ON rtrim(p.cat_name) = rtrim(c.cat_name)
"""


def out_of_band_flag(salary, min_salary, max_salary):
    """0 when ``salary`` lies in ``[min, max]``, 1 otherwise (also for NULLs)."""
    inside = salary.isNotNull() & salary.between(min_salary, max_salary)
    return F.when(inside, F.lit(0)).otherwise(F.lit(1))


def band_check(employees: DataFrame, bands: DataFrame) -> DataFrame:
    """Every employees row with ``out_of_band``: 0 inside its position's band, else 1."""
    b = bands.select("position_id", "min_salary", "max_salary")
    return employees.select("eid", "position_id", "salary").join(b, "position_id", "left").select(
        "eid",
        out_of_band_flag(F.col("salary"), F.col("min_salary"), F.col("max_salary")).alias(
            "out_of_band"
        ),
    )


BAND_CHECK_SQL = f"""
WITH pb AS ({POSITION_BANDS_SQL})
SELECT e.eid,
       CASE WHEN e.salary IS NOT NULL AND e.salary BETWEEN pb.min_salary AND pb.max_salary
            THEN 0 ELSE 1 END::INTEGER AS out_of_band
FROM employees e LEFT JOIN pb ON e.position_id = pb.position_id
"""
