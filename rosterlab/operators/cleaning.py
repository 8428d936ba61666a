"""Repeated and conflicting rows in the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def employee_versions(employees: DataFrame) -> DataFrame:
    """Per employee id: its rows, its distinct versions and KEPT or CONFLICT.

    Versions are counted by grouping on all fifteen columns (NULL equals NULL)
    and then on the id; both steps aggregate map-side, so exact copies collapse
    before they are shuffled.
    """
    cols = employees.columns
    return (
        employees.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("eid")
        .agg(F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .withColumn("status", F.when(F.col("n_versions") == 1, "KEPT").otherwise("CONFLICT"))
    )


EMPLOYEE_DEDUP_SQL = """
SELECT eid, sum(c)::BIGINT AS n_rows, count(*) AS n_versions,
       CASE WHEN count(*) = 1 THEN 'KEPT' ELSE 'CONFLICT' END AS status
FROM (SELECT *, count(*) AS c FROM employees GROUP BY ALL) GROUP BY eid
"""
