"""Keeping large tables off the driver and their groups small in each task.

Columns of short, repeating values shrink so far in Parquet files that a few megabytes can
hold millions of rows. Spark plans by the size of the files, so it has to be told.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def never_broadcast(rows: DataFrame) -> DataFrame:
    """``rows`` as one side of a join that shuffles them, however small their files are."""
    return rows.hint("merge")


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal ``rows`` by ``keys`` over all shuffle partitions before they are grouped.

    For groups of few rows: those can't shrink the rows of a file before the shuffle, and the
    task that reads the file would hold them all. Groupings that include ``keys`` then need no
    further shuffle.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, *keys)
