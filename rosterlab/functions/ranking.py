"""Exact row numbers in time order without one task per group.

A window ``row_number()`` puts a whole group in one task; a global order puts
the whole table in one task. Here rows are first numbered inside bounded time
buckets (a window over ``group + bucket``), and each bucket's offset is the
running total of the earlier buckets' counts, computed over the small table of
bucket counts. The result equals ``row_number()`` over ``group`` ordered by
``(time, tie)``, provided the bucket never decreases as time increases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_in_time_order(
    df: DataFrame,
    by: list[str],
    time_col: str,
    tie_col: str,
    rank_col: str = "rank",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``rank_col``: 1, 2, ... within ``by`` in ``(time_col, tie_col)`` order.

    ``by`` columns must not be NULL (filter such rows first). ``by=[]`` numbers
    the whole frame.
    """
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    return ranked_by_bucket(df, by, bucket, [time_col, tie_col], rank_col)


def ranked_by_bucket(df: DataFrame, by: list[str], bucket: Column, order: list[str], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 1, 2, ... within ``by``, ordered by ``bucket`` and then by ``order``."""
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*by, "_bucket").orderBy(*order)
    return (
        b.withColumn("_rn", F.row_number().over(within))
        .join(offsets, [*by, "_bucket"])
        .withColumn(rank_col, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_rn", "_offset")
    )
