"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rosterlab.session import checkpoint_dir


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Later steps then start from stored files, also after executors are lost.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_buckets(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Like :func:`written`, in buckets by ``key``: joins on it then leave these rows in place."""
    spark, name = df.sparkSession, f"rows_{uuid.uuid4().hex}"
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}"
    writer = df.write.bucketBy(buckets, key).option("compression", "zstd").option("path", path)
    writer.format("parquet").saveAsTable(name)
    return spark.table(name)
