"""Stream sources, idempotent batch sinks and run helpers."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from rosterlab.session import output_root
from rosterlab.sources.schemas import schema_of


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` under ``base`` as a file stream with its declared schema.

    The path is given as a one-match glob so that a table stored as a single
    file and a table stored as a folder of files both work.
    """
    reader = spark.readStream.schema(schema_of(name)).option("basePath", base)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]")


def stream_dir(spark: SparkSession, job: str, base: str, out: str | None = None) -> str:
    """Folder holding a stream's checkpoint and outputs; one per (job, input folder)."""
    key = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{(out or output_root(spark)).rstrip('/')}/{job}/{key}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into ``batch_id=<n>``, replacing that partition only."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def stored_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's rows with :func:`write_batch` and read them back."""
    write_batch(df, path, batch_id)
    schema = StructType([*df.schema.fields, StructField("batch_id", LongType())])
    return df.sparkSession.read.schema(schema).parquet(path).filter(F.col("batch_id") == batch_id).drop("batch_id")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch outputs written under ``path`` (empty if none yet)."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path)


def stored_batches(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Like :func:`read_batches`, but null before the first output; other errors are raised."""
    try:
        return read_batches(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
