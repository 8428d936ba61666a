"""Typed table reads and atomic snapshot publishing.

Tables are stored as one Parquet dataset per table, ``<base>/<name>.parquet``.
Operators never write; jobs publish their results as *snapshots*: every table of
one decision is written under a fresh folder and a commit marker is written last,
so a reader either sees all tables of the snapshot or (without the marker) none.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.sources.schemas import SCHEMAS, schema_of

COMMIT_MARKER = "_snapshot_commit"
COMMIT_LOG = "_commits"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base, name))


def load_tables(spark: SparkSession, base: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: load_table(spark, base, name) for name in names}


def publish_snapshot(spark: SparkSession, out_base: str, tables: Mapping[str, DataFrame]) -> str:
    """Write ``tables`` as one new snapshot under ``out_base``; returns its folder."""
    writer = SnapshotWriter(spark, out_base)
    for name, df in tables.items():
        writer.write(name, df)
    return writer.commit()


def current_snapshot(spark: SparkSession, out_base: str) -> str:
    """Folder of the snapshot that was committed last under ``out_base``.

    A run that fails before its commit leaves the earlier snapshot current and unchanged.
    """
    commits = spark.read.schema("folder string, committed_at bigint").json(f"{out_base.rstrip('/')}/{COMMIT_LOG}")
    return commits.agg(F.max_by("folder", "committed_at")).first()[0]


def read_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a committed snapshot."""
    committed = spark.read.schema("table_name string").json(f"{folder}/{COMMIT_MARKER}")
    if committed.filter(F.col("table_name") == name).limit(1).count() == 0:
        raise FileNotFoundError(f"{name} is not part of committed snapshot {folder}")
    if name in SCHEMAS:
        return load_table(spark, folder, name)
    return spark.read.parquet(table_path(folder, name))


class SnapshotWriter:
    """Write the tables of one snapshot one by one, then commit them together.

    ``write`` returns the table read back from storage, so later tables of the
    same snapshot can be derived from what was actually written instead of
    recomputing their inputs. Nothing is visible to :func:`read_snapshot` until
    :meth:`commit` writes the marker.
    """

    def __init__(self, spark: SparkSession, out_base: str):
        self.spark = spark
        self.base = out_base.rstrip("/")
        self.folder = f"{self.base}/{uuid.uuid4().hex}"
        self.names: list[str] = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = table_path(self.folder, name)
        df.write.parquet(path)
        self.names.append(name)
        return self.spark.read.parquet(path)

    def commit(self) -> str:
        marker = self.spark.createDataFrame([(n,) for n in self.names], "table_name string")
        marker.coalesce(1).write.json(f"{self.folder}/{COMMIT_MARKER}")
        entry = self.spark.createDataFrame([(self.folder, time.time_ns())], "folder string, committed_at bigint")
        entry.coalesce(1).write.mode("append").json(f"{self.base}/{COMMIT_LOG}")
        return self.folder
