"""Session settings the operators assume, and lineage cutting on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: UTC calendar days and adaptive execution, which
# coalesces small shuffle partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "rosterlab", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder must be on storage every executor can reach; it is never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used by iterative jobs so that a lost executor recomputes from the last
    checkpoint instead of from the first iteration.
    """
    spark = df.sparkSession
    path = checkpoint_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Like :func:`cut_lineage`, but Spark then knows the true size of the rows and nothing of
    how they came about, which keeps planning short in jobs with many rounds.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish snapshots when no explicit folder is given.

    ``spark.rosterlab.output.dir`` if set, else ``<checkpoint dir>/rosterlab-out``;
    both are shared storage named by the session, never a local temporary folder.
    """
    path = spark.conf.get("spark.rosterlab.output.dir", None)
    return path or f"{checkpoint_dir(spark).rstrip('/')}/rosterlab-out"
