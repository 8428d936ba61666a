"""Personnel requests as a feed: validated intake and quota admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.operators import requests as Rq
from rosterlab.sources.tables import load_table
from rosterlab.streaming.common import (
    read_batches,
    run_until_caught_up,
    stored_batches,
    stream_dir,
    table_stream,
    write_batch,
)

CHECKED = (
    "req_id bigint, requested_at timestamp, kind string, eid bigint, first_name string, last_name string, "
    "position_id bigint, dep_id bigint, offered_salary decimal(19,4), pay_year int, new_chief_id bigint, "
    "reason string, valid boolean"
)


def _distinct_requests(spark: SparkSession, base: str, max_files: int | None) -> DataFrame:
    """Each request when it is first seen, however late; the stream keeps the ids it has seen."""
    return table_stream(spark, base, "staff_requests", max_files).dropDuplicates(["req_id"])


def staff_requests_stream(
    spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Validate requests as they arrive; write valid rows and a quarantine per micro-batch.

    Requests are accepted however late they arrive; a repeated req_id is emitted once.
    """
    d = stream_dir(spark, "staff_requests_stream", base, out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        checked = Rq.intake(batch)
        write_batch(checked, f"{d}/checked", batch_id)
        stored = read_batches(spark, f"{d}/checked", CHECKED).filter(F.col("batch_id") == batch_id)
        write_batch(stored.filter("valid").drop("valid", "reason", "batch_id"), f"{d}/valid", batch_id)
        write_batch(stored.filter(~F.col("valid")).drop("valid", "batch_id"), f"{d}/quarantine", batch_id)

    query = (
        _distinct_requests(spark, base, max_files)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{d}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return read_batches(spark, f"{d}/checked", CHECKED).select("req_id", "requested_at", "kind", "valid", "reason")


OUTCOME = "req_id bigint, dep_id bigint, position_id bigint, status string"


def hire_stream(
    spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Admit hire requests against slot quotas as they arrive.

    Each micro-batch is judged by the batch admission (skew-safe ranking in
    time order), with every slot's ranks continuing after the requests of that
    slot judged in earlier micro-batches. Those counts are read from the
    outcomes already written, so a replayed batch sees exactly what it saw the
    first time. Judged in arrival order, the result equals the batch admission
    when requests arrive in time order.
    """
    d = stream_dir(spark, "hire_stream", base, out)
    path = f"{d}/outcomes"
    vacancies, employees = load_table(spark, base, "vacancies"), load_table(spark, base, "employees")

    def publish(batch: DataFrame, batch_id: int) -> None:
        earlier = stored_batches(spark, path, OUTCOME)
        judged = None
        if earlier is not None:
            judged = (
                earlier.filter((F.col("batch_id") < batch_id) & (F.col("status") != "NO_SUCH_SLOT"))
                .groupBy("dep_id", "position_id")
                .agg(F.count(F.lit(1)).alias("n_judged"))
            )
        hires = Rq.requests_of(batch, "HIRE")
        write_batch(Rq.admit_by_quota(hires, vacancies, employees, judged).select(*OUTCOME_COLUMNS), path, batch_id)

    query = (
        _distinct_requests(spark, base, max_files)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{d}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return read_batches(spark, path, OUTCOME).select(*OUTCOME_COLUMNS)


OUTCOME_COLUMNS = ["req_id", "dep_id", "position_id", "status"]
