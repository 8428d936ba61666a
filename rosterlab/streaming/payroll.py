"""Monthly payroll totals kept current from a feed of pay rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.functions.spreading import spread
from rosterlab.operators.payroll import MONEY_SUM
from rosterlab.streaming.common import run_until_caught_up, stream_dir, table_stream

ROWS_SCHEMA = "eid bigint, pay_check_day date, salary decimal(19,4), bonus decimal(19,4), month date"
TOTALS_SCHEMA = (
    "n_employees bigint, n_rows bigint, total_salary decimal(29,4), total_bonus decimal(29,4), month date"
)


def payroll_stream_totals(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream ``paychecks`` and publish month totals after every micro-batch.

    Each micro-batch stores its rows by month and recomputes the totals of the months it
    touched from everything stored for them. Repeats are removed there, so a row counts
    once whenever it and its repeats arrive; there is no limit to lateness. The returned
    frame reads the published totals.
    """
    d = stream_dir(spark, "payroll_stream_totals", base, out)
    rows_path, totals_path = f"{d}/rows", f"{d}/totals"

    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            spread(batch.withColumn("month", F.trunc("pay_check_day", "month")), "eid", "month")
            .distinct()
            .hint("rebalance", "month")  # few files a month, none of them large
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch_id")
            .parquet(rows_path)
        )
        rows = spark.read.schema(f"{ROWS_SCHEMA}, batch_id bigint").parquet(rows_path)
        # A list of calendar months: it selects their folders, all others stay unread.
        months = [r.month for r in rows.filter(F.col("batch_id") == batch_id).select("month").distinct().collect()]
        touched = rows.filter(F.col("month").isin(months) | (F.col("month").isNull() & F.lit(None in months)))
        stored = spread(touched.drop("batch_id"), "eid", "month").distinct()
        totals = (
            stored.groupBy("month")
            .agg(
                F.count_distinct("eid").alias("n_employees"),
                F.count(F.lit(1)).alias("n_rows"),
                F.coalesce(F.sum("salary"), F.lit(0)).cast(MONEY_SUM).alias("total_salary"),
                F.coalesce(F.sum("bonus"), F.lit(0)).cast(MONEY_SUM).alias("total_bonus"),
            )
        )
        totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(totals_path)

    query = (
        table_stream(spark, base, "paychecks", max_files)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{d}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.schema(TOTALS_SCHEMA).parquet(totals_path).select(
        "month", "n_employees", "n_rows", "total_salary", "total_bonus"
    )
