"""Keep the exclusion audit and the monthly trend current as staged rows arrive.

Rows arrive as Parquet files in a landing folder (the weekly feed's layout)
and are read with Structured Streaming's file source, oldest file first.
Both jobs are stateful aggregations in complete mode: the state is one row
per audit group or per month, so it is bounded by the number of groups, not
by the number of rows.  No watermark is set on purpose: a row loaded months
after its week must still be counted in its group.

Each micro-batch writes the complete result to `snapshots/epoch=<batch id>`
with an overwrite, so a batch replayed after a failure rewrites the same
folder; the checkpoint folder records which files and batches are done, so
a restart neither skips nor repeats a file.  The current result is the
snapshot of the highest committed epoch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow import schema
from salesflow.functions import sql_round
from salesflow.operators import derive, quality, reports


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 8) -> DataFrame:
    """The weekly feed as a stream of the Parquet files landing in `landing_dir`."""
    return (
        spark.readStream.schema(schema.WEEKLY_FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        # A copied file may carry any time, and must be read however old it looks.
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


def _snapshot_writer(output_dir: str, finish: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/snapshots/epoch={batch_id}")

    return write


def latest_snapshot(spark: SparkSession, output_dir: str) -> DataFrame:
    """The result written by the most recent micro-batch."""
    snaps = spark.read.parquet(f"{output_dir.rstrip('/')}/snapshots")
    last = snaps.agg(F.max("epoch")).scalar()
    return snaps.where(F.col("epoch") == last).drop("epoch")


def _run(agg: DataFrame, finish, checkpoint_dir: str, output_dir: str, name: str) -> None:
    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(output_dir, finish))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _finish_audit(batch: DataFrame) -> DataFrame:
    return batch.select(
        *quality.AUDIT_KEYS, "row_count", sql_round(F.col("_revenue")).alias("revenue_affected")
    )


def streaming_dq_audit(
    spark: SparkSession,
    landing_dir: str,
    scope: DataFrame,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int = 8,
) -> DataFrame:
    """Process every file landed so far into the running exclusion audit and return the current audit."""
    rows = derive.staged_fact(feed_stream(spark, landing_dir, max_files_per_trigger))
    reasons = quality.exclusion_reasons(rows, scope)
    agg = reasons.groupBy(*quality.AUDIT_KEYS).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("revenue").alias("_revenue")
    )
    _run(agg, _finish_audit, checkpoint_dir, output_dir, "streaming_dq_audit")
    return latest_snapshot(spark, output_dir)


def streaming_monthly_trend(
    spark: SparkSession,
    landing_dir: str,
    scope: DataFrame,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int = 8,
) -> DataFrame:
    """Process every file landed so far into the running monthly trend and return the current trend.

    Late rows revise their month's sums; growth and rolling values are
    recomputed from all monthly sums in every micro-batch.
    """
    rows = derive.staged_fact(feed_stream(spark, landing_dir, max_files_per_trigger))
    clean = quality.sales_clean(rows, scope)
    _run(reports.monthly_sums(clean), reports.trend_from_sums, checkpoint_dir, output_dir, "streaming_monthly_trend")
    return latest_snapshot(spark, output_dir)
