"""Ingest export files as they arrive, exactly once each, across stops and restarts.

Arriving exports land as Parquet files of denormalised lines: every row
carries the file's `sheet_id`, `file_name` and `received_at` with one line's
`line_no` and `cells` (a file without lines lands as one row with NULL
line fields).  A landed file holds whole exports, so every export is
complete within the micro-batch that reads it.

Each micro-batch runs the batch ingest over its exports and overwrites
`fact/epoch=<batch id>` and `rejected/epoch=<batch id>`.  A batch replayed
after a failure rewrites its own folders, and the checkpoint records which
landed files are done, so no export is skipped or counted twice.  Exports
never merge across files, so batch boundaries do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow import schema
from salesflow.operators import reshape
from salesflow.plans import ingest
from salesflow.sources import sheets as sheet_source

LANDED_SHEET_SCHEMA = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


def _ingest_batch(output_dir: str):
    out = output_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        sheets = batch.select("sheet_id", "file_name", "received_at").dropDuplicates(["sheet_id"])
        lines = batch.where(F.col("line_no").isNotNull()).select("sheet_id", "line_no", "cells")
        validated = sheet_source.validate_sheets(sheets, lines)
        sheet_source.rejected_sheets(sheets, validated).write.mode("overwrite").parquet(
            f"{out}/rejected/epoch={batch_id}"
        )
        fact = reshape.sheet_fact(ingest.sheet_stages(sheets, lines).pivoted)
        fact.write.mode("overwrite").parquet(f"{out}/fact/epoch={batch_id}")

    return write


def incremental_sheet_ingest(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int = 4,
) -> DataFrame:
    """Ingest every landed export not yet taken, then return the whole fact table."""
    stream = (
        spark.readStream.schema(LANDED_SHEET_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        # A copied file may carry any time, and must be read however old it looks.
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(_ingest_batch(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .queryName("incremental_sheet_ingest")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return fact_table(spark, output_dir)


def fact_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """All fact rows ingested so far."""
    fact_schema = T.StructType(list(schema.FACT_SCHEMA.fields) + [T.StructField("epoch", T.LongType())])
    return spark.read.schema(fact_schema).parquet(f"{output_dir.rstrip('/')}/fact").select(*schema.FACT_COLUMNS)


def rejected_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """All exports rejected so far, with their reasons."""
    return spark.read.parquet(f"{output_dir.rstrip('/')}/rejected").drop("epoch")
