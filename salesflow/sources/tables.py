"""Readers for the pipeline's input tables.

Every reader takes the folder that holds the tables; nothing here names a
fixed location.  Tables are Parquet, so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table, `<folder>/<name>.parquet`."""
    return spark.read.parquet(table_path(folder, name))


def weekly_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The staged weekly fact feed."""
    return read_table(spark, folder, "weekly_segments")


def scope_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """The list of sub-categories in scope."""
    return read_table(spark, folder, "scope_subcategories").select("sub_category")


def sheets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per received export file."""
    return read_table(spark, folder, "sheets")


def sheet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of an export file, its cells as an array."""
    return read_table(spark, folder, "sheet_lines")
