"""Read a folder of export files of mixed types into the `sheets` / `sheet_lines` form.

The reader is chosen by suffix, as `validate_sheets` does: `.csv` or no
suffix is read as CSV text, `.xlsx` as a workbook.  Files of any other type
(legacy `.xls` included, which has no decoder here) are listed in `sheets`
without lines, so validation rejects them by type or by their missing header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow import schema
from salesflow.sources.sheets import file_suffix
from salesflow.sources.wide_csv import read_csv_lines, sheet_id_of
from salesflow.sources.workbook import read_workbooks


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under `path` with its id, name and modification time (contents are not read)."""
    files = spark.read.format("binaryFile").load(path).select("path", "modificationTime")
    return files.select(
        sheet_id_of(F.col("path")).alias("sheet_id"),
        F.col("path").alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        F.lit(None).cast("string").alias("uploaded_by"),
    )


def read_exports(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All export files under `path` as `(sheets, sheet_lines)`, each file read by its type."""
    files = list_files(spark, path)
    is_csv = file_suffix(F.col("file_name")).isin(".csv", "")
    csv_lines = read_csv_lines(spark, path, keep=is_csv)
    books = read_workbooks(spark, path).select(sheet_id_of(F.col("path")).alias("sheet_id"), "line_no", "cells")
    lines = csv_lines.unionByName(books)
    return files.select(*schema.SHEETS_SCHEMA.fieldNames()), lines

