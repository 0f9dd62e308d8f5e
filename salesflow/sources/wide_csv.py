"""Read wide CSV export files into the `sheets` / `sheet_lines` form.

A quoted cell may hold commas and line breaks, so a line's end depends on all
text before it.  Every file is therefore one row, split into records by one
task; files are uploads of single sheets, and a folder of them spreads over the
cluster.  Records leave the task in batches of bounded size.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Cell texts that spreadsheets and data tools write for a missing value.
MISSING_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
BATCH_CELLS = 500_000


def csv_records(content: str, missing: frozenset[str] = frozenset(MISSING_TEXTS)) -> Iterator[list[str | None]]:
    """The records of one CSV text; lines of only blanks are skipped unless quoted, `missing` cells are None."""
    taken: list[str] = []

    def lines() -> Iterator[str]:
        for line in io.StringIO(content, newline=""):
            taken.append(line)
            yield line

    csv.field_size_limit(sys.maxsize)
    for cells in csv.reader(lines()):
        blank = all(not line.strip(" \t\r\n") for line in taken)
        taken.clear()
        if not blank:
            yield [None if cell in missing else cell for cell in cells]


def split_files(files: DataFrame, missing_texts: tuple[str, ...] = MISSING_TEXTS) -> DataFrame:
    """`(file_id, line_no, cells)` of every record of `files` (`file_id`, `content`); a NULL content has none."""
    missing = frozenset(missing_texts)
    kinds = {"file_id": pa.int64(), "line_no": pa.int64(), "cells": pa.list_(pa.string())}

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())]
        return pa.RecordBatch.from_arrays(columns, names=list(kinds))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for files_read in batches:
            for file_id, content in zip(files_read.column("file_id"), files_read.column("content")):
                for line_no, cells in enumerate(csv_records(content.as_py() or "", missing)):
                    rows.append((file_id.as_py(), line_no, cells))
                    size += len(cells)
                    if size >= BATCH_CELLS:
                        yield batch(rows)
                        rows, size = [], 0
        if rows:
            yield batch(rows)

    return files.select("file_id", "content").mapInArrow(split, "file_id long, line_no long, cells array<string>")


def sheet_id_of(path: Column) -> Column:
    """A stable export id derived from the file path."""
    return F.abs(F.xxhash64(path))


def read_csv_lines(spark: SparkSession, path: str, keep: Column | None = None) -> DataFrame:
    """Every record of the CSV files under `path`: `(sheet_id, line_no, cells)`.

    `keep`, a condition on the `file_name` column, selects the files to read.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
    if keep is not None:
        files = files.where(keep)
    lines = split_files(files.select(sheet_id_of(F.col("file_name")).alias("file_id"), "content"))
    return lines.withColumnRenamed("file_id", "sheet_id")


def read_wide_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read every CSV export under `path` as `(sheets, sheet_lines)`.

    `sheet_id` is a hash of the file path, `file_name` the path and
    `received_at` the file's modification time.
    """
    sheets = spark.read.text(path, wholetext=True).select(
        sheet_id_of(F.col("_metadata.file_path")).alias("sheet_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.lit(None).cast("string").alias("uploaded_by"),
    )
    return sheets, read_csv_lines(spark, path)
