"""Open received export files, CSV texts and workbooks alike, and keep those that can't be opened apart.

One damaged upload must not stop a load, so whatever goes wrong inside a file
becomes that file's `problem`, and all other files are read as usual.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.sources.sheets import file_suffix
from salesflow.sources.wide_csv import BATCH_CELLS, MISSING_TEXTS, csv_records
from salesflow.sources.workbook import workbook_rows

OPENED = {"sheet_id": pa.int64(), "line_no": pa.int64(), "cells": pa.list_(pa.string()), "problem": pa.string()}
#: A problem is told in at most this many characters.
PROBLEM_CHARS = 200


def _records(content: bytes, is_workbook: bool, missing: frozenset[str]) -> Iterator[tuple[int, list[str | None]]]:
    if not is_workbook:
        yield from enumerate(csv_records(content.decode(), missing))
        return
    for line_no, cells in workbook_rows(content, errors_blank=True):
        yield line_no, [None if cell in missing else cell for cell in cells]


def open_files(files: DataFrame, missing_texts: tuple[str, ...] = MISSING_TEXTS) -> DataFrame:
    """`(sheet_id, line_no, cells, problem)` of `files` (`sheet_id`, `file_name`, `content` as bytes).

    One row per line, with a NULL `problem`.  A file that can't be read to its
    end has one more row, which holds only its `problem`; lines read before
    that are not to be used.  Files named `.xlsx` are workbooks, others CSV
    texts.  A NULL content has no lines.
    """
    missing = frozenset(missing_texts)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), OPENED.values())]
        return pa.RecordBatch.from_arrays(columns, names=list(OPENED))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for received in batches:
            for sheet_id, is_workbook, content in zip(*received.columns):
                sheet_id = sheet_id.as_py()
                try:
                    for line_no, cells in _records(content.as_py() or b"", is_workbook.as_py(), missing) if content.is_valid else ():
                        rows.append((sheet_id, line_no, cells, None))
                        size += len(cells)
                        if size >= BATCH_CELLS:
                            yield batch(rows)
                            rows, size = [], 0
                except Exception as error:  # anything at all can be wrong with an upload
                    rows.append((sheet_id, None, None, f"{type(error).__name__}: {error}"[:PROBLEM_CHARS]))
        if rows:
            yield batch(rows)

    is_workbook = F.coalesce(file_suffix(F.col("file_name")) == ".xlsx", F.lit(False)).alias("is_workbook")
    opened = files.select("sheet_id", is_workbook, F.col("content").cast("binary").alias("content"))
    return opened.mapInArrow(read, "sheet_id long, line_no long, cells array<string>, problem string")
