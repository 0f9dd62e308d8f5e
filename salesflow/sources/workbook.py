"""Decode spreadsheet workbooks (`.xlsx`) into export lines, in parallel.

Spark has no Excel source, so workbooks are read with the `binaryFile`
source and decoded by a pandas function on the executors: one task per
batch of files, never the driver.  A workbook is a zip of XML parts; the
first sheet's rows become lines `(path, line_no, cells)`, the same form as
the CSV exports, with line 0 the workbook's first row.  Cells resolve shared
strings, inline strings, numbers and booleans; a skipped cell is NULL.
Numbers in a date format become `YYYY-MM-DD HH:MM:SS` text, as date headers
do when a spreadsheet is read as text.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
# Day 0 of the two date systems a workbook can use.
_EPOCH_1900, _EPOCH_1904 = dt.datetime(1899, 12, 30), dt.datetime(1904, 1, 1)

WORKBOOK_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    """Plain or formatted text, without the phonetic guide beside it."""
    return "".join(t.text or "" for t in [*node.findall("m:t", _NS), *node.findall("m:r/m:t", _NS)])


def _epoch(zf: zipfile.ZipFile) -> dt.datetime:
    properties = ElementTree.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    later = properties is not None and properties.get("date1904", "0") in ("1", "true")
    return _EPOCH_1904 if later else _EPOCH_1900


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ElementTree.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for fmt in styles.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dmy]", code))
    dates = set()
    for i, xf in enumerate(styles.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            dates.add(i)
    return dates


def _number_text(value: str, epoch: dt.datetime | None) -> str:
    if epoch:
        stamp = epoch + dt.timedelta(days=float(value))
        return stamp.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
    number = float(value)
    return str(int(number)) if number.is_integer() and abs(number) < 2**63 else repr(number)


def _cell_text(cell, shared: list[str], date_styles: set[int], epoch: dt.datetime) -> str | None:
    kind, value = cell.get("t", "n"), cell.find("m:v", _NS)
    if kind == "inlineStr":
        return _text(cell.find("m:is", _NS))
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    if kind in ("str", "e"):
        return value.text
    return _number_text(value.text, epoch if int(cell.get("s", "0")) in date_styles else None)


def workbook_rows(content: bytes, errors_blank: bool = False) -> Iterator[tuple[int, list[str | None]]]:
    """0-based number and cell texts (None for a blank cell) of each row of a workbook's first sheet.

    Rows are read one after another, so memory holds the shared texts and one
    row.  `errors_blank` makes error cells such as `#REF!` blank.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        date_styles, epoch, number = _date_styles(zf), _epoch(zf), -1
        with zf.open(_first_sheet_path(zf)) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag != f"{{{_NS['m']}}}row":
                    continue
                number = int(row.get("r")) - 1 if row.get("r") else number + 1
                cells: list[str | None] = []
                for c in row.findall("m:c", _NS):
                    at = _column_index(c.get("r")) if c.get("r") else len(cells)
                    cells.extend([None] * (at - len(cells) + 1))
                    if not (errors_blank and c.get("t") == "e"):
                        cells[at] = _cell_text(c, shared, date_styles, epoch)
                yield number, cells
                row.clear()


def decode_workbook(content: bytes) -> tuple[list[list[str | None]], list[int]]:
    """All rows of a workbook's first sheet, and their 0-based numbers."""
    rows = sorted(workbook_rows(content), key=lambda row: row[0])
    return [cells for _, cells in rows], [number for number, _ in rows]


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            lines, numbers = decode_workbook(bytes(content))
            yield pd.DataFrame({"path": [path] * len(lines), "line_no": numbers, "cells": lines})


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Every workbook under `path` matching `glob`, decoded into lines `(path, line_no, cells)`."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select("path", "content").mapInPandas(_decode_batches, WORKBOOK_LINE_SCHEMA)
