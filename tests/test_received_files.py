"""Received CSV files and workbooks; all files are made up, some damaged on purpose."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import duckdb
import pytest
from salesflow.plans import ingest
from salesflow.sources import received
from tests.compare import rows

HEADER = "Customer Gender,Customer Age,Product Category,Sub Category,State,Country,Measure,2015-01-05,2015-01-12"
CSV = f'"A title, with ""quotes""\nand a line break"\r\n{HEADER}\r\nF,30,Bikes,Road Bikes,Bayern,Germany,Revenue,10.5,\r\n\r\nF,30,Bikes,Road Bikes,Bayern,Germany,Cost,4,NA\r\n'


def workbook(lines: list[list]) -> bytes:
    """A small `.xlsx` file: numbers, inline texts, error cells (`#...`), None for blank cells."""

    def cell(value, at: str) -> str:
        if value is None:
            return ""
        if isinstance(value, str) and value.startswith("#"):
            return f'<c r="{at}" t="e"><v>{value}</v></c>'
        if isinstance(value, str):
            return f'<c r="{at}" t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c r="{at}"><v>{value}</v></c>'

    body = "".join(
        f'<row r="{r}">{"".join(cell(value, f"{chr(65 + k)}{r}") for k, value in enumerate(line))}</row>' for r, line in enumerate(lines, 1)
    )
    main, links = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{links}officeDocument/2006/relationships"><sheets><sheet name="a" sheetId="1" r:id="x"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{links}package/2006/relationships"><Relationship Id="x" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return out.getvalue()


BOOK = workbook([["Title"], HEADER.split(","), ["M", 41, "Bikes", "#REF!", "Texas", "United States", "Revenue", 7.25, None], ["M", 41, "Bikes", "Caps", "Texas", "United States", "Revenue", 7.25, 3]])
FILES = [
    (1, "a.csv", CSV.encode()),
    (2, "b.xlsx", BOOK),
    (3, "broken.xlsx", BOOK[:-40]),
    (4, "cut.xlsx", workbook([["Title"], HEADER.split(","), ["<open", 1]])),
    (5, "latin.csv", "Größe\n".encode("latin-1")),
    (6, "no-state.csv", CSV.replace("State", "Region").encode()),
    (7, "old.xls", b"\xd0\xcf"),
    (8, "again", CSV.encode()),
    (9, "nothing.csv", None),
    (10, "notes.txt", b"x"),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "sheet_id long, file_name string, content binary")


def test_damaged_files_are_told_apart(files):
    found = received.open_files(files).collect()
    problems = {row.sheet_id: row.problem for row in found if row.problem}
    assert sorted(problems) == [3, 4, 5, 7]
    assert problems[3].startswith("BadZipFile") and problems[5].startswith("UnicodeDecodeError")
    lines = {(row.sheet_id, row.line_no): row.cells for row in found if row.sheet_id in (1, 2)}
    assert lines[1, 0] == ['A title, with "quotes"\nand a line break'] and lines[1, 3][7:] == ["4", None]
    assert lines[2, 2] == ["M", "41", "Bikes", None, "Texas", "United States", "Revenue", "7.25"] and lines[2, 3][7:] == ["7.25", "3"]


def test_good_files_are_ingested_and_others_quarantined(spark, files, tmp_path):
    for _ in range(2):  # the second run replaces the first one's output
        fact = ingest.ingest_files(spark, files, str(tmp_path))
        got = sorted((row.sub_category, row.week_start_date, row.revenue, row.cost, row.gross_profit) for row in fact.collect())
        assert got == [
            ("Caps", dt.date(2015, 1, 5), 7.25, None, None),
            ("Caps", dt.date(2015, 1, 12), 3.0, None, None),
            ("Road Bikes", dt.date(2015, 1, 5), 10.5, 4.0, 6.5),
            ("Road Bikes", dt.date(2015, 1, 5), 10.5, 4.0, 6.5),
        ]
    rejected = spark.read.option("header", True).csv(f"{tmp_path}/rejected_sheets").collect()
    reasons = {int(row.sheet_id): row.reason for row in rejected}
    assert sorted(reasons) == [3, 4, 5, 6, 7, 9, 10]
    assert reasons[3].startswith("unreadable: BadZipFile") and reasons[6] == "missing columns: State"
    assert reasons[10] == "unknown file type"
