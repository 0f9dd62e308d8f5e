"""Exports that were refused for misspelt column names."""

from __future__ import annotations

from salesflow import schema
from salesflow.plans.ingest import recover_sheets, run_ingest

HEADER = [*schema.DIMENSION_HEADERS, "2015-01-05", "2015-01-12"]
SEGMENT = ["F", "30", "Clothing", "Caps", "Texas", "United States"]


def spelt(**names: str) -> list:
    return [names.get(name.replace(" ", "_"), name) for name in HEADER]


def test_misspelt_names_are_mended_and_the_files_ingested(spark, tmp_path):
    headers = {
        1: ("a.csv", HEADER),
        2: ("b.csv", spelt(Sub_Category="Sub-Category", Measure="Measure\t", Customer_Age="customer_age")),
        3: ("c.csv", [*spelt(State="state"), "STATE "]),  # two cells could be meant
        4: ("d.txt", spelt(State="state")),
        5: ("e.csv", spelt(State="Province", Country="country")),
        6: ("f.csv", None),
        7: ("g.csv", [*spelt(State="state"), None]),
    }
    lines = []
    for key, (_, header) in headers.items():
        lines.append((key, 3, [*SEGMENT, "Cost", "4", "n/a"]))
        lines.append((key, 2, [*SEGMENT, "Revenue", "0.1", "inf" if key == 7 else "0.2"]))
        lines += [(key, 1, header)] if header else []
        lines.append((key, 0, ["title"]))
    sheets = spark.createDataFrame([(key, name, None) for key, (name, _) in headers.items()], "sheet_id long, file_name string, received_at timestamp")
    lines = spark.createDataFrame(lines, "sheet_id long, line_no long, cells array<string>")
    found = {row.sheet_id: tuple(row)[1:] for row in recover_sheets(sheets, lines, str(tmp_path / "saved")).collect()}
    assert found == {
        2: (True, [], 2, 0.1 + 0.2),
        3: (False, ["State"], 0, 0.0),
        4: (False, [], 0, 0.0),
        5: (False, ["State"], 0, 0.0),
        6: (False, list(schema.DIMENSION_HEADERS), 0, 0.0),
        7: (True, [], 2, 0.1),
    }
    # A mended file gives the rows that it would have given with the right names.
    fact = spark.read.parquet(str(tmp_path / "saved" / "fact"))
    right = run_ingest(spark, sheets, lines, str(tmp_path / "ingest"))
    assert fact.columns == list(schema.FACT_COLUMNS) and fact.count() == 4
    assert right.count() == 2 and right.exceptAll(fact).count() == 0
    refused = spark.read.option("header", True).csv(str(tmp_path / "saved" / "rejected_sheets")).collect()
    assert {row.sheet_id: row.reason for row in refused} == {
        "3": "missing columns: State",
        "4": "unknown file type",
        "5": "missing columns: State",
        "6": "missing columns: " + ", ".join(schema.DIMENSION_HEADERS),
    }


def test_nothing_refused_gives_no_rows(spark, tmp_path):
    sheets = spark.createDataFrame([], "sheet_id long, file_name string, received_at timestamp")
    lines = spark.createDataFrame([], "sheet_id long, line_no long, cells array<string>")
    assert recover_sheets(sheets, lines, str(tmp_path)).count() == 0
