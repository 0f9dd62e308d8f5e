"""CSV exports with quoted line breaks and missing-value texts, sums without cuts, and small numbers as text."""

from __future__ import annotations

from salesflow.functions import exact_sum
from salesflow.operators.models import number_text
from salesflow.sources.wide_csv import csv_records, split_files


def test_records_and_cells():
    # Made up for the test, with the quoting faults that exports have.
    content = 'Title "a",,\r\n\r\n \t\n"Sub\nCategory","say ""hi""",NA\r x ,null,"N/A"\n""\n5" pipe,"x"y,"open\nend'
    assert list(csv_records(content)) == [
        ['Title "a"', None, None],
        ["Sub\nCategory", 'say "hi"', None],
        [" x ", None, None],
        [None],
        ['5" pipe', "xy", "open\nend"],
    ]


def test_lines_are_numbered_per_file(spark):
    files = spark.createDataFrame([(1, "a,b\n\nc"), (2, ""), (3, None), (4, "d")], "file_id long, content string")
    got = sorted((r.file_id, r.line_no, r.cells) for r in split_files(files).collect())
    assert got == [(1, 0, ["a", "b"]), (1, 1, ["c"]), (4, 0, ["d"])]


def test_sums_keep_small_and_large_values(spark):
    rows = [("small", 1e-11), ("money", 0.1), ("money", 0.2), ("large", 1e30), ("large", 1.0), ("none", None), ("inf", float("inf"))]
    frame = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.s for r in frame.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert got == {"small": 1e-11, "money": 0.1 + 0.2, "large": 1e30, "none": None, "inf": float("inf")}


def test_numbers_as_plain_text(spark):
    values = [1.25e-20, -1e-5, 0.5, 12345678.25, 3.0, None]
    frame = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v double")
    got = [r.t for r in frame.select("k", number_text(frame.v).alias("t")).orderBy("k").collect()]
    assert got == ["0.0000000000000000000125", "-0.00001", "0.5", "12345678.25", "3", ""]
