"""A small wide CSV export, read from a file and run through the whole pipeline.

The sheet is invented for the test; the expected values are worked out by hand.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesflow.operators import models, quality, reports, reshape
from salesflow.plans import ingest
from salesflow.sources import sheets as sheet_source
from salesflow.sources.wide_csv import read_wide_csv

GOLDEN = """Weekly sales,,,,,,,,,
Customer Gender,Customer Age,Product Category,Sub Category,State,Country,Measure,2015-01-05,2015-02-02,2015-03-02
F,24,Accessories,Helmets,California,United States,Revenue,100,200,
F,24,Accessories,Helmets,California,United States,Cost,80,150,
F,24,Accessories,Helmets,California,United States,Quantity,2,4,
F,24,Accessories,Helmets,California,United States,Unit Cost,40,37.5,
F,24,Accessories,Helmets,California,United States,Unit Price,50,50,
M,25,Bikes,Road Bikes,Hessen,Germany,Revenue,,,300
M,25,Bikes,Road Bikes,Hessen,Germany,Revenue,,,100
M,25,Bikes,Road Bikes,Hessen,Germany,Cost,,,420
M,25,Bikes,Road Bikes,Hessen,Germany,Quantity,oops,,1
F,45,Clothing,Caps,Chicago,United States,Revenue,30,,
F,65,Clothing,Socks,,France,Revenue,,20,
M,54,Bikes,Touring Bikes,Oregon,United States,Revenue,500,,
M,35,Clothing,Vests,Oregon,United States,Revenue,0,,
M,35,Clothing,Vests,Oregon,United States,Quantity,,3,
"""


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    (folder / "weekly_sales.csv").write_text(GOLDEN)
    sheets, lines = read_wide_csv(spark, str(folder))
    scope = spark.createDataFrame([(s,) for s in ["Helmets", "Road Bikes", "Caps", "Socks", "Vests"]], "sub_category string")
    return sheets, lines, scope


def test_lines_are_numbered_in_file_order(golden):
    _, lines, _ = golden
    got = {r.line_no: r.cells for r in lines.collect()}
    assert sorted(got) == list(range(16))
    assert got[0][0] == "Weekly sales"
    assert got[1][7] == "2015-01-05"
    assert got[7][9] == "300" and got[7][7] is None
    assert got[12][4] is None


def test_reshape_counts(golden):
    sheets, lines, _ = golden
    st = ingest.sheet_stages(sheets, lines)
    assert st.cells.count() == 19
    counts = reshape.reshape_counts(lines, st.validated, st.cells, st.labels, st.pivoted).collect()[0]
    assert (counts.cells_in, counts.cells_kept, counts.cells_dropped, counts.rows_out) == (42, 19, 23, 7)
    keep = ingest.sheet_stages(sheets, lines, keep_null_keys=True).pivoted
    assert keep.count() == 8
    road = st.pivoted.where(F.col("sub_category") == "Road Bikes").collect()[0]
    assert road.revenue == 400.0 and road.cost == 420.0 and road.quantity == 1.0


def test_clean_table_and_reports(golden):
    sheets, lines, scope = golden
    fact = ingest.sheet_fact(sheets, lines)
    clean = quality.sales_clean(fact, scope)
    got = sorted((r.revenue, r.margin_pct) for r in clean.collect())
    assert got == [(100.0, 20.0), (200.0, 25.0), (400.0, -5.0)]
    recon = {r.table_name: (r.row_count, r.exclusion_rate_pct) for r in quality.row_reconciliation(fact, scope).collect()}
    assert recon["excluded_rows"] == (4, 57.14)
    kpi = reports.kpi_summary(clean).collect()[0]
    assert (kpi.total_rows, kpi.total_revenue, kpi.total_gross_profit, kpi.overall_margin_pct) == (3, 700.0, 50.0, 7.14)
    assert (kpi.total_units, kpi.avg_unit_price, kpi.countries, kpi.states, kpi.sub_categories) == (7.0, 50.0, 2, 2, 2)
    trend = sorted(reports.monthly_trend(clean).collect(), key=lambda r: r.year_month)
    assert [r.mom_growth_pct for r in trend] == [None, 100.0, 100.0]
    assert [r.yoy_growth_pct for r in trend] == [None, None, None]
    assert [r.rolling_3mo_avg for r in trend] == [100.0, 150.0, 233.33]
    summary = models.trend_summary(reports.monthly_trend(clean)).collect()[0]
    assert summary.slope == pytest.approx(150.0)
    assert summary.intercept == pytest.approx(-66.6667, abs=1e-4)
    assert summary.r2 == pytest.approx(0.9643, abs=1e-4)
    assert summary.mae == pytest.approx(22.2222, abs=1e-4)
    assert summary.slope_se == pytest.approx(28.8675, abs=1e-4)
    assert summary.p_value == pytest.approx(0.1210, abs=1e-4)
    assert summary.fit_label.startswith("Strong") and summary.significance.startswith("NOT")


def test_audit(golden):
    sheets, lines, scope = golden
    fact = ingest.sheet_fact(sheets, lines)
    audit = {r.exclusion_reason: r.revenue_affected for r in quality.dq_audit(quality.exclusion_reasons(fact, scope)).collect()}
    assert audit == {
        "Excluded: city as state": 30.0,
        "Excluded: sub-category not in scope": 500.0,
        "Flagged: zero revenue": 0.0,
    }
    kept = ingest.sheet_fact(sheets, lines, keep_null_keys=True)
    audit_all = {r.exclusion_reason: r.revenue_affected for r in quality.dq_audit(quality.exclusion_reasons(kept, scope)).collect()}
    assert audit_all["Excluded: no state"] == 20.0
    assert sheet_source.validate_sheets(sheets, lines).collect()[0].accepted


def test_mixed_folder_reads_each_file_by_type(spark, tmp_path):
    from salesflow.sources.exports import read_exports

    (tmp_path / "a.csv").write_text(GOLDEN)
    (tmp_path / "b").write_text(GOLDEN)
    (tmp_path / "c.numbers").write_text("not readable")
    sheets, lines = read_exports(spark, str(tmp_path))
    validated = {r.sheet_id: (r.reader, r.accepted) for r in sheet_source.validate_sheets(sheets, lines).collect()}
    names = {r.sheet_id: r.file_name.rsplit("/", 1)[-1] for r in sheets.collect()}
    by_name = {names[k]: v for k, v in validated.items()}
    assert by_name == {"a.csv": ("csv", True), "b": ("csv", True), "c.numbers": ("rejected", False)}
    assert lines.count() == 32
