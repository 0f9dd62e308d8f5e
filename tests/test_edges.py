"""Edge cases on small rows built in the tests: rounding, bands, parsing, NULL handling and ranks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesflow import schema
from salesflow.functions import (
    age_band,
    even_round,
    number_text_to_double,
    sql_round,
    whole_number_text_to_int,
)
from salesflow.operators import derive, quality, reports, reshape


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (-0.001,), (2.5,)], "x double")
    got = df.select(sql_round("x").alias("s"), even_round("x").alias("e"), sql_round("x", 0).alias("w")).collect()
    assert [(r.s, r.e) for r in got] == [(0.13, 0.12), (1.0, 1.0), (0.0, 0.0), (2.5, 2.5)]
    assert [r.w for r in got] == [0.0, 1.0, 0.0, 3.0]
    assert str(got[2].s) == "0.0"


def test_age_bands_closed_on_the_right(spark):
    ages = [0, 1, 24, 25, 64, 65, 120, 121, None, -3]
    df = spark.createDataFrame([(a,) for a in ages], "customer_age int")
    got = [r.b for r in df.select(age_band("customer_age").alias("b")).collect()]
    assert got == [None, "17-24", "17-24", "25-34", "55-64", "65+", "65+", None, None, None]


def test_number_cells(spark):
    cells = ["", " ", "oops", "NaN", "nan", "1,234.00", "$45", "1d", "12..5", "-", "#REF!", "n/a",
             "0", " 5 ", "-2.5", ".5", "1.", "1e3", "inf", "-Infinity", "+INF"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.v for r in df.select(number_text_to_double("c").alias("v")).collect()]
    inf = float("inf")
    assert got == [None] * 12 + [0.0, 5.0, -2.5, 0.5, 1.0, 1000.0, inf, -inf, inf]


def test_age_texts(spark):
    texts = ["25", "25.0", " 25 ", "0", "130", "25.5", "n/a", "", "1d", "3000000000", "inf"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.a for r in df.select(whole_number_text_to_int("t").alias("a")).collect()]
    assert got == [25, 25, 25, 0, 130, None, None, None, None, None, None]


def _feed(spark, rows):
    cols = ["batch_id", "customer_gender", "customer_age", "product_category", "sub_category", "state", "country",
            "week_start_date", "cost", "quantity", "revenue", "unit_cost", "unit_price", "loaded_at"]
    full = [
        (1, "F", 30, "Bikes", r.get("sub", "Road Bikes"), r.get("state", "Oregon"), "United States",
         r.get("week", dt.date(2015, 1, 5)), r.get("cost", 1.0), 1.0, r.get("revenue", 10.0), 1.0, 1.0,
         dt.datetime(2015, 1, 20))
        for r in rows
    ]
    return spark.createDataFrame(full, schema.WEEKLY_FEED_SCHEMA).select(*cols)


def test_non_finite_measures_become_null(spark):
    feed = _feed(spark, [{"revenue": float("nan")}, {"revenue": float("inf")}, {"revenue": -float("inf")}, {"revenue": 0.0}])
    got = [r.revenue for r in derive.sanitize_measures(feed).collect()]
    assert got == [None, None, None, 0.0]


def test_revenue_without_cost_counts_in_revenue_only(spark):
    staged = derive.staged_fact(_feed(spark, [{"revenue": 10.0, "cost": None}, {"revenue": 20.0, "cost": 5.0}]))
    scope = spark.createDataFrame([("Road Bikes",)], "sub_category string")
    kpi = reports.kpi_summary(quality.sales_clean(staged, scope)).collect()[0]
    assert (kpi.total_revenue, kpi.total_gross_profit, kpi.overall_margin_pct) == (30.0, 15.0, 50.0)


def test_negative_revenue_is_neither_clean_nor_audited(spark):
    staged = derive.staged_fact(_feed(spark, [{"revenue": -5.0}, {"revenue": 5.0}]))
    scope = spark.createDataFrame([("Road Bikes",)], "sub_category string")
    assert quality.sales_clean(staged, scope).count() == 1
    assert quality.exclusion_reasons(staged, scope).count() == 0


def test_out_of_scope_group_with_two_reasons(spark):
    staged = derive.staged_fact(_feed(spark, [{"sub": "Bike Stands", "revenue": 0.0}, {"sub": "Bike Stands", "revenue": 10.0}]))
    scope = spark.createDataFrame([("Road Bikes",)], "sub_category string")
    audit = quality.dq_audit(quality.exclusion_reasons(staged, scope)).collect()
    assert sorted((r.exclusion_reason, r.row_count) for r in audit) == [
        ("Excluded: sub-category not in scope", 1),
        ("Flagged: zero revenue", 1),
    ]


def test_null_sub_category_is_not_out_of_scope(spark):
    staged = derive.staged_fact(_feed(spark, [{"sub": None}, {"sub": "helmets"}]))
    scope = spark.createDataFrame([("Helmets",)], "sub_category string")
    assert [r.sub_category for r in quality.out_of_scope_rows(staged, scope).collect()] == ["helmets"]


def test_empty_table_reconciliation(spark):
    staged = derive.staged_fact(_feed(spark, [{}]).limit(0))
    scope = spark.createDataFrame([("Road Bikes",)], "sub_category string")
    got = {r.table_name: (r.row_count, r.exclusion_rate_pct) for r in quality.row_reconciliation(staged, scope).collect()}
    assert got == {"stg_sales_raw": (0, None), "sales_clean": (0, None), "excluded_rows": (0, None)}
    assert quality.duplicate_keys(staged).collect()[0].duplicate_rows == 0
    assert [r.null_pct for r in quality.null_rates(staged).collect()] == [None] * 5


def test_ranks_leave_gaps_after_ties(spark):
    rows = [("a", "X", 10.0), ("b", "X", 10.0), ("c", "Y", 5.0)]
    clean = spark.createDataFrame(rows, "sub_category string, product_category string, revenue double").withColumns(
        {"cost": F.lit(1.0), "gross_profit": F.lit(1.0), "quantity": F.lit(1.0)}
    )
    got = sorted((r.sub_category, r.revenue_rank_overall) for r in reports.subcategory_scoreboard(clean).collect())
    assert got == [("a", 1), ("b", 1), ("c", 3)]


def test_year_over_year_counts_rows_not_calendar_months(spark):
    months = [f"2015-{m:02d}" for m in range(1, 13) if m != 6] + ["2016-01", "2016-02", "2016-03"]
    rows = [(ym, int(ym[:4]), 1, int(ym[5:]), "x", float(i + 1)) for i, ym in enumerate(months)]
    monthly = spark.createDataFrame(
        rows, "year_month string, sale_year int, sale_quarter int, sale_month int, month_name string, monthly_revenue double"
    ).withColumns({"monthly_gross_profit": F.lit(1.0), "monthly_quantity": F.lit(1.0)})
    got = {r.year_month: r.yoy_growth_pct for r in reports.trend_from_sums(monthly).collect()}
    # June 2015 is missing, so 2016-01 is only the 12th row and 2016-02 compares with 2015-01.
    assert got["2016-01"] is None
    assert got["2016-02"] == pytest.approx((13 - 1) / 1 * 100)
    assert got["2016-03"] == pytest.approx((14 - 2) / 2 * 100)


def test_date_format_chosen_from_cells_not_labels(spark):
    # 60% of cells under ISO dates, 40% under ISO date-times: the date format wins.
    rows = [(1, 2, "2015-01-05", 1.0)] * 6 + [(1, 3, "2015-01-12 00:00:00", 1.0)] * 4
    cells = spark.createDataFrame(rows, "sheet_id long, line_no long, week_raw string, value double")
    got = {r.week_raw: (r.week_start_date, r.date_format) for r in reshape.parse_week_labels(cells).collect()}
    assert got["2015-01-05"] == (dt.date(2015, 1, 5), "YYYY-MM-DD")
    assert got["2015-01-12 00:00:00"] == (None, "YYYY-MM-DD")


def test_two_digit_years_are_this_century(spark):
    cells = spark.createDataFrame([(1, 2, "1/5/15", 1.0), (1, 2, "Total", 1.0)], "sheet_id long, line_no long, week_raw string, value double")
    got = {r.week_raw: (r.week_start_date, r.date_format) for r in reshape.parse_week_labels(cells).collect()}
    assert got == {"1/5/15": (dt.date(2015, 1, 5), "M/D/YY"), "Total": (None, "M/D/YY")}


def test_revenue_check_totals_are_exact_and_fall_back(spark):
    validated = spark.createDataFrame([(1, True), (2, True), (3, True)], "sheet_id long, accepted boolean")
    cells = spark.createDataFrame(
        [(1, "Revenue", 0.1), (1, "Revenue", 0.2), (1, "Cost", 9.0), (2, "Revenue", 1e30), (2, "Revenue", 1.0)],
        "sheet_id long, measure string, value double",
    )
    pivoted = spark.createDataFrame([(1, 0.30000000000000004), (2, 1e30)], "sheet_id long, revenue double")
    got = {r.sheet_id: (r.revenue_cells, r.revenue_pivoted, r.revenue_dropped)
           for r in reshape.reshape_revenue_check(validated, cells, pivoted).collect()}
    assert got[1] == (0.1 + 0.2, 0.1 + 0.2, 0.0)
    assert got[2] == (1e30 + 1.0, 1e30, (1e30 + 1.0) - 1e30)
    assert got[3] == (0.0, 0.0, 0.0)
