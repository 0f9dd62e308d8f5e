"""Reports that explain differences, on small hand-worked rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from salesflow.functions import exact_sum
from salesflow.operators import copies, gaps, labels, models, prices, revisions
from salesflow.plans.publish import publish_revisions


def test_sums_are_exact_in_any_order(spark):
    values = [5818.53, -63.04, 0.1, 1e-11, 2**53 + 2.0, -(2**53) - 2.0] * 7
    for order in (values, values[::-1]):
        frame = spark.createDataFrame([("a", v) for v in order] + [("b", 1e-11), ("c", None), ("d", 1e300), ("d", 1.0), ("e", float("inf"))], "k string, v double")
        got = {row.k: row.s for row in frame.repartition(3).groupBy("k").agg(exact_sum("v").alias("s")).collect()}
        assert got == {"a": math.fsum(values), "b": 1e-11, "c": None, "d": 1e300, "e": float("inf")}


def lines_of(texts: dict[int, list[list]]) -> list[tuple]:
    return [(key, k, cells) for key, lines in texts.items() for k, cells in enumerate(lines)]


def test_copies_hold_the_same_lines_equally_often(spark):
    head, a, b, c = ["h", None], ["1", None], ["1"], [None, "1"]
    texts = {
        1: [["x"], head, a, b, c, a],
        2: [["other title"], head, c, a, a, b],  # shuffled
        3: [["x"], head, a, b, c, b],  # another line repeated
        4: [["x"], ["h"], a, b, c, a],  # another header
        5: [["x"], head, a, b, c, a],  # received first
        6: [["x"], head],
        7: [["x"], head],
        8: [["x"], head, a, b, c, a],  # not accepted
    }
    sheets = spark.createDataFrame([(k, dt.datetime(2020, 1, 1 if k == 5 else 2)) for k in texts], "sheet_id long, received_at timestamp")
    lines = spark.createDataFrame(lines_of(texts), "sheet_id long, line_no long, cells array<string>")
    validated = spark.createDataFrame([(k, k != 8) for k in texts], "sheet_id long, accepted boolean")
    found = copies.repeated_exports(sheets, lines, validated).collect()
    assert sorted(map(tuple, found)) == [(1, 5, 4), (2, 5, 4), (7, 6, 0)]
    assert copies.repeated_exports(sheets, lines, validated.where("sheet_id in (3, 4)")).count() == 0


def test_files_that_only_share_a_fingerprint_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(copies, "_fingerprints", lambda lines: lines.where("line_no > 1").groupBy("sheet_id").agg({"line_no": "count"}).toDF("sheet_id", "data_lines").selectExpr("*", "0 as hash_sum"))
    texts = {k: [["x"], ["h"], [text]] for k, text in enumerate("abacb")}
    sheets = spark.createDataFrame([(k, None) for k in texts], "sheet_id long, received_at timestamp")
    lines = spark.createDataFrame(lines_of(texts), "sheet_id long, line_no long, cells array<string>")
    validated = spark.createDataFrame([(k, True) for k in texts], "sheet_id long, accepted boolean")
    found = copies.repeated_exports(sheets, lines, validated).collect()
    assert sorted(map(tuple, found)) == [(2, 0, 1), (4, 1, 1)]


def test_late_rows_revise_published_months(spark, tmp_path):
    def row(week: str | None, loaded: str, revenue: float | None, state: str | None = "Texas", label: str = "Caps") -> tuple:
        return (dt.date.fromisoformat(week) if week else None, dt.datetime.fromisoformat(loaded), state, label, revenue)

    rows = [
        row("2015-01-05", "2015-01-31 23:59:59", 10.0),
        row("2015-01-05", "2015-01-31 23:59:59", 10.0),
        row("2015-01-12", "2015-03-01 00:00:00", 5.0),
        row("2015-02-02", "2015-03-01 00:00:00", 7.0),
        row(None, "2015-03-02 00:00:00", 1.0),
        row("2015-01-12", "2015-04-01 00:00:00", None),
        row("2015-01-12", "2015-04-01 00:00:00", 9.0, state=None),
        row("2015-01-12", "2015-04-01 00:00:00", 9.0, state="Chicago"),
        row("2015-01-12", "2015-04-01 00:00:00", 9.0, label="Gnomes"),
    ]
    feed = spark.createDataFrame(rows, "week_start_date date, loaded_at timestamp_ntz, state string, sub_category string, revenue double")
    scope = spark.createDataFrame([("Caps",)], "sub_category string")
    want = [
        ("", "2015-03", 1, 1.0, None, 1.0, None),
        ("2015-01", "2015-01", 2, 20.0, None, 20.0, None),
        ("2015-01", "2015-03", 1, 5.0, 20.0, 25.0, 25.0),
        ("2015-02", "2015-03", 1, 7.0, None, 7.0, None),
    ]
    for _ in range(2):
        log = publish_revisions(feed, scope, str(tmp_path)).collect()
        assert sorted(((r.year_month or "", *tuple(r)[1:]) for r in log), key=lambda r: r[:2]) == want
        latest = spark.read.parquet(f"{tmp_path}/monthly_revenue").collect()
        assert {r.year_month: r.revenue for r in latest} == {None: 1.0, "2015-01": 25.0, "2015-02": 7.0}
    assert revisions.revision_log(feed.limit(0), scope).count() == 0


def months(spark, revenue: list[float], first: int = 5):
    rows = [(f"2015-{first + k:02}", float(value)) for k, value in enumerate(revenue)] + [(None, 1e9)]
    return spark.createDataFrame(rows, "year_month string, monthly_revenue double")


def test_a_break_is_tested_against_one_line(spark):
    row = models.trend_break_test(months(spark, [1, 2, 4, 10, 9, 11]), "2015-08").first()
    two = 1 / 6 + 3 / 2  # squared errors of the two parts' lines
    assert (row.months_before, row.months_after) == (3, 3)
    assert row.slope_before == pytest.approx(1.5) and row.slope_after == pytest.approx(0.5)
    line = [1, 2, 4, 10, 9, 11]
    slope = sum((k - 2.5) * y for k, y in enumerate(line)) / 17.5
    errors = [y - sum(line) / 6 - slope * (k - 2.5) for k, y in enumerate(line)]
    one, sst = sum(e * e for e in errors), sum((y - sum(line) / 6) ** 2 for y in line)
    chow = (one - two) / 2 / (two / 2)
    assert row.chow_f == pytest.approx(chow) and row.p_value == pytest.approx(1 / (1 + chow))
    assert row.adjusted_r2 == pytest.approx(1 - one / 4 / (sst / 5)) and row.adjusted_r2_split == pytest.approx(1 - two / 2 / (sst / 5))
    assert row.durbin_watson == pytest.approx(sum((b - a) ** 2 for a, b in zip(errors, errors[1:])) / one)


def test_a_part_of_one_month_has_no_line(spark):
    row = models.trend_break_test(months(spark, [1, 2, 4, 10]), "2015-08").first()
    assert (row.months_before, row.months_after, row.slope_after) == (3, 1, None) and row.slope_before == pytest.approx(1.5)
    assert row.chow_f is row.p_value is row.adjusted_r2_split is None and row.adjusted_r2 is not None
    none = models.trend_break_test(months(spark, []), "2015-08").first()
    assert tuple(none) == (0, 0, *[None] * 7)


def test_spellings_of_one_label(spark):
    composed, apart = "Rh\u00f4ne", "Rho\u0302ne"
    texts = [composed, composed, " RH\u00d4NE\t", apart, "Rhone", None, "Ain"]
    rows = [("F", "Bikes", "Caps", text, "France", 2.0) for text in texts]
    frame = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in labels.LABEL_COLUMNS) + ", revenue double")
    found = {row.written: (row.row_count, row.total_revenue, row.commonest) for row in labels.split_labels(frame).collect()}
    assert found == {composed: (2, 4.0, composed), texts[2]: (1, 2.0, composed), apart: (1, 2.0, composed)}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_misspelt_labels_equal_a_comparison_of_all_pairs(spark):
    scope = ["Helmets", "Caps", "Tires and Tubes", "Socks", "a"]
    written = ["Helmts", "HELMETS ", "Helmets", "Caps", "Cap", "Cups", "Laps", "Hemlets", "Tyres and Tubs", "Tires & Tubes", "Rocks", "", "xyz", "x" * 5000, "Capsss", None, "Sokcs"]
    frame = spark.createDataFrame([(text, 1.5) for text in written] * 2, "sub_category string, revenue double")
    found = labels.misspelt_scope_labels(frame, spark.createDataFrame([(s,) for s in scope], "sub_category string")).collect()
    want = []
    for text in written:
        if text is not None and text not in scope:
            distance, meant = min((edits(text.strip().lower(), label.lower()), label) for label in scope)
            want += [(text, meant, distance, 2, 3.0)] if distance <= 2 else []
    assert sorted(map(tuple, found)) == sorted(want) and len(want) > 8


def test_effects_add_up_to_the_margin_gap(spark):
    rows = [
        ("Germany", "Caps", 100.0, 60.0, 10.0),
        ("Germany", "Socks", 50.0, 20.0, 10.0),
        ("France", "Caps", 90.0, 63.0, 9.0),
        ("France", "Tires", 30.0, 24.0, 2.0),
        ("France", "Tires", 30.0, None, 2.0),
        (None, "Caps", 1.0, 1.0, 1.0),
    ]
    clean = spark.createDataFrame(rows, "country string, sub_category string, revenue double, cost double, quantity double")
    found = {row.sub_category: row for row in gaps.margin_gap_drivers(clean, "Germany").collect()}
    assert sorted(found) == ["Caps", "Socks", "Tires"]
    assert found["Caps"].cost_effect == pytest.approx(-7.5) and found["Caps"].price_effect == pytest.approx(0)
    assert found["Tires"].mix_effect == pytest.approx(5.0) and found["Tires"].cost_effect == 0
    effects = sum(row.mix_effect + row.price_effect + row.cost_effect for row in found.values())
    assert effects == pytest.approx((33 / 120 - 70 / 150) * 100)
    assert gaps.margin_gap_drivers(clean, "Spain").count() == 0


def test_reconciliation_matches_missing_labels(spark):
    fields = "country string, state string, sub_category string, year_month string, revenue double"
    exports = spark.createDataFrame([("France", None, "Caps", "2015-01", 1.0), ("France", "Ain", "Caps", None, None)], fields)
    feed = spark.createDataFrame([("France", None, "Caps", "2015-01", 3.125), ("France", None, "Caps", "2015-01", None), (None, None, None, None, 2.0)], fields)
    found = sorted(gaps.feed_reconciliation(exports, feed).drop("country", "sub_category", "year_month").collect(), key=lambda r: r.found_in)
    assert [tuple(row) for row in found] == [(None, 1, 2, 1.0, 3.125, 2.13, "both"), ("Ain", 1, 0, 0.0, 0.0, 0.0, "exports"), (None, 0, 1, 0.0, 2.0, 2.0, "feed")]


def test_direction_of_coefficients(spark):
    rows = [("total_quantity", 12.5, 12.5), ("gender_enc", -3.0, 3.0), ("age_band_enc", 0.0, 0.0)]
    coefficients = spark.createDataFrame(rows, "feature string, coefficient double, abs_coef double")
    found = {row.feature: row.direction for row in models.coefficient_direction(coefficients).collect()}
    assert found == {"total_quantity": "positive", "gender_enc": "negative", "age_band_enc": "positive"}


def test_outlying_prices(spark):
    rows = [("France", "Caps", float(k), 1.0) for k in range(1, 101)] + [("France", "Caps", 999.0, 1.0), ("France", "Caps", -400.0, 2.0)]
    rows += [(None, "Caps", 5.0, 1.0), (None, "Caps", 5.0, 0.0)]
    priced = prices.priced_rows(spark.createDataFrame(rows, "country string, sub_category string, revenue double, quantity double"))
    limited = prices.with_limits(priced, prices.price_limits(priced))
    found = {row.country: row for row in prices.price_outliers(limited).collect()}
    france = found["France"]
    assert 24 <= france.q1 <= 27 and 74 <= france.q3 <= 77 and france.high_limit == france.q3 + 1.5 * (france.q3 - france.q1)
    assert (france.row_count, france.low_rows, france.high_rows, france.outlier_revenue) == (102, 1, 1, 599.0)
    assert (found[None].row_count, found[None].q1, found[None].outlier_revenue) == (1, 5.0, 0.0)


def test_intervals_cover_the_true_coefficients_and_repeat():
    random = np.random.default_rng(2)
    x = random.normal(size=(400, 2))
    y = x @ [3.0, 0.0] + random.normal(size=400)
    fits = models.resampled_coefficients(x, y, 1000)
    low, high = np.quantile(fits[1:], [0.025, 0.975], axis=0)
    assert (low < [3, 0]).all() and (high > [3, 0]).all() and (high - low == pytest.approx(4 / 20, rel=0.25))
    assert fits[0] == pytest.approx(np.linalg.lstsq(np.c_[x, np.ones(400)], y, rcond=None)[0][:2])
    assert (models.resampled_coefficients(x, 10 * y, 1000) == pytest.approx(10 * fits)) and (models.resampled_coefficients(x, y, 1000) == fits).all()
