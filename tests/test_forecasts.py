"""Revenue forecasts on hand-worked series."""

from __future__ import annotations

import datetime as dt

import pytest

from salesflow.operators.forecasts import forecast_revenue, forecast_series


def test_models_that_do_equally_well_tie():
    assert forecast_series([0.1] * 6, 0) == ("arima", [0.1] * 6, 0.0, 0.0)


def test_a_line_wins_where_one_change_tells_nothing():
    assert forecast_series([1.0, 2.0, 3.0, 4.0, 5.0], 0) == ("break", [6.0, 7.0, 8.0, 9.0, 10.0, 11.0], 0.0, 2.0)


def test_changes_shrink_by_the_best_factor():
    # Changes halve each month, so the factor is 1/2 from the first pair on.
    model, values, line_error, error = forecast_series([0.0, 16.0, 24.0, 28.0, 30.0, 31.0], 0)
    assert (model, error) == ("arima", 0.0) and line_error > 0
    assert values == [31.5, 31.75, 31.875, 31.9375, 31.96875, 31.984375]


def test_series_are_filled_and_stop_before_the_latest_month(spark):
    def sales(country: str | None, months: dict[str, float]) -> list[tuple]:
        return [(country, "Caps", dt.date.fromisoformat(f"{month}-05"), value) for month, value in months.items()]

    rows = sales("France", {"2015-07": 50.0, "2015-08": 1.0, "2015-12": 0.5, "2016-01": 9.0})
    rows += sales("Germany", {"2015-09": 5.0}) + sales(None, {"2015-08": 5.0, "2017-01": 5.0})
    clean = spark.createDataFrame(rows, "country string, sub_category string, week_start_date date, revenue double")
    found = forecast_revenue(clean, "2015-08").orderBy("year_month").collect()
    # Germany has only four months from the break on: September to December.
    assert {row.country for row in found} == {"France"}
    assert [row.year_month for row in found] == ["2016-01", "2016-02", "2016-03", "2016-04", "2016-05", "2016-06"]
    expected = forecast_series([50.0, 1.0, 0.0, 0.0, 0.0, 0.5], 1)
    assert [row.forecast for row in found] == pytest.approx(expected[1])
    assert forecast_revenue(clean.limit(0), "2015-08").count() == 0
