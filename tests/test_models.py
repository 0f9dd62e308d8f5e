"""Model queries: reference SQL where it states the result, NumPy least squares otherwise."""

from __future__ import annotations

import numpy as np
import pytest

from salesflow import oracle, queries
from salesflow.operators import models, quality, reports
from tests.compare import assert_same

MODEL_QUERIES = [
    "trend_fit",
    "trend_summary",
    "trend_chart_data",
    "trend_export",
    "subcategory_trend_fits",
    "label_encoding",
]


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    assert_same(df, sf001, oracle.reference_sql(name))


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(queries, name)(spark, odd)
    assert_same(df, odd, oracle.reference_sql(name))


def test_trend_summary_small_series(spark):
    # x = 1..5, y = 2, 4, 5, 4, 5: slope 0.6, intercept 2.2, R² 0.6, MAE 0.64, p 0.1240.
    rows = [(f"2015-0{i}", float(y)) for i, y in zip(range(1, 6), [2, 4, 5, 4, 5])]
    monthly = spark.createDataFrame(rows, "year_month string, monthly_revenue double")
    s = models.trend_summary(monthly).collect()[0]
    assert s.n_months == 5
    assert s.slope == pytest.approx(0.6)
    assert s.intercept == pytest.approx(2.2)
    assert s.r2 == pytest.approx(0.6)
    assert s.mae == pytest.approx(0.64)
    assert s.p_value == pytest.approx(0.1240, abs=5e-5)
    assert s.significance.startswith("NOT")


def test_single_month_has_zero_slope(spark):
    monthly = spark.createDataFrame([("2015-01", 7.0)], "year_month string, monthly_revenue double")
    s = models.trend_summary(monthly).collect()[0]
    assert (s.slope, s.intercept, s.r2, s.slope_se, s.p_value) == (0.0, 7.0, 1.0, None, None)


def _numpy_fit(pdf):
    x = pdf[list(models.MODEL_FEATURES)].to_numpy(dtype=float)
    y = pdf["total_revenue"].to_numpy(dtype=float)
    a = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    pred = a @ beta
    sst = ((y - y.mean()) ** 2).sum()
    r2 = 1 - ((y - pred) ** 2).sum() / sst if sst else 1.0
    return beta[1:], r2, np.abs(y - pred).mean()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_demographic_coefficients_match_numpy(spark, request, folder):
    path = request.getfixturevalue(folder)
    clean = quality.sales_clean(queries.staged_fact(spark, path), queries.tables.scope_subcategories(spark, path))
    rows = models.model_rows(reports.demographic_summary(clean))
    encoded = models.encode(rows, models.label_encoding(rows)).toPandas()
    beta, r2, mae = _numpy_fit(encoded)
    got = {r.feature: r for r in models.demographic_coefficients(reports.demographic_summary(clean)).collect()}
    assert sorted(got) == sorted(models.MODEL_FEATURES)
    for name, b in zip(models.MODEL_FEATURES, beta):
        assert got[name].coefficient == pytest.approx(round(b, 4), abs=2e-4)
        assert got[name].abs_coef == pytest.approx(abs(got[name].coefficient))
        assert got[name].model_r2 == pytest.approx(r2, abs=2e-4)
        assert got[name].model_mae == pytest.approx(mae, abs=0.011)


def test_collinear_features_give_minimum_norm(spark):
    # One age band, one gender, one category: three constant codes, so only units carry signal.
    rows = [("25-34", "F", "Bikes", f"s{i}", float(10 * q), float(q)) for i, q in enumerate([1, 2, 3, 4])]
    demo = spark.createDataFrame(
        rows, "age_band string, customer_gender string, product_category string, sub_category string, "
        "total_revenue double, total_quantity double"
    )
    got = {r.feature: r.coefficient for r in models.demographic_coefficients(demo).collect()}
    assert got == {"age_band_enc": 0.0, "gender_enc": 0.0, "product_category_enc": 0.0, "total_quantity": 10.0}
