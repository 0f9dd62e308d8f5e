"""The sketch-based duplicate estimate against the exact count."""

from __future__ import annotations

import pytest

from salesflow import schema
from salesflow.operators import derive, quality
from salesflow.sources import tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_keys_within_two_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    staged = derive.staged_fact(tables.weekly_segments(spark, path))
    exact_keys = staged.select(*schema.BUSINESS_KEY).distinct().count()
    got = quality.approx_duplicate_keys(staged).collect()[0]
    assert got.total_rows == staged.count()
    assert abs(got.approx_distinct_keys - exact_keys) <= 0.02 * exact_keys
    assert got.approx_duplicate_rows == max(got.total_rows - got.approx_distinct_keys, 0)


def test_keys_differing_only_in_null_position_stay_apart(spark):
    rows = [("F", 30, "a", None, "s", "c", None), ("F", 30, None, "a", "s", "c", None)]
    fact = spark.createDataFrame(rows, "customer_gender string, customer_age int, product_category string, "
                                 "sub_category string, state string, country string, week_start_date date")
    got = quality.approx_duplicate_keys(fact).collect()[0]
    assert (got.total_rows, got.approx_distinct_keys, got.approx_duplicate_rows) == (2, 2, 0)
