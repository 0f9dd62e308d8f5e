"""Hand-worked rows for the audit rules, number texts and models of a missing key. All rows are made up for the tests."""

from __future__ import annotations

import datetime

import pytest

from salesflow import schema
from salesflow.functions import numeric
from salesflow.operators import derive, models, quality

WEEK, LOADED = datetime.date(2015, 3, 2), datetime.datetime(2015, 3, 20)


def test_first_reason_that_applies(spark):
    cases = [
        ("Texas", "Helmets", 5.0, None),
        (None, "Helmets", 0.0, schema.REASON_NO_STATE),
        ("Chicago", "Bike Stands", 0.0, schema.REASON_CITY),
        ("Ohio", "Bike Stands", 0.0, schema.REASON_ZERO_REVENUE),
        ("Iowa", "Bike Stands", 5.0, schema.REASON_OUT_OF_SCOPE),
        ("Utah", None, 5.0, None),
        ("Maine", "Helmets", -1.0, None),
    ]
    rows = [
        {"batch_id": 1, "state": state, "sub_category": sub, "revenue": revenue, "week_start_date": WEEK, "loaded_at": LOADED}
        for state, sub, revenue, _ in cases
    ]
    staged = derive.staged_fact(spark.createDataFrame(rows, schema.WEEKLY_FEED_SCHEMA))
    found = quality.exclusion_reasons(staged, spark.createDataFrame([("Helmets",)], "sub_category string")).collect()
    assert {(r.state, r.exclusion_reason) for r in found} == {(state, why) for state, _, _, why in cases if why}


@pytest.mark.parametrize("ending", ["\u0085", " ", " "])
def test_unusual_line_ends_are_no_numbers(spark, ending):
    frame = spark.createDataFrame([(f"5{ending}",)], "cell string")
    row = frame.select(numeric.number_text_to_double("cell").alias("a"), numeric.whole_number_text_to_int("cell").alias("b")).first()
    assert row.a is None and row.b is None


def test_least_norm_does_not_depend_on_units():
    import numpy as np

    features = np.random.default_rng(2).random((200, 3)) * [1, 5, 1e9]
    centred = features - features.mean(axis=0)
    target = centred @ [2.0, -3.0, 4.0]
    found = models._least_norm(centred.T @ centred / 200, centred.T @ target / 200)
    assert found[2] == pytest.approx(4.0) and abs(found[1]) > 0.1
