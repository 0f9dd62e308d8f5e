"""Jobs that write tables and files: outputs, idempotent re-runs and round trips."""

from __future__ import annotations

import glob
import os

import pytest

from salesflow import queries, session
from tests.compare import rows

JOB_QUERIES = ["staging_refresh", "publish_reports", "fit_models", "full_refresh", "fact_csv_roundtrip"]


def _out(spark, job):
    path = session.job_dir(spark, job)
    return path[len("file:"):] if path.startswith("file:") else path


def test_publish_writes_every_output_and_reruns_identically(spark, sf0001):
    first = rows(queries.publish_reports(spark, sf0001).toPandas())
    out = _out(spark, "publish_reports")
    for part in ["stg_sales_raw", "sales_clean", "row_reconciliation", "kpi_summary",
                 "exports/state_financials", "exports/subcategory_scoreboard", "exports/monthly_trend",
                 "exports/demographic_summary", "models/trend_model", "models/demographic_coefficients"]:
        assert glob.glob(os.path.join(out, part, "part-*")), part
    for view in ["vw_state_financials", "vw_subcategory_scoreboard", "vw_monthly_trend",
                 "vw_demographic_summary", "vw_country_summary", "vw_dq_audit"]:
        assert spark.catalog.tableExists(view)
    second = rows(queries.publish_reports(spark, sf0001).toPandas())
    assert first == second
    staged = spark.read.parquet(os.path.join(out, "stg_sales_raw")).count()
    assert staged == spark.read.parquet(os.path.join(sf0001, "weekly_segments.parquet")).count()


def test_exported_trend_file_ends_with_summary(spark, sf0001):
    queries.fit_models(spark, sf0001)
    files = glob.glob(os.path.join(_out(spark, "fit_models"), "trend_model", "part-*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith("year_month,sale_year")
    assert lines[-1].startswith("MODEL_SUMMARY")


def test_csv_roundtrip_twice_gives_same_rows(spark, odd):
    from salesflow.plans import publish

    once = queries.fact_csv_roundtrip(spark, odd)
    twice = publish.fact_csv_roundtrip(spark, once, session.new_run_dir(spark, "twice"))
    assert rows(once.toPandas()) == rows(twice.toPandas())


def test_staging_refresh_twice_never_doubles(spark, sf0001):
    n1 = queries.staging_refresh(spark, sf0001).count()
    n2 = queries.staging_refresh(spark, sf0001).count()
    assert n1 == n2 == spark.read.parquet(os.path.join(sf0001, "weekly_segments.parquet")).count()
