"""Runnable queries: each takes a Spark session and the folder holding the input tables.

These are the entry points a scheduler calls.  Each reads only the tables it
needs from the folder and composes the operators of `salesflow.operators`;
jobs with side outputs write them under `salesflow.session.output_root`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import copies as exact_copies
from salesflow.operators import derive, forecasts, gaps, labels, models, prices, quality, reports, reshape
from salesflow.plans import ingest, publish
from salesflow.session import checkpointed, job_dir, new_run_dir
from salesflow.sources import sheets as sheet_source
from salesflow.sources import tables, wide_csv


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return derive.staged_fact(tables.weekly_segments(spark, folder))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sales_clean(_staged(spark, folder), tables.scope_subcategories(spark, folder))


def _reasons(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exclusion_reasons(_staged(spark, folder), tables.scope_subcategories(spark, folder))


# Derivation ---------------------------------------------------------------


def sanitize_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly feed with NaN and infinite measures turned into NULL."""
    return derive.sanitize_measures(tables.weekly_segments(spark, folder))


def calendar_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar columns of every distinct week in the feed."""
    return derive.calendar_dimensions(tables.weekly_segments(spark, folder))


def row_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Gross profit and margin of every feed row."""
    return derive.row_margins(tables.weekly_segments(spark, folder))


def age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Band of every distinct customer age in the feed."""
    return derive.age_bands(tables.weekly_segments(spark, folder))


def geo_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Geography flags of every distinct state value in the feed."""
    return derive.geo_flags(tables.weekly_segments(spark, folder))


def staged_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The 23-column staged fact table built from the weekly feed."""
    return _staged(spark, folder)


# Quality ------------------------------------------------------------------


def sales_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table, the staged rows that pass every quality rule, and return it."""
    return publish.write_table(_clean(spark, folder), job_dir(spark, "sales_clean"))


def out_of_scope_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose known sub-category is not in scope."""
    return quality.out_of_scope_rows(_staged(spark, folder), tables.scope_subcategories(spark, folder))


def exclusion_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows caught by an audit rule, with the first reason."""
    return _reasons(spark, folder)


def dq_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and revenue caught per location, sub-category, flags and reason."""
    return quality.dq_audit(_reasons(spark, folder))


def dq_audit_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and revenue caught per month and reason."""
    return quality.dq_audit_by_month(_reasons(spark, folder))


def row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Staged, clean and excluded row counts with the exclusion rate."""
    return quality.row_reconciliation(_staged(spark, folder), tables.scope_subcategories(spark, folder))


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Staged, clean and excluded rows per staging batch."""
    return quality.batch_reconciliation(
        tables.weekly_segments(spark, folder), tables.scope_subcategories(spark, folder)
    )


def health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row health audit of the staged fact table."""
    return quality.health_summary(_staged(spark, folder))


def null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value percentage of each measure."""
    return quality.null_rates(_staged(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Number of staged rows repeating an earlier row's business key."""
    return quality.duplicate_keys(_staged(spark, folder))


def repeated_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys held by more than one staged row."""
    return quality.repeated_business_keys(_staged(spark, folder))


def approx_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based estimate of repeated business keys."""
    return quality.approx_duplicate_keys(_staged(spark, folder))


def split_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels written in several ways, with the commonest form."""
    return labels.split_labels(_staged(spark, folder))


def batch_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How long after their week the rows of each staging batch were loaded."""
    return quality.batch_lateness(tables.weekly_segments(spark, folder))


def age_band_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows per age band."""
    return quality.age_band_coverage(_staged(spark, folder))


# Reports ------------------------------------------------------------------


def state_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Financials per state, sub-category and month."""
    return reports.state_financials(_clean(spark, folder))


def subcategory_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-category revenue ranking."""
    return reports.subcategory_scoreboard(_clean(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue trend with growth and rolling mean."""
    return reports.monthly_trend(_clean(spark, folder))


def monthly_trend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue trend within each country."""
    return reports.monthly_trend_by_country(_clean(spark, folder))


def margin_gap_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's margin gap to Germany, split into product mix, price and cost."""
    return gaps.margin_gap_drivers(_clean(spark, folder), "Germany").withColumnRenamed("base_share_pct", "germany_share_pct")


def surge_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What drove the revenue jump of August 2015, for every slice of market, product and customer."""
    return gaps.surge_drivers(_clean(spark, folder), "2015-08")


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales with an outlying price per unit; return their number and revenue per country and sub-category."""
    priced = prices.priced_rows(_clean(spark, folder))
    limited = prices.with_limits(priced, checkpointed(prices.price_limits(priced)))
    publish.write_table(limited.where(prices.is_outlier()), f"{job_dir(spark, 'price_outliers')}/sales")
    return prices.price_outliers(limited)


def cross_sell_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Customer groups ranked by the profit of selling accessories along with bikes."""
    return reports.cross_sell_targets(_clean(spark, folder))


def weekly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks whose revenue departs sharply from their series' recent median."""
    return reports.weekly_anomalies(_clean(spark, folder))


def demographic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by age band, gender, category and sub-category."""
    return reports.demographic_summary(_clean(spark, folder))


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by country and sub-category with shares of the country."""
    return reports.country_summary(_clean(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the clean table."""
    return reports.kpi_summary(_clean(spark, folder))


def margin_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Country-by-category margin matrix."""
    return reports.margin_matrix(_clean(spark, folder))


def cohort_share(spark: SparkSession, folder: str) -> DataFrame:
    """Gender shares of each age band's revenue."""
    return reports.cohort_share(_clean(spark, folder))


def state_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """State shares and ranks within each country."""
    return reports.state_concentration(_clean(spark, folder))


# Wide exports ---------------------------------------------------------------


def _sheet_inputs(spark: SparkSession, folder: str):
    return tables.sheets(spark, folder), tables.sheet_lines(spark, folder)


def _stages(
    spark: SparkSession, folder: str, keep_null_keys: bool = False, reuse: bool = True
) -> ingest.SheetStages:
    return ingest.sheet_stages(*_sheet_inputs(spark, folder), keep_null_keys=keep_null_keys, reuse=reuse)


def wide_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and cells of the raw CSV exports."""
    return wide_csv.split_files(tables.read_table(spark, folder, "csv_exports"))


def validate_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Reader and missing dimension columns of every export file."""
    return sheet_source.validate_sheets(*_sheet_inputs(spark, folder))


def rejected_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine list of export files that cannot be ingested, and return it."""
    sheets, lines = _sheet_inputs(spark, folder)
    rejected = sheet_source.rejected_sheets(sheets, sheet_source.validate_sheets(sheets, lines))
    return publish.write_table(rejected, f"{job_dir(spark, 'ingest_sheets')}/quarantine")


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of accepted exports with dimensions and week cells by label."""
    sheets, lines = _sheet_inputs(spark, folder)
    return sheet_source.promote_header(lines, sheet_source.validate_sheets(sheets, lines))


def unpivot_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric week cells of the accepted exports, one row each."""
    return _stages(spark, folder, reuse=False).cells


def parse_week_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen date format per export and the date of each week label."""
    return _stages(spark, folder, reuse=False).labels


def pivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Export cells pivoted to one row per file and business key."""
    return _stages(spark, folder).pivoted


def pivot_keep_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Export cells pivoted with blank key parts kept."""
    return _stages(spark, folder, keep_null_keys=True).pivoted


def parse_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct age texts of the pivoted exports read as whole numbers."""
    return reshape.parse_ages(_stages(spark, folder).pivoted)


def missing_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Expected measures absent from each accepted export."""
    st = _stages(spark, folder)
    return reshape.missing_measures(st.validated, st.cells)


def reshape_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells read, kept, dropped, undated and rows produced per accepted export."""
    st = _stages(spark, folder)
    lines = tables.sheet_lines(spark, folder)
    return reshape.reshape_counts(lines, st.validated, st.cells, st.labels, st.pivoted)


def reshape_revenue_check(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue kept and lost by the reshape per accepted export."""
    st = _stages(spark, folder)
    return reshape.reshape_revenue_check(st.validated, st.cells, st.pivoted)


def ingest_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job over every export and return the fact table it wrote."""
    sheets, lines = _sheet_inputs(spark, folder)
    return ingest.run_ingest(spark, sheets, lines, job_dir(spark, "ingest_sheets"))


def recover_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest exports refused only for misspelt column names, and show the rows and revenue regained."""
    return ingest.recover_sheets(*_sheet_inputs(spark, folder), job_dir(spark, "recover_sheets"))


def _received_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of both upload tables, each with its bytes."""
    uploads = [tables.read_table(spark, folder, name) for name in ("csv_exports", "workbook_exports")]
    columns = (F.col("file_id").alias("sheet_id"), "file_name", F.col("content").cast("binary").alias("content"))
    return uploads[0].select(*columns).unionByName(uploads[1].select(*columns))


def ingest_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Open the received CSV files and workbooks, ingest them, and return the fact table written."""
    return ingest.ingest_files(spark, _received_files(spark, folder), job_dir(spark, "ingest_export_files"))


def repeated_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export files that repeat an earlier file, and the revenue that they make count again."""
    st = _stages(spark, folder)
    copies = exact_copies.repeated_exports(*_sheet_inputs(spark, folder), st.validated)
    revenue = reshape.reshape_revenue_check(st.validated, st.cells, st.pivoted)
    return copies.join(revenue.select("sheet_id", F.col("revenue_pivoted").alias("revenue_repeated")), "sheet_id")


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and rows of the feed and of the received exports, side by side."""
    return gaps.feed_reconciliation(ingest_sheets(spark, folder), _staged(spark, folder))


def misspelt_scope_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-categories that the scope filter drops only for a typing error, over the feed and all exports."""
    scope = tables.scope_subcategories(spark, folder)
    columns = ("state", "sub_category", "revenue")
    facts = [source(spark, folder).select(*columns) for source in (staged_fact, ingest_sheets, ingest_export_files)]
    rows = facts[0].unionByName(facts[1]).unionByName(facts[2])
    return labels.misspelt_scope_labels(rows.where(quality.passes_rules(F.col("state"), F.col("revenue"), F.lit(True))), scope)


def sheet_dq_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Exclusion audit of the export fact rows with blank key parts kept."""
    fact = reshape.sheet_fact(_stages(spark, folder, keep_null_keys=True).pivoted)
    return quality.dq_audit(quality.exclusion_reasons(fact, tables.scope_subcategories(spark, folder)))


# Models -------------------------------------------------------------------


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(_clean(spark, folder))


def _demographic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.demographic_summary(_clean(spark, folder))


def trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line through monthly clean revenue, fitted value and residual per month."""
    return models.trend_fit(_monthly(spark, folder))


def trend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the monthly revenue trend line."""
    return models.trend_summary(_monthly(spark, folder))


def trend_break_test(spark: SparkSession, folder: str) -> DataFrame:
    """Whether monthly revenue changed course in August 2015."""
    return models.trend_break_test(_monthly(spark, folder), "2015-08")


def forecast_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return six months of forecast revenue per country and sub-category."""
    found = forecasts.forecast_revenue(_clean(spark, folder), "2015-08")
    return publish.write_csv_table(found, job_dir(spark, "forecast_revenue"))


def trend_export(spark: SparkSession, folder: str) -> DataFrame:
    """The trend model file, written with a header and its summary row last."""
    monthly = _monthly(spark, folder)
    return publish.write_trend_file(
        models.trend_fit(monthly), models.trend_summary(monthly), new_run_dir(spark, "trend_export")
    )


def trend_chart_data(spark: SparkSession, folder: str) -> DataFrame:
    """Chart-ready monthly series of the trend model."""
    return models.trend_chart_data(_monthly(spark, folder))


def label_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal codes of the demographic model's categorical inputs."""
    return models.label_encoding(models.model_rows(_demographic(spark, folder)))


def demographic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Demographic revenue model coefficients, written as a file with a header."""
    coefficients = models.demographic_coefficients(_demographic(spark, folder))
    return publish.write_coefficient_file(coefficients, new_run_dir(spark, "demographic_coefficients"))


def coefficient_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """How certain each demographic model coefficient is."""
    return models.coefficient_intervals(_demographic(spark, folder))


def coefficient_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Direction of each demographic model coefficient."""
    return models.coefficient_direction(models.demographic_coefficients(_demographic(spark, folder)))


def subcategory_trend_fits(spark: SparkSession, folder: str) -> DataFrame:
    """A monthly revenue trend line per sub-category."""
    return models.series_fits(_clean(spark, folder), "sub_category")


def demographic_fit_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The demographic revenue model fitted separately per country."""
    demographic = reports.demographic_summary(_clean(spark, folder), keys=("country",))
    return models.demographic_coefficients(demographic, keys=("country",))


# Jobs ---------------------------------------------------------------------


def staging_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the staging table from the weekly feed and return it."""
    return publish.refresh_staging(_staged(spark, folder), job_dir(spark, "staging_refresh"))


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the feed, write the clean table, reports, reconciliation, KPIs and models."""
    return publish.publish_reports(
        spark, _staged(spark, folder), tables.scope_subcategories(spark, folder), job_dir(spark, "publish_reports")
    )


def publish_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish monthly revenue after every month of loads, and return the log of revisions."""
    feed, scope = tables.weekly_segments(spark, folder), tables.scope_subcategories(spark, folder)
    return publish.publish_revisions(feed, scope, job_dir(spark, "publish_revisions"))


def fit_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both models from the clean reports and write the model tables."""
    clean = _clean(spark, folder)
    return publish.fit_models(
        reports.monthly_trend(clean), reports.demographic_summary(clean), job_dir(spark, "fit_models")
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every export, then stage, clean, report and model it; return the monthly trend."""
    out = job_dir(spark, "full_refresh")
    sheets, lines = _sheet_inputs(spark, folder)
    fact = ingest.run_ingest(spark, sheets, lines, f"{out}/ingest")
    clean = publish.publish_reports(spark, fact, tables.scope_subcategories(spark, folder), f"{out}/publish")
    return reports.monthly_trend(clean)


def fact_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The staged fact table after a CSV write and read with its declared schema."""
    return publish.fact_csv_roundtrip(spark, _staged(spark, folder), new_run_dir(spark, "fact_csv_roundtrip"))


# Cross-checks ---------------------------------------------------------------


def report_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Every report's revenue total against the clean table's total."""
    return reports.report_consistency(checkpointed(_clean(spark, folder)))


def audit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows dropped from the clean table that no audit rule lists, by cause."""
    return quality.audit_coverage(_staged(spark, folder), tables.scope_subcategories(spark, folder))
