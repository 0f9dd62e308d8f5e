"""Publishing jobs: stage the weekly feed, build the clean table, export reports, fit models.

Each job writes under one output folder given by the caller and replaces
whatever an earlier run left there, so a re-run on the same input leaves the
same content.  Tables that several steps read (the staging and clean tables)
are written once and read back, which also cuts the lineage.  Report files
are small (one row per month, sub-category or segment), so each is written
as one sorted CSV file; the fact tables are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow import schema
from salesflow.operators import derive, models, quality, reports, revisions
from salesflow.plans.steps import run_together
from salesflow.session import checkpointed


#: CSV files have a header and keep text as it is, outer white space included.
CSV_TEXT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


#: Rows in one CSV file of the fact table, about 200 MB.
FACT_FILE_ROWS = 1_000_000


def write_trend_file(fit: DataFrame, summary: DataFrame, out_dir: str) -> DataFrame:
    """Write the trend model file (months in order, summary row last) and return its rows."""
    rows = models.trend_export(fit, summary)
    path = f"{out_dir.rstrip('/')}/trend_model"
    (
        rows.repartition(1)
        .sortWithinPartitions("_order")
        .drop("_order")
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )
    # Empty texts are values here, not missing ones: read them back as empty strings.
    return (
        rows.sparkSession.read.schema(rows.drop("_order").schema)
        .option("header", True)
        .option("nullValue", "\u0000")
        .csv(path)
    )


def write_coefficient_file(coefficients: DataFrame, out_dir: str) -> DataFrame:
    """Write the coefficient table ordered by magnitude, then feature, and return it."""
    path = f"{out_dir.rstrip('/')}/demographic_coefficients"
    (
        coefficients.repartition(1)
        .sortWithinPartitions(F.col("abs_coef").desc(), F.col("feature"))
        .write.mode("overwrite")
        .options(**CSV_TEXT)
        .csv(path)
    )
    return coefficients.sparkSession.read.schema(coefficients.schema).option("header", True).csv(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table, replacing what an earlier run wrote there, and return it as written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv_table(df: DataFrame, path: str) -> DataFrame:
    """Write report rows as CSV files with a header, replacing an earlier run's, and return them as written."""
    df.write.mode("overwrite").options(**CSV_TEXT).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**CSV_TEXT).csv(path)


def _export(df: DataFrame, path: str, order: list) -> None:
    df.orderBy(*order).write.mode("overwrite").options(**CSV_TEXT).csv(path)


def refresh_staging(staged: DataFrame, out_dir: str) -> DataFrame:
    """Replace the staging table `stg_sales_raw` with `staged` and return the table as written."""
    return write_table(staged.select(*schema.FACT_COLUMNS), f"{out_dir.rstrip('/')}/stg_sales_raw")


def report_orders() -> dict[str, list]:
    """Sort order of each exported report."""
    return {
        "state_financials": [
            F.col("country").asc_nulls_last(),
            F.col("state").asc_nulls_last(),
            F.col("year_month").asc_nulls_last(),
            F.col("sub_category").asc_nulls_last(),
        ],
        "subcategory_scoreboard": [F.col("revenue_rank_overall").asc(), F.col("sub_category").asc_nulls_last()],
        "monthly_trend": [F.col("year_month").asc_nulls_last()],
        "demographic_summary": [
            F.col("age_band").asc_nulls_last(),
            F.col("customer_gender").asc_nulls_last(),
            F.col("total_revenue").desc_nulls_last(),
        ],
    }


def fit_models(monthly: DataFrame, demographic: DataFrame, out_dir: str) -> DataFrame:
    """Fit both models, write the trend file, its summary and the coefficient file; return the trend fit."""
    out = out_dir.rstrip("/")
    monthly = checkpointed(monthly)

    def trend() -> DataFrame:
        fit = write_table(models.trend_fit(monthly), f"{out}/work/trend_fit")
        summary = write_table(models.trend_summary(monthly), f"{out}/trend_summary")
        write_trend_file(fit, summary, out)
        return fit

    results = run_together(
        {"trend": trend, "demographic": lambda: write_coefficient_file(models.demographic_coefficients(demographic), out)}
    )
    return results["trend"]


def _write_small_csv(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def publish_reports(spark: SparkSession, staged: DataFrame, scope: DataFrame, out_dir: str) -> DataFrame:
    """Stage, clean, reconcile, export the four reports, register the six views and fit both models.

    The staging and clean tables are written first; every later step reads
    the written clean table, so the exports, the reconciliation, the KPIs and
    the model fit run together.  Returns the clean table as written.  Any
    failing step raises; nothing is skipped with a warning.
    """
    out = out_dir.rstrip("/")
    stg = refresh_staging(staged, out)
    clean = write_table(quality.sales_clean(stg, scope), f"{out}/sales_clean")

    views = {
        "vw_state_financials": reports.state_financials(clean),
        "vw_subcategory_scoreboard": reports.subcategory_scoreboard(clean),
        "vw_monthly_trend": reports.monthly_trend(clean),
        "vw_demographic_summary": reports.demographic_summary(clean),
        "vw_country_summary": reports.country_summary(clean),
        "vw_dq_audit": quality.dq_audit(quality.exclusion_reasons(stg, scope)),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)

    steps = {
        "row_reconciliation": lambda: _write_small_csv(
            quality.row_reconciliation(stg, scope), f"{out}/row_reconciliation"
        ),
        "kpi_summary": lambda: _write_small_csv(reports.kpi_summary(clean), f"{out}/kpi_summary"),
        "models": lambda: fit_models(views["vw_monthly_trend"], views["vw_demographic_summary"], f"{out}/models"),
    }
    for report, order in report_orders().items():
        steps[f"export_{report}"] = (
            lambda report=report, order=order: _export(views[f"vw_{report}"], f"{out}/exports/{report}", order)
        )
    run_together(steps)
    return clean


def write_fact_csv(fact: DataFrame, path: str) -> None:
    """Write fact rows as CSV with one header line, text kept exactly (no white-space trimming).

    An empty text is written like a missing one, so it reads back as NULL.
    Texts may hold line breaks, so one task reads a whole file; files are
    therefore kept to `FACT_FILE_ROWS` rows.
    """
    (
        fact.write.mode("overwrite")
        .options(**CSV_TEXT)
        .option("emptyValue", "")
        .option("maxRecordsPerFile", FACT_FILE_ROWS)
        .csv(path)
    )


def read_fact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact CSV folder with the declared 23-column schema; non-finite measures become NULL."""
    raw = (
        spark.read.schema(schema.FACT_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return derive.sanitize_measures(raw)


def fact_csv_roundtrip(spark: SparkSession, fact: DataFrame, out_dir: str) -> DataFrame:
    """Write fact rows as a headed CSV folder and read them back with their schema."""
    path = f"{out_dir.rstrip('/')}/fact_csv"
    write_fact_csv(fact.select(*schema.FACT_COLUMNS), path)
    return read_fact_csv(spark, path)


def publish_revisions(feed: DataFrame, scope: DataFrame, out_dir: str) -> DataFrame:
    """Write the log of how late rows revised published months, and each month's latest revenue; return the log."""
    out = out_dir.rstrip("/")
    log = write_table(revisions.revision_log(feed, scope), f"{out}/revision_log")
    write_table(revisions.latest_revenue(log), f"{out}/monthly_revenue")
    return log
