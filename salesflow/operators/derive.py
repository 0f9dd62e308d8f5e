"""Derivation of the 23-column staged fact table from the weekly feed.

Everything here is a narrow, row-wise projection: no shuffle, one codegen
stage, and the column list is fixed so Catalyst prunes unused inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow import schema
from salesflow.functions import (
    age_band,
    calendar_columns,
    even_round,
    geo_flag,
    ratio,
    scrub_non_finite,
    state_flag,
)


def sanitize_measures(df: DataFrame, measures=schema.MEASURE_COLUMNS) -> DataFrame:
    """Turn NaN, +Infinity and -Infinity in the measure columns into NULL.

    Runs before any arithmetic so one bad cell cannot poison a sum.  Every
    other column and every finite value, zeros and negatives included, is kept.
    """
    return df.withColumns({m: scrub_non_finite(m) for m in measures if m in df.columns})


def add_calendar(df: DataFrame, date_col: str = "week_start_date") -> DataFrame:
    """Add sale_year, sale_quarter, sale_month, month_name, year_month and week_num."""
    return df.withColumns(calendar_columns(date_col))


def calendar_dimensions(feed: DataFrame) -> DataFrame:
    """One row per distinct non-NULL week start date with its calendar columns."""
    weeks = feed.select("week_start_date").where(F.col("week_start_date").isNotNull()).distinct()
    return add_calendar(weeks)


def add_margins(df: DataFrame) -> DataFrame:
    """Add gross_profit = revenue - cost and margin_pct = gross_profit / revenue * 100.

    Nothing is filled with zero: a missing input gives a missing output.  The
    margin is NULL at zero revenue and rounded half to even at two places.
    """
    gross_profit = F.col("revenue") - F.col("cost")
    return df.withColumn("gross_profit", gross_profit).withColumn(
        "margin_pct", even_round(ratio("gross_profit", "revenue") * F.lit(100.0))
    )


def row_margins(feed: DataFrame) -> DataFrame:
    """Each feed row, scrubbed, with its gross profit and margin percentage."""
    cols = [
        "batch_id",
        "customer_gender",
        "customer_age",
        "product_category",
        "sub_category",
        "state",
        "country",
        "week_start_date",
        "revenue",
        "cost",
    ]
    scrubbed = sanitize_measures(feed.select(*cols), ("revenue", "cost"))
    return add_margins(scrubbed).select(*cols, "gross_profit", "margin_pct")


def age_bands(feed: DataFrame) -> DataFrame:
    """One row per distinct customer age with its band."""
    return feed.select("customer_age").distinct().withColumn("age_band", age_band("customer_age"))


def geo_flags(feed: DataFrame) -> DataFrame:
    """One row per distinct state value with its geography and presence flags."""
    return (
        feed.select("state")
        .distinct()
        .withColumns({"geo_flag": geo_flag("state"), "state_flag": state_flag("state")})
    )


def derive_fact(df: DataFrame) -> DataFrame:
    """Complete a frame holding the 7 key and 5 measure columns into the 23-column fact layout.

    Measures are scrubbed first; calendar, margin, age band and geography
    columns follow.  Extra input columns are dropped.
    """
    base = df.select(*schema.BUSINESS_KEY, *schema.MEASURE_COLUMNS)
    derived = add_margins(add_calendar(sanitize_measures(base))).withColumns(
        {
            "age_band": age_band("customer_age"),
            "geo_flag": geo_flag("state"),
            "state_flag": state_flag("state"),
        }
    )
    return derived.select(*schema.FACT_COLUMNS)


def staged_fact(feed: DataFrame) -> DataFrame:
    """The staged fact table: one row per feed row, repeats kept, 23 columns in order."""
    return derive_fact(feed)
