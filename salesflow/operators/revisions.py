"""How far late rows revise monthly revenue that was already published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import exact_parts, exact_value, ratio, scrub_non_finite, sum_parts
from salesflow.operators.derive import add_calendar
from salesflow.operators.joins import bounded_broadcast
from salesflow.operators.quality import passes_rules


def revision_log(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Clean revenue per month of sale and month of load, with what was published before and after.

    Revenue is published after each month of loads.  `revenue_before` is NULL
    on a month's first publication.  Totals are exact, so the last
    `revenue_after` of a month equals its revenue in the monthly trend.
    """
    allowed = bounded_broadcast(scope.select("sub_category").distinct())
    staged = add_calendar(feed.select("week_start_date", "loaded_at", "state", "sub_category", scrub_non_finite("revenue").alias("revenue")))
    clean = staged.where(passes_rules(F.col("state"), F.col("revenue"), F.lit(True))).join(allowed, "sub_category", "left_semi")
    load_month = F.substring(F.col("loaded_at").cast("string"), 1, 7).alias("load_month")
    added = clean.groupBy("year_month", load_month).agg(F.count(F.lit(1)).alias("rows_added"), exact_parts("revenue").alias("_added"))
    loads = Window.partitionBy("year_month").orderBy("load_month")

    def published(until: int) -> Column:
        return exact_value(sum_parts("_added", loads.rowsBetween(Window.unboundedPreceding, until)))

    revenue = added.select(
        "year_month",
        "load_month",
        "rows_added",
        exact_value("_added").alias("revenue_added"),
        published(-1).alias("revenue_before"),
        published(0).alias("revenue_after"),
    )
    return revenue.withColumn("change_pct", ratio("revenue_added", "revenue_before") * 100)


def latest_revenue(log: DataFrame) -> DataFrame:
    """Revenue of every month as last published, and the month of that load."""
    last = F.max_by(F.struct("load_month", "revenue_after"), "load_month")
    return log.groupBy("year_month").agg(last.alias("last")).select("year_month", "last.load_month", F.col("last.revenue_after").alias("revenue"))
