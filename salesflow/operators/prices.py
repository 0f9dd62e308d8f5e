"""Sales whose price per unit lies far outside what their sub-category usually fetches in that country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions import exact_sum
from salesflow.operators.joins import bounded_broadcast

GROUP = ("country", "sub_category")
#: Quartiles may be off by one part in this many of a group's rows.
ACCURACY = 1000
#: Prices this many times the quartiles' distance outside them are outliers.
FENCE = 1.5


def priced_rows(clean: DataFrame) -> DataFrame:
    """Sales with units, and their price per unit."""
    return clean.where(F.col("quantity") > 0).withColumn("price", F.col("revenue") / F.col("quantity"))


def price_limits(priced: DataFrame) -> DataFrame:
    """Quartiles and limits of the price per country and sub-category (NULL is a value).

    The quartiles come from sketches of bounded size that tasks merge, so no
    group's prices are sorted in one place.  Each is a price of the group.
    """
    quartiles = F.percentile_approx("price", F.array(F.lit(0.25), F.lit(0.75)), F.lit(ACCURACY)).alias("q")
    found = priced.groupBy(*GROUP).agg(quartiles).select(*GROUP, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    reach = FENCE * (F.col("q3") - F.col("q1"))
    return found.withColumns({"low_limit": F.col("q1") - reach, "high_limit": F.col("q3") + reach})


def with_limits(priced: DataFrame, limits: DataFrame) -> DataFrame:
    """Each sale beside the limits of its group."""
    named = limits.withColumnsRenamed({name: f"_{name}" for name in GROUP})
    same = F.col("country").eqNullSafe(F.col("_country")) & F.col("sub_category").eqNullSafe(F.col("_sub_category"))
    return priced.join(bounded_broadcast(named), same).drop(*[f"_{name}" for name in GROUP])


def is_outlier() -> Column:
    return (F.col("price") < F.col("low_limit")) | (F.col("price") > F.col("high_limit"))


def price_outliers(limited: DataFrame) -> DataFrame:
    """Per country and sub-category: quartiles, limits, and the rows and revenue beyond them."""
    return limited.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.first(name).alias(name) for name in ("q1", "q3", "low_limit", "high_limit")],
        F.count_if(F.col("price") < F.col("low_limit")).alias("low_rows"),
        F.count_if(F.col("price") > F.col("high_limit")).alias("high_rows"),
        F.coalesce(exact_sum(F.when(is_outlier(), F.col("revenue"))), F.lit(0.0)).alias("outlier_revenue"),
    )
