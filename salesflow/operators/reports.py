"""Sales reports over the clean table.

Each report is one grouped aggregate (partial aggregation before the shuffle,
so a hot group is combined on the map side) followed, where needed, by window
functions over the already-aggregated rows.  Windows without a partition key
only ever run on report-sized inputs (one row per month or per sub-category),
never on the fact table.  Ratios are always ratios of sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import exact_sum, ratio, sql_round

MONTH_KEYS = ("year_month", "sale_year", "sale_quarter", "sale_month", "month_name")

STATE_FINANCIAL_KEYS = (
    "state",
    "country",
    "product_category",
    "sub_category",
    "sale_year",
    "sale_quarter",
    "sale_month",
    "month_name",
    "year_month",
)


def _pct(numerator, denominator):
    return sql_round(ratio(numerator, denominator) * F.lit(100.0))


def _margin():
    return _pct(F.sum("gross_profit"), F.sum("revenue")).alias("margin_pct")


def state_financials(clean: DataFrame) -> DataFrame:
    """Sums, margin and average unit figures per state, sub-category and month."""
    return clean.groupBy(*STATE_FINANCIAL_KEYS).agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("cost").alias("total_cost"),
        F.sum("gross_profit").alias("total_gross_profit"),
        F.sum("quantity").alias("total_quantity"),
        _margin(),
        sql_round(F.avg("unit_price")).alias("avg_unit_price"),
        sql_round(F.avg("unit_cost")).alias("avg_unit_cost"),
    )


def subcategory_scoreboard(clean: DataFrame) -> DataFrame:
    """Totals per sub-category with revenue ranks overall and within the product category."""
    totals = clean.groupBy("sub_category", "product_category").agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("cost").alias("total_cost"),
        F.sum("gross_profit").alias("total_gross_profit"),
        F.sum("quantity").alias("total_quantity"),
        _margin(),
        sql_round(ratio(F.sum("revenue"), F.sum("quantity"))).alias("revenue_per_unit"),
    )
    by_revenue = F.col("total_revenue").desc_nulls_last()
    return totals.withColumns(
        {
            "revenue_rank_overall": F.rank().over(Window.orderBy(by_revenue)),
            "revenue_rank_in_cat": F.rank().over(Window.partitionBy("product_category").orderBy(by_revenue)),
        }
    )


def monthly_sums(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue, gross profit and units per month (and per key), as doubles.

    The sums are exact (see `exact_sum`), so a month's figures, and the
    growth and rolling values rounded from them, do not depend on the order
    the rows were read or streamed in.  They are doubles before any ratio.
    """
    return clean.groupBy(*keys, *MONTH_KEYS).agg(
        exact_sum("revenue").alias("monthly_revenue"),
        exact_sum("gross_profit").alias("monthly_gross_profit"),
        exact_sum("quantity").alias("monthly_quantity"),
    )


def trend_from_sums(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Margin, prior month, growth and rolling mean over monthly sums (one row per month and key)."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("year_month").asc_nulls_last())
    revenue = F.col("monthly_revenue")
    prior = F.lag(revenue, 1).over(w)
    year_ago = F.lag(revenue, 12).over(w)
    return monthly.select(
        *keys,
        *MONTH_KEYS,
        "monthly_revenue",
        "monthly_gross_profit",
        "monthly_quantity",
        _pct(F.col("monthly_gross_profit"), revenue).alias("margin_pct"),
        prior.alias("prior_month_revenue"),
        _pct(revenue - prior, prior).alias("mom_growth_pct"),
        _pct(revenue - year_ago, year_ago).alias("yoy_growth_pct"),
        sql_round(F.avg(revenue).over(w.rowsBetween(-2, 0))).alias("rolling_3mo_avg"),
    )


def monthly_trend(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Monthly revenue, profit and units with margin, growth and a three-row rolling mean.

    Months are ordered by `year_month` with the undated month last; lags count
    rows, so a missing month shifts them.  With `keys`, every series is
    computed within its own key (for example one per country).
    """
    return trend_from_sums(monthly_sums(clean, keys), keys)


def monthly_trend_by_country(clean: DataFrame) -> DataFrame:
    """The monthly trend computed separately within every country's own series."""
    return monthly_trend(clean, keys=("country",))


def weekly_anomalies(clean: DataFrame, earlier_weeks: int = 8, fewest_weeks: int = 4, factor: int = 3) -> DataFrame:
    """Weeks whose revenue departs from the recent median of their country, state and sub-category.

    The median is over the nearest `earlier_weeks` weeks with rows; with fewer
    than `fewest_weeks` of them a week is not judged.  A week is `high` above
    `factor` times the median and `low` below the median over `factor`, both
    compared in exact decimals.
    """
    series = ["country", "state", "sub_category"]
    weekly = (
        clean.where(F.col("week_start_date").isNotNull())
        .groupBy(*series, "week_start_date")
        .agg(sql_round(exact_sum("revenue")).cast("decimal(28,2)").alias("_revenue"))
    )
    before = Window.partitionBy(*series).orderBy("week_start_date").rowsBetween(-earlier_weeks, -1)
    judged = weekly.withColumn("_before", F.array_sort(F.collect_list("_revenue").over(before))).where(
        F.size("_before") >= fewest_weeks
    )
    # Twice the median: the sum of the middle two values needs no further decimal place.
    weeks = F.size("_before")
    twice = F.get("_before", F.floor((weeks - 1) / 2).cast("int")) + F.get("_before", F.floor(weeks / 2).cast("int"))
    judged = judged.withColumn("_twice", twice)
    high = F.col("_revenue") * 2 > F.col("_twice") * factor
    low = F.col("_revenue") * (2 * factor) < F.col("_twice")
    revenue, median = F.col("_revenue").cast("double"), F.col("_twice").cast("double") / 2
    return judged.where(high | low).select(
        *series,
        "week_start_date",
        revenue.alias("weekly_revenue"),
        median.alias("trailing_median"),
        ratio(revenue, median).alias("ratio"),
        F.when(high, "high").otherwise("low").alias("direction"),
    )


def demographic_summary(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue by age band, gender, product category and sub-category."""
    return clean.groupBy(*keys, "age_band", "customer_gender", "product_category", "sub_category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("gross_profit").alias("total_gross_profit"),
        F.sum("quantity").alias("total_quantity"),
        _margin(),
        sql_round(F.avg("unit_price")).alias("avg_unit_price"),
        sql_round(ratio(F.sum("revenue"), F.sum("quantity"))).alias("revenue_per_unit"),
    )


def country_summary(clean: DataFrame) -> DataFrame:
    """Revenue by country and sub-category with each sub-category's share of its country."""
    groups = clean.groupBy("country", "product_category", "sub_category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("gross_profit").alias("total_gross_profit"),
        F.sum("quantity").alias("total_quantity"),
        _margin(),
        sql_round(ratio(F.sum("revenue"), F.sum("quantity"))).alias("revenue_per_unit"),
        sql_round(ratio(F.sum("revenue"), F.count(F.lit(1)))).alias("avg_transaction_value"),
    )
    country_total = F.sum("total_revenue").over(Window.partitionBy("country"))
    return groups.withColumn("pct_of_country_revenue", _pct(F.col("total_revenue"), country_total))


def kpi_summary(clean: DataFrame) -> DataFrame:
    """One row of headline figures: rows, revenue, profit, margin, units, price, distinct counts.

    Rows are first added up per combination of labels, so distinct labels are
    counted over those few rows.
    """
    labels = {"country": "countries", "state": "states", "sub_category": "sub_categories"}
    combined = clean.groupBy(*labels).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("unit_price").alias("prices"),
        *[F.sum(name).alias(name) for name in ("revenue", "gross_profit", "quantity", "unit_price")],
    )
    return combined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
        sql_round(F.sum("revenue")).alias("total_revenue"),
        sql_round(F.sum("gross_profit")).alias("total_gross_profit"),
        _pct(F.sum("gross_profit"), F.sum("revenue")).alias("overall_margin_pct"),
        sql_round(F.sum("quantity"), 0).alias("total_units"),
        sql_round(ratio(F.sum("unit_price"), F.sum("prices"))).alias("avg_unit_price"),
        *[F.count_distinct(label).alias(name) for label, name in labels.items()],
    )


# Product categories that get a column in the margin matrix, and the column names.
MATRIX_CATEGORIES = {
    "Accessories": "accessories_margin_pct",
    "Bikes": "bikes_margin_pct",
    "Clothing": "clothing_margin_pct",
}


def margin_matrix(clean: DataFrame, categories: dict[str, str] = MATRIX_CATEGORIES) -> DataFrame:
    """Country-by-category margin matrix, as conditional sums in one aggregate."""
    cells = []
    for category, name in categories.items():
        in_cat = F.col("product_category") == F.lit(category)
        cells.append(
            _pct(F.sum(F.when(in_cat, F.col("gross_profit"))), F.sum(F.when(in_cat, F.col("revenue")))).alias(name)
        )
    return clean.groupBy("country").agg(*cells)


def cohort_share(clean: DataFrame) -> DataFrame:
    """Revenue per age band and gender, and each gender's share of its band."""
    groups = clean.groupBy("age_band", "customer_gender").agg(F.sum("revenue").alias("total_revenue"))
    band = F.sum("total_revenue").over(Window.partitionBy("age_band"))
    return groups.withColumn("band_revenue", band).withColumn(
        "pct_of_band_revenue", _pct(F.col("total_revenue"), F.col("band_revenue"))
    )


def state_concentration(clean: DataFrame) -> DataFrame:
    """Each state's share and rank of its country's revenue, with the cumulative share."""
    groups = clean.groupBy("country", "state").agg(F.sum("revenue").alias("total_revenue"))
    in_country = Window.partitionBy("country")
    ranked = in_country.orderBy(F.col("total_revenue").desc_nulls_last())
    country_total = F.sum("total_revenue").over(in_country)
    # The default frame of an ordered window is RANGE ... CURRENT ROW, so ties count together.
    running = F.sum("total_revenue").over(ranked)
    return groups.select(
        "country",
        "state",
        "total_revenue",
        _pct(F.col("total_revenue"), country_total).alias("pct_of_country_revenue"),
        F.rank().over(ranked).alias("state_rank"),
        _pct(running, country_total).alias("cumulative_pct"),
    )


def report_consistency(clean: DataFrame) -> DataFrame:
    """Revenue total of every report against the clean table's, one row per report.

    Each report regroups the same rows, so its revenue adds up to the clean
    table's total; a gap means a report lost or repeated rows.  `consistent`
    allows for floating-point summation order (a relative 1e-9).
    """
    totals = {
        "state_financials": state_financials(clean).agg(F.sum("total_revenue")),
        "subcategory_scoreboard": subcategory_scoreboard(clean).agg(F.sum("total_revenue")),
        "monthly_trend": monthly_trend(clean).agg(F.sum("monthly_revenue")),
        "demographic_summary": demographic_summary(clean).agg(F.sum("total_revenue")),
        "country_summary": country_summary(clean).agg(F.sum("total_revenue")),
        "cohort_share": cohort_share(clean).agg(F.sum("total_revenue")),
        "state_concentration": state_concentration(clean).agg(F.sum("total_revenue")),
    }
    clean_total = clean.agg(F.sum("revenue").cast("double")).scalar()
    rows = None
    for name, total in totals.items():
        row = clean.sparkSession.range(1).select(
            F.lit(name).alias("report"), total.scalar().cast("double").alias("report_revenue")
        )
        rows = row if rows is None else rows.unionByName(row)
    diff = F.col("report_revenue") - F.col("clean_revenue")
    tolerance = F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(F.col("clean_revenue")))
    return rows.withColumn("clean_revenue", clean_total).select(
        "report",
        "report_revenue",
        "clean_revenue",
        diff.alias("difference"),
        F.coalesce(F.abs(diff) <= tolerance, F.col("report_revenue").isNull() & F.col("clean_revenue").isNull())
        .alias("consistent"),
    )


#: Sub-categories that are offered along with a bike.
BUNDLED = ("Helmets", "Fenders", "Bottles and Cages")
#: How many more of them a bundle offer is taken to sell with each bike.
BUNDLE_UPTAKE = 0.1


def cross_sell_targets(clean: DataFrame, bundled: Sequence[str] = BUNDLED, uptake: float = BUNDLE_UPTAKE) -> DataFrame:
    """Customer groups that buy bikes, ranked by the profit that `uptake` more accessories per bike would add.

    Only sales with units and a cost count.  A group that buys no accessories
    has no profit per accessory and comes last.
    """
    sold = clean.where((F.col("quantity") > 0) & F.col("cost").isNotNull())
    bike, accessory = F.col("product_category") == "Bikes", F.col("sub_category").isin(*bundled)
    sums = sold.where(bike | accessory).groupBy("country", "age_band", "customer_gender").agg(
        exact_sum(F.when(bike, F.col("quantity"))).alias("bike_units"),
        F.coalesce(exact_sum(F.when(accessory, F.col("quantity"))), F.lit(0.0)).alias("accessory_units"),
        *[exact_sum(F.when(accessory, F.col(name))).alias(f"_{name}") for name in ("revenue", "cost")],
    )
    profit = ratio(F.col("_revenue") - F.col("_cost"), "accessory_units")
    found = sums.where("bike_units is not null").select(
        "country",
        "age_band",
        "customer_gender",
        "bike_units",
        "accessory_units",
        ratio("accessory_units", "bike_units").alias("accessories_per_bike"),
        profit.alias("profit_per_accessory"),
        (uptake * F.col("bike_units") * profit).alias("extra_profit"),
    )
    return found.withColumn("profit_rank", F.rank().over(Window.orderBy(F.col("extra_profit").desc_nulls_last())))
