"""Why totals differ: between two countries' margins, two periods, and the feed and the received exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import exact_parts, exact_sum, exact_value, ratio, sql_round, sum_parts

GROUP = ("country", "state", "sub_category", "year_month")
#: What a slice of the surge report may fix, in the order that `fixed_by` names them.
SLICED_BY = ("country", "state", "sub_category", "age_band", "customer_gender")


def margin_gap_drivers(clean: DataFrame, base: str = "Germany") -> DataFrame:
    """Each country's margin gap to `base` split into product mix, price and cost, in percentage points.

    The mix effect prices the country's other shares at the base's margins; the
    price and cost effects then move to the country's own price and unit cost.
    They add up to the gap.  Rows without units or cost are left out, and there
    is no row if `base` sold nothing.
    """
    sold = clean.where((F.col("quantity") > 0) & F.col("country").isNotNull() & F.col("cost").isNotNull())
    sums = sold.groupBy("country", "sub_category").agg(*[exact_sum(c).alias(c) for c in ("revenue", "cost", "quantity")])
    rates = F.struct(
        (F.col("revenue") / F.sum("revenue").over(Window.partitionBy("country"))).alias("w"),
        (F.col("revenue") / F.col("quantity")).alias("p"),
        (F.col("cost") / F.col("quantity")).alias("u"),
    )
    # One row per country, with its rates by sub-category; the base's stand beside every country's.
    by_label = F.map_from_entries(F.collect_list(F.struct("sub_category", "rates"))).alias("own")
    countries = sums.withColumn("rates", rates).groupBy("country").agg(by_label)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_base = F.col("country") == base
    faced = countries.withColumn("base", F.first(F.when(is_base, F.col("own")), ignorenulls=True).over(whole)).where(~is_base & F.col("base").isNotNull())
    labels = F.explode(F.array_union(F.map_keys("own"), F.map_keys("base"))).alias("sub_category")
    pairs = faced.select("country", "own", "base", labels).select(
        "country",
        "sub_category",
        F.try_element_at("own", F.col("sub_category")).alias("own"),
        F.try_element_at("base", F.col("sub_category")).alias("base"),
    )
    w, p, u = (F.col(f"own.{name}") for name in "wpu")
    w0, p0, u0 = (F.col(f"base.{name}") for name in "wpu")
    one_sided = F.col("own").isNull() | F.col("base").isNull()
    mix = F.when(F.col("base").isNull(), w * (1 - u / p)).otherwise((F.coalesce(w, F.lit(0.0)) - w0) * (1 - u0 / p0))
    return pairs.select(
        "country",
        "sub_category",
        (F.coalesce(w, F.lit(0.0)) * 100).alias("share_pct"),
        (F.coalesce(w0, F.lit(0.0)) * 100).alias("base_share_pct"),
        (mix * 100).alias("mix_effect"),
        F.when(one_sided, 0.0).otherwise(w * (u0 / p0 - u0 / p) * 100).alias("price_effect"),
        F.when(one_sided, 0.0).otherwise(w * (u0 / p - u / p) * 100).alias("cost_effect"),
    )


def feed_reconciliation(exports: DataFrame, feed: DataFrame) -> DataFrame:
    """Rows and revenue of the exports and the feed side by side, per country, state, sub-category and month.

    Both sides are stacked and grouped once, so NULLs match NULLs and no group
    of either side is lost.
    """
    sides = {"export": exports, "feed": feed}
    stacked = [df.select(*GROUP, "revenue", F.lit(side).alias("side")) for side, df in sides.items()]
    found = stacked[0].unionByName(stacked[1]).groupBy(*GROUP).agg(
        *[F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in sides],
        *[F.coalesce(exact_sum(F.when(F.col("side") == side, F.col("revenue"))), F.lit(0.0)).alias(f"{side}_revenue") for side in sides],
    )
    return found.select(
        *found.columns,
        sql_round(F.col("feed_revenue") - F.col("export_revenue")).alias("revenue_difference"),
        F.when(F.col("feed_rows") == 0, "exports").when(F.col("export_rows") == 0, "feed").otherwise("both").alias("found_in"),
    )


def surge_drivers(clean: DataFrame, month: str) -> DataFrame:
    """Mean monthly revenue before and from `month` (`YYYY-MM`) for every slice of market, product and customer.

    Sales are first added up per full combination of attributes and month, so
    only those sums are copied to the 32 kinds of slice.  Rows without a month
    are left out.
    """
    after = F.col("year_month") >= month
    combined = clean.where("year_month is not null").groupBy(*SLICED_BY, "year_month").agg(exact_parts("revenue").alias("parts"))
    months = combined.groupBy("year_month").agg(sum_parts("parts").alias("parts"))
    sides = {"before": ~after, "after": after}

    def revenue(side: str) -> Column:
        return exact_value(sum_parts(f"{side}_parts"))

    def split(sums: DataFrame) -> DataFrame:
        return sums.withColumns({f"{side}_parts": F.when(is_side, F.col("parts")) for side, is_side in sides.items()})

    counts = [F.count_if(is_side).alias(f"{side}_months") for side, is_side in sides.items()]
    whole = split(months).agg(*counts, *[revenue(side).alias(f"{side}_total") for side in sides])
    slices = split(combined).cube(*SLICED_BY).agg(F.grouping_id().alias("free"), *[revenue(side).alias(side) for side in sides])
    last = len(SLICED_BY) - 1
    fixed = [F.when(F.col("free").bitwiseAND(1 << (last - k)) == 0, name) for k, name in enumerate(map(F.lit, SLICED_BY))]
    jump = ratio("after_total", "after_months") - ratio("before_total", "before_months")
    found = slices.join(F.broadcast(whole)).select(
        F.concat_ws(",", *fixed).alias("fixed_by"),
        *SLICED_BY,
        *[ratio(F.coalesce(side, F.lit(0.0)), f"{side}_months").alias(f"revenue_{side}") for side in sides],
        jump.alias("_whole"),
    )
    found = found.withColumn("jump", F.col("revenue_after") - F.col("revenue_before"))
    return found.withColumn("jump_share_pct", ratio("jump", "_whole") * 100).drop("_whole")
