"""Quality rules, the clean table, the exclusion audit and data-health profiles.

The scope list is tiny and fixed, so it is broadcast after a row-count check;
the fact table is never shuffled for it.  Profiles are single global
aggregates (partial aggregation on every task, one small merge) or grouped
aggregates whose map-side combine absorbs hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow import schema
from salesflow.functions import even_round, geo_flag, ratio, scrub_non_finite, sql_round, state_flag
from salesflow.operators.joins import bounded_broadcast

_IN_SCOPE = "_in_scope"


def scope_marker(scope: DataFrame) -> DataFrame:
    """Distinct in-scope sub-categories with a marker column, broadcast when small."""
    marker = scope.select("sub_category").where(F.col("sub_category").isNotNull()).distinct()
    return bounded_broadcast(marker.withColumn(_IN_SCOPE, F.lit(True)))


def with_scope_marker(df: DataFrame, scope: DataFrame) -> DataFrame:
    """Left-join the scope marker: `_in_scope` is true for in-scope rows, NULL otherwise."""
    return df.join(scope_marker(scope), "sub_category", "left")


def passes_rules(state: Column, revenue: Column, in_scope: Column) -> Column:
    """The four rules of the clean table: a state, no city as state, revenue > 0, in scope."""
    return (
        (state_flag(state) == F.lit(schema.STATE_PRESENT))
        & (geo_flag(state) == F.lit(schema.GEO_CLEAN))
        & F.coalesce(revenue > F.lit(0.0), F.lit(False))
        & F.coalesce(in_scope, F.lit(False))
    )


def sales_clean(staged: DataFrame, scope: DataFrame) -> DataFrame:
    """Staged rows with a real state, clean geography, revenue > 0 and an in-scope sub-category.

    The scope test is a broadcast left-semi join, so only left columns survive
    and repeated fact rows stay repeated.
    """
    kept = staged.where(
        (F.col("state_flag") == F.lit(schema.STATE_PRESENT))
        & (F.col("geo_flag") == F.lit(schema.GEO_CLEAN))
        & (F.col("revenue") > F.lit(0.0))
    )
    allowed = bounded_broadcast(scope.select("sub_category").distinct())
    return kept.join(allowed, "sub_category", "left_semi").select(*schema.FACT_COLUMNS)


def out_of_scope_rows(staged: DataFrame, scope: DataFrame) -> DataFrame:
    """Rows whose sub-category is known and not in scope (a NULL sub-category is not listed)."""
    allowed = bounded_broadcast(scope.select("sub_category").distinct())
    return (
        staged.where(F.col("sub_category").isNotNull())
        .join(allowed, "sub_category", "left_anti")
        .select(*schema.FACT_COLUMNS)
    )


def exclusion_reasons(staged: DataFrame, scope: DataFrame) -> DataFrame:
    """Rows caught by an audit rule, labelled with the first reason that applies.

    The rules are: no state, a city filed as state, zero revenue, and a known
    sub-category outside the scope.  Negative or NULL revenue is not an audit
    rule, so such rows can leave the clean table without being listed here.
    """
    marked = with_scope_marker(staged, scope)
    out_of_scope = F.col(_IN_SCOPE).isNull() & F.col("sub_category").isNotNull()
    no_state = F.col("state_flag") == F.lit(schema.STATE_MISSING)
    city = F.col("geo_flag") == F.lit(schema.GEO_CITY)
    zero = F.col("revenue") == F.lit(0.0)
    reason = (
        F.when(no_state, F.lit(schema.REASON_NO_STATE))
        .when(city, F.lit(schema.REASON_CITY))
        .when(zero, F.lit(schema.REASON_ZERO_REVENUE))
        .otherwise(F.lit(schema.REASON_OUT_OF_SCOPE))
    )
    return (
        marked.where(no_state | city | zero | out_of_scope)
        .withColumn("exclusion_reason", reason)
        .select(*schema.FACT_COLUMNS, "exclusion_reason")
    )


AUDIT_KEYS = ("state", "country", "sub_category", "geo_flag", "state_flag", "exclusion_reason")


def _audit_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("row_count"),
        sql_round(F.sum("revenue")).alias("revenue_affected"),
    ]


def dq_audit(reasons: DataFrame) -> DataFrame:
    """Rows and revenue caught per location, sub-category, flags and exclusion reason."""
    return reasons.groupBy(*AUDIT_KEYS).agg(*_audit_measures())


def dq_audit_by_month(reasons: DataFrame) -> DataFrame:
    """Rows and revenue caught per month and exclusion reason (NULL month for undated rows)."""
    return reasons.groupBy("year_month", "exclusion_reason").agg(*_audit_measures())


def row_reconciliation(staged: DataFrame, scope: DataFrame) -> DataFrame:
    """Staged, clean and excluded row counts with the exclusion rate, from one pass.

    Both counts come from a single aggregate over the staged rows, so the
    three figures always agree.  The rate is NULL on an empty table.
    """
    marked = with_scope_marker(staged.select("state", "revenue", "sub_category"), scope)
    counts = marked.agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(passes_rules(F.col("state"), F.col("revenue"), F.col(_IN_SCOPE))).alias("clean"),
    )
    excluded = F.col("staged") - F.col("clean")
    rate = sql_round(ratio(excluded, F.col("staged")) * F.lit(100.0))
    null_rate = F.lit(None).cast("double")
    return counts.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("stg_sales_raw").alias("table_name"),
                    F.col("staged").alias("row_count"),
                    null_rate.alias("exclusion_rate_pct"),
                ),
                F.struct(
                    F.lit("sales_clean").alias("table_name"),
                    F.col("clean").alias("row_count"),
                    null_rate.alias("exclusion_rate_pct"),
                ),
                F.struct(
                    F.lit("excluded_rows").alias("table_name"),
                    excluded.alias("row_count"),
                    rate.alias("exclusion_rate_pct"),
                ),
            )
        )
    )


def batch_reconciliation(feed: DataFrame, scope: DataFrame) -> DataFrame:
    """Staged, clean and excluded rows per staging batch, with the exclusion rate.

    Computed straight from the feed columns the rules need; a batch holding a
    large share of the rows is absorbed by map-side partial aggregation.
    """
    rows = with_scope_marker(feed.select("batch_id", "state", "revenue", "sub_category"), scope)
    clean = passes_rules(F.col("state"), scrub_non_finite("revenue"), F.col(_IN_SCOPE))
    per_batch = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.count_if(clean).alias("clean_rows")
    )
    excluded = F.col("staged_rows") - F.col("clean_rows")
    return per_batch.select(
        "batch_id",
        "staged_rows",
        "clean_rows",
        excluded.alias("excluded_rows"),
        sql_round(ratio(excluded, F.col("staged_rows")) * F.lit(100.0)).alias("exclusion_rate_pct"),
    )


def health_summary(staged: DataFrame) -> DataFrame:
    """One-row health audit: size, totals, margin, flag counts, ranges and domains."""
    revenue = F.coalesce(F.sum("revenue"), F.lit(0.0))
    profit = F.coalesce(F.sum("gross_profit"), F.lit(0.0))
    stats = staged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        revenue.alias("total_revenue"),
        profit.alias("total_gross_profit"),
        F.count_if(F.col("margin_pct").isNull()).alias("null_margin_rows"),
        F.count_if(F.col("geo_flag") != F.lit(schema.GEO_CLEAN)).alias("geo_issue_rows"),
        F.count_if(F.col("state_flag") == F.lit(schema.STATE_MISSING)).alias("null_state_rows"),
        F.count_if(F.col("revenue") == F.lit(0.0)).alias("zero_revenue_rows"),
        F.min("week_start_date").alias("min_week"),
        F.max("week_start_date").alias("max_week"),
        F.min("customer_age").alias("min_age"),
        F.max("customer_age").alias("max_age"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.sort_array(F.collect_set("product_category")).alias("product_categories"),
        F.count_distinct("sub_category").alias("sub_category_count"),
    )
    margin = F.when(
        F.col("total_revenue") > F.lit(0.0),
        F.col("total_gross_profit") / F.col("total_revenue") * F.lit(100.0),
    ).otherwise(F.lit(0.0))
    return stats.select(
        "total_rows",
        F.lit(len(schema.FACT_COLUMNS)).alias("total_columns"),
        "total_revenue",
        "total_gross_profit",
        margin.alias("overall_margin_pct"),
        "null_margin_rows",
        "geo_issue_rows",
        "null_state_rows",
        "zero_revenue_rows",
        "min_week",
        "max_week",
        "min_age",
        "max_age",
        "countries",
        "product_categories",
        "sub_category_count",
    )


# Measures in the order the null-rate report lists them.
NULL_RATE_ORDER = ("revenue", "cost", "quantity", "unit_price", "unit_cost")


def null_rates(staged: DataFrame, high_pct: float = 5.0) -> DataFrame:
    """Missing-value percentage of each measure, flagged above `high_pct`, from one pass."""
    rates = staged.agg(
        *[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in NULL_RATE_ORDER]
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), even_round(F.col(c) * F.lit(100.0)).alias("null_pct"))
                for c in NULL_RATE_ORDER
            ]
        )
    )
    return rates.select(rows).withColumn("high_null", F.col("null_pct") > F.lit(high_pct))


def _key_counts(staged: DataFrame) -> DataFrame:
    return staged.groupBy(*schema.BUSINESS_KEY).agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_keys(staged: DataFrame) -> DataFrame:
    """Rows beyond the first for each business key (NULL equals NULL), as one number."""
    return _key_counts(staged).agg(
        F.coalesce(F.sum(F.col("row_count") - F.lit(1)), F.lit(0)).cast("long").alias("duplicate_rows")
    )


def repeated_business_keys(staged: DataFrame) -> DataFrame:
    """Business keys held by two or more rows, with the row count and distinct revenues."""
    return (
        staged.groupBy(*schema.BUSINESS_KEY)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("revenue").alias("distinct_revenues"),
        )
        .where(F.col("row_count") >= F.lit(2))
    )


def approx_duplicate_keys(staged: DataFrame, lg_config_k: int = 18) -> DataFrame:
    """Estimate duplicate business keys with an HLL sketch instead of a shuffle on the key.

    Each task builds one DataSketches HLL sketch (2^lg_config_k buckets; relative
    error about 1.04 / sqrt(2^lg_config_k), 0.2% at the default) and only the
    sketches are merged.  The key is hashed together with a bit mask of its NULL
    parts, so `(NULL, 'a')` and `('a', NULL)` stay different keys while NULL still
    equals NULL.
    """
    null_mask = sum(
        (F.col(c).isNull().cast("int") * F.lit(1 << i) for i, c in enumerate(schema.BUSINESS_KEY)),
        F.lit(0),
    )
    key_hash = F.xxhash64(*[F.col(c) for c in schema.BUSINESS_KEY], null_mask)
    stats = staged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, lg_config_k)).alias("approx_distinct_keys"),
    )
    return stats.select(
        "total_rows",
        "approx_distinct_keys",
        F.greatest(F.col("total_rows") - F.col("approx_distinct_keys"), F.lit(0)).alias("approx_duplicate_rows"),
    )


def age_band_coverage(staged: DataFrame) -> DataFrame:
    """Rows per age band, the NULL band included."""
    return staged.groupBy("age_band").agg(F.count(F.lit(1)).alias("row_count"))


# Causes of rows that leave the clean table without an audit rule, in reporting order.
UNAUDITED_NEGATIVE = "negative revenue"
UNAUDITED_NULL_REVENUE = "missing revenue"
UNAUDITED_NULL_SUB_CATEGORY = "missing sub-category"


def audit_coverage(staged: DataFrame, scope: DataFrame) -> DataFrame:
    """Rows the clean table drops that no audit rule lists, by cause, with their revenue.

    The audit tests no state, a city as state, zero revenue and a known
    out-of-scope sub-category; a row failing the clean rules only through
    negative or missing revenue, or a missing sub-category, is in neither
    table.  One row per cause, all three always present.
    """
    marked = with_scope_marker(staged.select("state", "revenue", "sub_category", "state_flag", "geo_flag"), scope)
    audited = (
        (F.col("state_flag") == F.lit(schema.STATE_MISSING))
        | (F.col("geo_flag") == F.lit(schema.GEO_CITY))
        | F.coalesce(F.col("revenue") == F.lit(0.0), F.lit(False))
        | (F.col(_IN_SCOPE).isNull() & F.col("sub_category").isNotNull())
    )
    clean = passes_rules(F.col("state"), F.col("revenue"), F.col(_IN_SCOPE))
    missed = ~clean & ~audited
    causes = [
        (UNAUDITED_NEGATIVE, missed & (F.col("revenue") < F.lit(0.0))),
        (UNAUDITED_NULL_REVENUE, missed & F.col("revenue").isNull()),
        (UNAUDITED_NULL_SUB_CATEGORY, missed & (F.col("revenue") >= F.lit(0.0)) & F.col("sub_category").isNull()),
    ]
    stats = marked.agg(
        *[F.count_if(cond).alias(f"_n{i}") for i, (_, cond) in enumerate(causes)],
        *[F.sum(F.when(cond, F.col("revenue"))).alias(f"_r{i}") for i, (_, cond) in enumerate(causes)],
        F.count_if(missed).alias("_total"),
    )
    return stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("cause"),
                        F.col(f"_n{i}").alias("row_count"),
                        sql_round(F.col(f"_r{i}")).alias("revenue"),
                        F.col("_total").alias("unaudited_rows"),
                    )
                    for i, (name, _) in enumerate(causes)
                ]
            )
        )
    )


def batch_lateness(feed: DataFrame, late_after_days: int = 28) -> DataFrame:
    """Days from a row's week to its load, per staging batch: exact median, and rows later than `late_after_days`."""
    lag = F.datediff(F.col("loaded_at").cast("date"), F.col("week_start_date"))
    counted = feed.select("batch_id", "week_start_date", lag.alias("_lag")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count("week_start_date").alias("dated_rows"),
        F.median("_lag").alias("median_lag_days"),
        F.count_if(F.col("_lag") > late_after_days).alias("late_rows"),
    )
    return counted.withColumn("late_pct", sql_round(ratio("late_rows", "dated_rows") * 100))
