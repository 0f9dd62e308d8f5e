"""Least-squares revenue models, fitted from sufficient statistics that Spark aggregates.

Trend model: monthly revenue on month number, one line per series.  The
series are report-sized (one row per month), so the fit uses window
aggregates partitioned by the series key: `covar_pop / var_pop` gives the
slope, a second aggregate the residual statistics.  The slope's p-value is
the Student t tail, evaluated by the regularized incomplete beta function of
the Commons Math library that ships with Spark.

Demographic model: segment revenue on four encoded features.  Spark
aggregates means and population covariances per model; only that 4x4 system
per model leaves the aggregate, and a small pandas function solves it with
the pseudo-inverse, which gives the minimum-norm solution on collinear
input.  Predictions and scores are computed back on Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions import even_round, ratio
from salesflow.operators.joins import bounded_broadcast, fits_broadcast
from salesflow.session import checkpointed

# Labels of the trend summary.
SIGNIFICANT = "SIGNIFICANT (p < 0.05)"
NOT_SIGNIFICANT = "NOT significant (p >= 0.05)"
STRONG_FIT = "Strong fit (R² > 0.7)"
MODERATE_FIT = "Moderate fit (R² 0.4-0.7)"
WEAK_FIT = "Weak fit (R² < 0.4)"

# Demographic model inputs, in the order they are reported.
ENCODED_FEATURES = ("age_band", "customer_gender", "product_category")
MODEL_FEATURES = ("age_band_enc", "gender_enc", "product_category_enc", "total_quantity")
_ENCODED_NAME = {"age_band": "age_band_enc", "customer_gender": "gender_enc", "product_category": "product_category_enc"}


# Trend model ------------------------------------------------------------------


def fit_line(
    series: DataFrame,
    y: str,
    keys: Sequence[str] = (),
    order_by: str = "year_month",
) -> DataFrame:
    """Number each series' rows 1..n in `order_by` order (NULL last) and fit y on that number.

    Adds `month_index`, `_slope`, `_intercept` and the unrounded prediction
    `_pred`.  A one-row series gets slope 0 and its value as intercept.
    """
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy(F.col(order_by).asc_nulls_last())
    whole = Window.partitionBy(*keys)
    indexed = series.withColumn("month_index", F.row_number().over(ordered))
    x = F.col("month_index").cast("double")
    slope = F.coalesce(F.covar_pop(F.col(y), x).over(whole) / F.var_pop(x).over(whole), F.lit(0.0))
    with_slope = indexed.withColumn("_slope", F.when(F.var_pop(x).over(whole) > 0, slope).otherwise(F.lit(0.0)))
    intercept = F.avg(F.col(y)).over(whole) - F.col("_slope") * F.avg(x).over(whole)
    return with_slope.withColumn("_intercept", intercept).withColumn(
        "_pred", F.col("_intercept") + F.col("_slope") * F.col("month_index").cast("double")
    )


def trend_fit(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fitted value, residual and residual percentage of every month of the trend report."""
    fitted = fit_line(monthly, "monthly_revenue", keys)
    residual = even_round(F.col("monthly_revenue") - F.col("_pred"))
    return fitted.select(
        *keys,
        "year_month",
        "sale_year",
        "sale_month",
        F.col("month_index").cast("int").alias("month_index"),
        "monthly_revenue",
        "monthly_gross_profit",
        "mom_growth_pct",
        "rolling_3mo_avg",
        even_round(F.col("_pred")).alias("predicted_revenue"),
        residual.alias("residual"),
        even_round(ratio(residual, F.col("monthly_revenue")) * F.lit(100.0)).alias("residual_pct"),
    )


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided Student t tail probability: I(dof / (dof + t²); dof / 2, 1/2)."""
    x = dof / (dof + t * t)
    value = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (dof / F.lit(2.0)).cast("double"),
        F.lit(0.5),
    )
    return value.cast("double")


def line_scores(fitted: DataFrame, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per series: n, coefficients, R², MAE, SSE and Sxx of a `fit_line` result."""
    yc = F.col(y)
    resid = yc - F.col("_pred")
    x = F.col("month_index").cast("double")
    stats = fitted.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.first("_intercept").alias("intercept"),
        F.first("_slope").alias("slope"),
        F.sum(resid * resid).alias("_sse"),
        (F.var_pop(yc) * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs(resid)).alias("mae"),
        (F.var_pop(x) * F.count(F.lit(1))).alias("_sxx"),
    )
    r2 = F.when(F.col("_sst") == F.lit(0.0), F.lit(1.0)).otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return stats.withColumn("r2", r2)


def f_upper_tail(f: Column, dof: Column) -> Column:
    """Upper tail probability of the F distribution with 2 and `dof` degrees of freedom."""
    return F.pow(1 + 2 * f / dof, -dof / 2)


def trend_break_test(monthly: DataFrame, month: str) -> DataFrame:
    """Whether monthly revenue changed course in `month` (`YYYY-MM`): one line for all months against one for each part.

    One row with both slopes, the F test of the two lines against the single
    one, how well each explains revenue for its number of coefficients, and the
    Durbin-Watson figure of the single line (near 2 if neighbouring months
    err independently).  What lacks a line or a positive divisor is NULL; a
    part of under two months has no line.
    """
    dated = monthly.where("year_month is not null").select("year_month", "monthly_revenue", (F.col("year_month") >= month).alias("after"))
    revenue = F.col("monthly_revenue")
    whole = fit_line(dated, "monthly_revenue").withColumn("error", revenue - F.col("_pred")).drop("_slope", "_pred", "_intercept")
    step = F.col("error") - F.lag("error").over(Window.orderBy("month_index"))
    parts = fit_line(whole.withColumn("step", step).drop("month_index"), "monthly_revenue", ["after"])
    before, after = ~F.col("after"), F.col("after")
    sums = parts.agg(
        F.count_if(before).alias("months_before"),
        F.count_if(after).alias("months_after"),
        F.first(F.when(before, F.col("_slope")), ignorenulls=True).alias("slope_before"),
        F.first(F.when(after, F.col("_slope")), ignorenulls=True).alias("slope_after"),
        F.sum(F.col("error") * F.col("error")).alias("s"),
        F.sum((revenue - F.col("_pred")) * (revenue - F.col("_pred"))).alias("t"),
        F.sum(F.col("step") * F.col("step")).alias("steps"),
        (F.var_pop(revenue) * F.count(revenue)).alias("sst"),
    )
    n = (F.col("months_before") + F.col("months_after")).cast("double")
    lines = (F.col("months_before") >= 2) & (F.col("months_after") >= 2)

    def over(value: Column, divisor: Column) -> Column:
        return F.when(divisor > 0, F.try_divide(value, divisor))

    s, t = F.when(n >= 2, F.col("s")), F.when(lines, F.col("t"))
    variance = over(F.col("sst"), n - 1)
    tested = sums.withColumn("chow_f", over((s - t) / 2, over(t, n - 4)))
    return tested.select(
        "months_before",
        "months_after",
        F.when(F.col("months_before") >= 2, F.col("slope_before")).alias("slope_before"),
        F.when(F.col("months_after") >= 2, F.col("slope_after")).alias("slope_after"),
        "chow_f",
        f_upper_tail(F.col("chow_f"), n - 4).alias("p_value"),
        (1 - over(over(s, n - 2), variance)).alias("adjusted_r2"),
        (1 - over(over(t, n - 4), variance)).alias("adjusted_r2_split"),
        over(F.col("steps"), s).alias("durbin_watson"),
    )


def trend_summary(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Coefficients, fit quality, slope standard error, p-value and labels of the trend line."""
    scores = line_scores(fit_line(monthly, "monthly_revenue", keys), "monthly_revenue", keys)
    n = F.col("n_months")
    se = F.when(
        (n > F.lit(2)) & (F.col("_sxx") > F.lit(0.0)),
        F.sqrt(F.col("_sse") / (n - F.lit(2)).cast("double") / F.col("_sxx")),
    )
    with_se = scores.withColumn("slope_se", se)
    p = F.when(
        F.col("slope_se").isNotNull() & (F.col("slope_se") > F.lit(0.0)),
        t_two_sided_p(F.col("slope") / F.col("slope_se"), (n - F.lit(2)).cast("double")),
    )
    with_p = with_se.withColumn("p_value", p)
    significance = F.when(F.col("p_value") < F.lit(0.05), F.lit(SIGNIFICANT)).otherwise(F.lit(NOT_SIGNIFICANT))
    fit_label = (
        F.when(F.col("r2") > F.lit(0.7), F.lit(STRONG_FIT))
        .when(F.col("r2") > F.lit(0.4), F.lit(MODERATE_FIT))
        .otherwise(F.lit(WEAK_FIT))
    )
    return with_p.select(
        *keys,
        "n_months",
        "intercept",
        "slope",
        "r2",
        "mae",
        "slope_se",
        "p_value",
        significance.alias("significance"),
        fit_label.alias("fit_label"),
    )


def number_text(c: Column) -> Column:
    """A number as text: whole numbers without a fraction, others as a plain shortest decimal, NULL as ''."""
    d = c.cast("double")
    whole = (d == F.floor(d)) & (F.abs(d) < F.lit(9.0e18))
    plain = F.regexp_replace(d.try_cast("decimal(38,17)").cast("string"), r"\.?0+$", "")
    # Small numbers: the digits of the scientific form behind as many zeros as its exponent asks for.
    scientific = d.cast("string")
    digits = F.regexp_replace(F.regexp_extract(scientific, r"([0-9.]+)E", 1), r"\.0$|\.", "")
    zeros = F.repeat(F.lit("0"), F.regexp_extract(scientific, r"E-([0-9]+)$", 1).try_cast("int") - 1)
    small = F.concat(F.regexp_extract(scientific, "^-", 0), F.lit("0."), zeros, digits)
    fraction = F.when(scientific.contains("E-"), small).otherwise(F.coalesce(plain, scientific))
    return F.when(d.isNull(), F.lit("")).when(whole, d.cast("long").cast("string")).otherwise(fraction)


TREND_EXPORT_COLUMNS = (
    "year_month",
    "sale_year",
    "sale_month",
    "month_index",
    "monthly_revenue",
    "monthly_gross_profit",
    "mom_growth_pct",
    "rolling_3mo_avg",
    "predicted_revenue",
    "residual",
    "residual_pct",
)


def trend_export(fit: DataFrame, summary: DataFrame) -> DataFrame:
    """The trend model file as text: every fitted month, then one `MODEL_SUMMARY` row.

    Adds `_order` (month index, summary last) for writing the file in order.
    """
    months = fit.select(
        F.coalesce(F.col("year_month"), F.lit("")).alias("year_month"),
        *[number_text(F.col(c)).alias(c) for c in TREND_EXPORT_COLUMNS[1:]],
        F.col("month_index").cast("long").alias("_order"),
    )
    p_text = F.when(F.col("p_value").isNull(), F.lit("nan")).otherwise(F.format_string("%.4f", F.col("p_value")))
    empty = F.lit("")
    summary_row = summary.select(
        F.lit("MODEL_SUMMARY").alias("year_month"),
        *[empty.alias(c) for c in TREND_EXPORT_COLUMNS[1:8]],
        F.format_string("intercept=%.2f slope=%.2f", F.col("intercept"), F.col("slope")).alias("predicted_revenue"),
        F.concat(
            F.format_string("R2=%.4f MAE=%.2f pvalue=", F.col("r2"), F.col("mae")), p_text
        ).alias("residual"),
        F.concat(F.lit("sig="), F.col("significance")).alias("residual_pct"),
        F.lit(2**62).cast("long").alias("_order"),
    )
    return months.unionByName(summary_row)


def trend_chart_data(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Chart series in thousands: actual, fitted, rolling, mean revenue and the residual's direction."""
    fitted = fit_line(monthly, "monthly_revenue", keys)
    k = F.lit(1000.0)
    resid = F.col("monthly_revenue") - F.col("_pred")
    mean = F.avg("monthly_revenue").over(Window.partitionBy(*keys))
    return fitted.select(
        *keys,
        "year_month",
        F.col("month_index").cast("int").alias("month_index"),
        (F.col("monthly_revenue") / k).alias("actual_k"),
        (F.col("_pred") / k).alias("fitted_k"),
        (F.col("rolling_3mo_avg") / k).alias("rolling_k"),
        (mean / k).alias("mean_k"),
        (resid / k).alias("residual_k"),
        F.when(resid >= F.lit(0.0), F.lit("under_prediction")).otherwise(F.lit("over_prediction")).alias(
            "residual_direction"
        ),
    )


def series_fits(clean: DataFrame, series_key: str = "sub_category") -> DataFrame:
    """A monthly revenue trend line per value of `series_key`, unrounded scores."""
    monthly = clean.groupBy(series_key, "year_month").agg(F.sum("revenue").alias("monthly_revenue"))
    scores = line_scores(fit_line(monthly, "monthly_revenue", [series_key]), "monthly_revenue", [series_key])
    return scores.select(series_key, "n_months", "slope", "intercept", "r2", "mae")


# Demographic model --------------------------------------------------------------


def model_rows(demographic: DataFrame) -> DataFrame:
    """Demographic report rows usable by the model: revenue and units present."""
    return demographic.where(F.col("total_revenue").isNotNull() & F.col("total_quantity").isNotNull())


def label_encoding(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Ordinal codes per feature value: sorted by code point, NULL last, 0..k-1 within each model."""
    keys = list(keys)
    pairs = rows.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in ENCODED_FEATURES])
        ).alias("_p"),
    ).select(*keys, "_p.feature", "_p.value")
    distinct = pairs.distinct()
    w = Window.partitionBy(*keys, "feature").orderBy(F.col("value").asc_nulls_last())
    return distinct.withColumn("code", (F.row_number().over(w) - F.lit(1)).cast("int"))


def encode(rows: DataFrame, codes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the `*_enc` columns by joining each feature's codes, NULL matching NULL."""
    keys = list(keys)
    out = rows
    # One row-count check covers the three features' code tables.
    small = fits_broadcast(codes)
    for feature in ENCODED_FEATURES:
        table = (F.broadcast if small else (lambda df: df))(
            codes.where(F.col("feature") == F.lit(feature)).select(
                *[F.col(k).alias(f"_k_{k}") for k in keys],
                F.col("value").alias("_value"),
                F.col("code").alias(_ENCODED_NAME[feature]),
            )
        )
        cond = F.col(feature).eqNullSafe(F.col("_value"))
        for k in keys:
            cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        out = out.join(table, cond, "inner").drop("_value", *[f"_k_{k}" for k in keys])
    return out


def _moment_columns(features: Sequence[str], target: str) -> list[Column]:
    cols = [F.count(F.lit(1)).alias("_n"), F.avg(target).alias("_mean_y")]
    cols += [F.avg(F.col(f).cast("double")).alias(f"_mean_{i}") for i, f in enumerate(features)]
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            if j >= i:
                cols.append(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"_c_{i}_{j}"))
        cols.append(F.covar_pop(F.col(a).cast("double"), F.col(target)).alias(f"_cy_{i}"))
    return cols


def _least_norm(cxx: np.ndarray, cxy: np.ndarray) -> np.ndarray:
    """Least-squares coefficients of smallest norm from covariances, whatever the features' units.

    The rank is judged on correlations, so a feature of small values counts like any other.
    """
    scale = np.sqrt(np.diag(cxx))
    scale = np.where(scale > 0, scale, 1.0)
    values, vectors = np.linalg.eigh(cxx / np.outer(scale, scale))
    used = values > 1e-10 * max(values.max(), 1e-300)
    beta = vectors[:, used] @ ((vectors[:, used].T @ (cxy / scale)) / values[used]) / scale
    free = vectors[:, ~used] / scale[:, None]
    return beta - free @ np.linalg.lstsq(free, beta, rcond=None)[0] if free.shape[1] else beta


def _solver(n_features: int, keys: Sequence[str]):
    def solve(batches):
        for pdf in batches:
            out = {k: pdf[k].tolist() for k in keys}
            coefs = [[] for _ in range(n_features)]
            intercepts = []
            for _, row in pdf.iterrows():
                cxx = np.zeros((n_features, n_features))
                cxy = np.zeros(n_features)
                for i in range(n_features):
                    cxy[i] = row[f"_cy_{i}"]
                    for j in range(i, n_features):
                        cxx[i, j] = cxx[j, i] = row[f"_c_{i}_{j}"]
                beta = _least_norm(cxx, cxy)
                means = np.array([row[f"_mean_{i}"] for i in range(n_features)])
                intercepts.append(float(row["_mean_y"] - beta @ means))
                for i in range(n_features):
                    coefs[i].append(float(beta[i]))
            out["_b0"] = intercepts
            for i in range(n_features):
                out[f"_b{i + 1}"] = coefs[i]
            yield pd.DataFrame(out)

    return solve


def fit_linear_model(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Per model (value of `keys`): intercept `_b0` and coefficients `_b1..` of OLS of target on features."""
    keys = list(keys)
    moments = rows.groupBy(*keys).agg(*_moment_columns(features, target))
    key_fields = [f for f in moments.schema.fields if f.name in keys]
    out_schema = T.StructType(
        key_fields + [T.StructField(f"_b{i}", T.DoubleType()) for i in range(len(features) + 1)]
    )
    return moments.mapInPandas(_solver(len(features), keys), out_schema)


def demographic_coefficients(demographic: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Coefficients, magnitudes and in-sample R² and MAE of the demographic revenue model."""
    out_keys = list(keys)
    # The model input is report-sized; checkpoint it so the encoding, the fit
    # and the scoring below start from it rather than from the fact table.
    rows = checkpointed(model_rows(demographic))
    # A single model still gets a key, so its coefficients join back on an equality.
    keys = out_keys or ["_model"]
    if not out_keys:
        rows = rows.withColumn("_model", F.lit(0))
    encoded = encode(rows, label_encoding(rows, keys), keys)
    coefs = fit_linear_model(encoded, MODEL_FEATURES, "total_revenue", keys)
    # A missing key value is a group of its own, so keys join null-safe.
    named = coefs.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    scored = encoded.join(bounded_broadcast(named), same).drop(*[f"_key_{k}" for k in keys])
    pred = F.col("_b0")
    for i, f in enumerate(MODEL_FEATURES):
        pred = pred + F.col(f"_b{i + 1}") * F.col(f).cast("double")
    resid = F.col("total_revenue") - pred
    scores = scored.groupBy(*keys, *[f"_b{i}" for i in range(len(MODEL_FEATURES) + 1)]).agg(
        F.sum(resid * resid).alias("_sse"),
        (F.var_pop("total_revenue") * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs(resid)).alias("_mae"),
    )
    r2 = F.when(F.col("_sst") == F.lit(0.0), F.lit(1.0)).otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    per_feature = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("feature"), F.col(f"_b{i + 1}").alias("coefficient"))
                for i, f in enumerate(MODEL_FEATURES)
            ]
        )
    )
    return scores.select(
        *keys, per_feature.alias("_f"), even_round(r2, 4).alias("model_r2"), even_round(F.col("_mae")).alias("model_mae")
    ).select(
        *out_keys,
        F.col("_f.feature").alias("feature"),
        even_round(F.col("_f.coefficient"), 4).alias("coefficient"),
        even_round(F.abs(F.col("_f.coefficient")), 4).alias("abs_coef"),
        "model_r2",
        "model_mae",
    )


#: Resamples that the intervals are read from, and the seed that makes every run draw the same ones.
RESAMPLES, SEED = 4000, 20150801


def resampled_coefficients(x: np.ndarray, y: np.ndarray, resamples: int = RESAMPLES, seed: int = SEED) -> np.ndarray:
    """Coefficients of the fit to all observations, then of one fit for each resample; one row each.

    A resample draws as many observations as there are, with replacement, so it
    is a whole-number weight for each of them.
    """
    draws = np.random.default_rng(seed).multinomial(len(y), np.full(len(y), 1 / len(y)), resamples)
    fits = []
    for weight in (np.ones(len(y)), *draws):
        centre = weight @ x / len(y)
        away = x - centre
        fits.append(_least_norm((away * weight[:, None]).T @ away / len(y), (away * weight[:, None]).T @ (y - weight @ y / len(y)) / len(y)))
    return np.array(fits)


def coefficient_intervals(demographic: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Coefficients of the demographic revenue model with the range that holds 95% of them over resamples.

    The observations are the demographic report's rows: as many as there are
    combinations of labels, however many sales there were, so one task refits
    them all.  They are sorted first, which makes runs repeatable.
    """
    rows = checkpointed(model_rows(demographic)).withColumn("_model", F.lit(0))
    encoded = encode(rows, label_encoding(rows, ["_model"]), ["_model"])
    columns = [*MODEL_FEATURES, "total_revenue"]
    observed = encoded.select("_model", *[F.col(name).cast("double").alias(name) for name in columns])

    def intervals(table: pd.DataFrame) -> pd.DataFrame:
        values = table[columns].sort_values(columns).to_numpy()
        fits = resampled_coefficients(values[:, :-1], values[:, -1], resamples)
        low, high = np.quantile(fits[1:], [0.025, 0.975], axis=0)
        return pd.DataFrame({"feature": MODEL_FEATURES, "coefficient": fits[0], "ci_low": low, "ci_high": high})

    found = observed.groupBy("_model").applyInPandas(intervals, "feature string, coefficient double, ci_low double, ci_high double")
    return found.withColumn("sign_certain", (F.col("ci_low") > 0) | (F.col("ci_high") < 0))


def coefficient_direction(coefficients: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Whether each coefficient raises (zero included) or lowers predicted revenue."""
    direction = F.when(F.col("coefficient") >= F.lit(0.0), F.lit("positive")).otherwise(F.lit("negative"))
    return coefficients.select(*keys, "feature", "coefficient", direction.alias("direction"))
