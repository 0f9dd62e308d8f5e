"""Revenue forecasts per series, by whichever of two simple models did better on the latest known months."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import exact_sum

SERIES = ("country", "sub_category")
#: Months forecast, and months held back to compare the models.
AHEAD = 6
HELD_BACK = 3
#: Series with fewer months than this since the break are left out.
LEAST_MONTHS = 5
FORECAST_SCHEMA = "country string, sub_category string, year_month string, model string, forecast double, break_mae double, arima_mae double"


def _line(values: list[Fraction], since: int, ahead: int) -> list[Fraction]:
    """The least-squares line through `values[since:]`, carried on for `ahead` months."""
    part = values[since:]
    mean_x, mean_y = Fraction(len(part) - 1, 2), sum(part) / len(part)
    spread = sum((x - mean_x) ** 2 for x in range(len(part)))
    slope = sum((x - mean_x) * y for x, y in enumerate(part)) / spread
    return [mean_y + slope * (len(part) + k - mean_x) for k in range(ahead)]


def _changes(values: list[Fraction], ahead: int) -> list[Fraction]:
    """Each month's change is a fixed multiple of the change before, the multiple that fits `values` best."""
    steps = [b - a for a, b in zip(values, values[1:])]
    squares = sum(step * step for step in steps[:-1])
    factor = sum(a * b for a, b in zip(steps, steps[1:])) / squares if squares else Fraction(0)
    found, value, step = [], values[-1], steps[-1]
    for _ in range(ahead):
        step *= factor
        value += step
        found.append(value)
    return found


def forecast_series(revenue: list[float], since: int) -> tuple[str, list[float], float, float]:
    """The better model's name, its forecasts, and both models' mean absolute errors on the months held back.

    `since` is the place of the first month after the break.  Fractions are
    used throughout, so that models that do equally well tie exactly.
    """
    values = [Fraction(v) for v in revenue]
    known, latest = values[:-HELD_BACK], values[-HELD_BACK:]
    models = {"break": lambda past, ahead: _line(past, since, ahead), "arima": _changes}
    errors = {name: sum(abs(a - b) for a, b in zip(model(known, HELD_BACK), latest)) / HELD_BACK for name, model in models.items()}
    best = "break" if errors["break"] < errors["arima"] else "arima"
    return best, [float(v) for v in models[best](values, AHEAD)], float(errors["break"]), float(errors["arima"])


def forecast_revenue(clean: DataFrame, break_month: str) -> DataFrame:
    """Six months of revenue per country and sub-category, after the last complete month.

    The latest month of the input may be partial and is left out; months
    without sales count 0.  One model is a line through the months since
    `break_month` (`YYYY-MM`), the other lets each change follow the last one.
    Rows without a country or a week are left out.
    """
    year, month = map(int, break_month.split("-"))
    broke = year * 12 + month - 1
    number = (F.year("week_start_date") * 12 + F.month("week_start_date") - 1).alias("month")
    monthly = clean.where("country is not null and week_start_date is not null").groupBy(*SERIES, number).agg(exact_sum("revenue").alias("revenue"))
    months = F.collect_list(F.struct("month", "revenue")).alias("months")
    series = monthly.groupBy(*SERIES).agg(months, F.min("month").alias("first"), F.max("month").alias("latest"))
    series = series.withColumn("stop", F.max("latest").over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    series = series.where(F.col("stop") - F.greatest(F.col("first"), F.lit(broke)) >= LEAST_MONTHS)

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for one in batch.itertuples(index=False):
                known = {m["month"]: m["revenue"] for m in one.months}
                revenue = [known.get(m, 0.0) for m in range(one.first, one.stop)]
                model, values, *errors = forecast_series(revenue, max(0, broke - one.first))
                for m, value in enumerate(values, one.stop):
                    rows.append((one.country, one.sub_category, f"{m // 12:04d}-{m % 12 + 1:02d}", model, value, *errors))
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in FORECAST_SCHEMA.split(", ")])

    return series.select(*SERIES, "months", "first", "stop").mapInPandas(forecast, FORECAST_SCHEMA)
