"""Calendar columns derived from the week start date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(week_start_date: str | Column = "week_start_date") -> dict[str, Column]:
    """Year, quarter, month, English month name, `YYYY-MM` label and ISO week number.

    A week belongs wholly to the month its first day falls in, and the ISO week
    stays beside the calendar year (2016-01-03 is year 2016, week 53).  All
    columns are NULL when the date is NULL.
    """
    d = F.col(week_start_date) if isinstance(week_start_date, str) else week_start_date
    return {
        "sale_year": F.year(d),
        "sale_quarter": F.quarter(d),
        "sale_month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "year_month": F.date_format(d, "yyyy-MM"),
        "week_num": F.weekofyear(d),
    }
