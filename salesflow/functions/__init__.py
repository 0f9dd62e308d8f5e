"""Column expressions: rounding, safe division, number parsing, calendar and labels."""

from salesflow.functions.calendar import calendar_columns
from salesflow.functions.labels import age_band, geo_flag, state_flag
from salesflow.functions.numeric import (
    even_round,
    exact_parts,
    exact_sum,
    exact_value,
    is_finite,
    number_text_to_double,
    ratio,
    scrub_non_finite,
    sql_round,
    sum_parts,
    trim_space,
    whole_number_text_to_int,
)

__all__ = [
    "age_band",
    "calendar_columns",
    "even_round",
    "exact_parts",
    "exact_sum",
    "exact_value",
    "geo_flag",
    "is_finite",
    "number_text_to_double",
    "ratio",
    "scrub_non_finite",
    "sql_round",
    "sum_parts",
    "state_flag",
    "trim_space",
    "whole_number_text_to_int",
]
