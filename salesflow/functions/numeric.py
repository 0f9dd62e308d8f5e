"""Numeric column expressions shared by every report.

All of them are built from `pyspark.sql.functions`, so they stay inside
whole-stage code generation and behave the same whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

_INF = float("inf")

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone) and an optional exponent.  Anything else, such as `1,234`,
# `$45` or the Java suffix form `1d`, is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Infinity spelled out, in any case.
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """`numerator / denominator` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def sql_round(c, places: int = 2) -> Column:
    """Round half away from zero, applied to the double value times 10^places.

    `1.005` gives `1.0` because `1.005 * 100` is `100.49999999999999`.  Adding
    `0.0` turns a negative zero into zero.
    """
    scale = float(10**places)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def even_round(c, places: int = 2) -> Column:
    """Round half to even, applied to the double value times 10^places."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def is_finite(c) -> Column:
    """True for a finite double, false for NaN and infinities, NULL for NULL."""
    c = _col(c)
    return ~(F.isnan(c) | (F.abs(c) == F.lit(_INF)))


def scrub_non_finite(c) -> Column:
    """NULL for NaN, +Infinity and -Infinity; every other value, NULL included, unchanged."""
    c = _col(c)
    return F.when(is_finite(c), c)


# White space stripped around numbers: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_space(c) -> Column:
    """Strip leading and trailing white space (not only blanks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def number_text_to_double(c) -> Column:
    """Read a text cell as a number, or NULL when it is not one.

    White space around the number is allowed.  `inf`, `-inf` and `infinity` in
    any case keep their infinity; `NaN`, thousands separators, currency signs and
    type suffixes give NULL.
    """
    t = trim_space(c)
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(
            t.rlike(INFINITY_PATTERN),
            F.when(t.startswith("-"), F.lit(-_INF)).otherwise(F.lit(_INF)),
        )
    )


def whole_number_text_to_int(c) -> Column:
    """Read a text as a whole number of type int, or NULL.

    `25` and `25.0` give 25; fractions, values beyond the int range, infinities
    and any non-number text give NULL.
    """
    t = trim_space(c)
    value = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    whole = (
        (value == F.floor(value))
        & (value >= F.lit(-2147483648.0))
        & (value <= F.lit(2147483647.0))
    )
    return F.when(whole, value.cast("int"))


# Doubles are summed as whole numbers and as fractions in units of 2^-60, both exactly.
_UNIT = 2**60
_WHOLE = "decimal(19,0)"


def exact_parts(c) -> Column:
    """Sums that `exact_value` turns into a total; `sum_parts` adds them up over further groups or a window.

    `ones` and `units` add the whole parts and the fractions of the values.
    Values beyond that grid (NaN, infinities, above 2^62, or with digits below
    2^-60) are added in `rest`, as doubles.  `plain` holds the sum of all as
    doubles, in case a total has more than 38 digits.
    """
    c = _col(c).cast("double")
    bounded = F.abs(c) < F.lit(float(2**62))
    ones = F.when(bounded, F.floor(c))
    units = (c - ones.cast("double")) * F.lit(float(_UNIT))
    fits = F.coalesce(units == F.floor(units).cast("double"), F.lit(False))
    return F.struct(
        F.sum(F.when(fits, ones.cast(_WHOLE))).alias("ones"),
        F.sum(F.when(fits, F.floor(units).cast(_WHOLE))).alias("units"),
        F.sum(F.when(~fits, c)).alias("rest"),
        F.sum(c).alias("plain"),
    )


def sum_parts(parts: str, window: WindowSpec | None = None) -> Column:
    """The sums of a column of `exact_parts`, over a group or else over `window`."""
    names = ("ones", "units", "rest", "plain")
    sums = {name: F.sum(f"{parts}.{name}") for name in names}
    return F.struct(*[(total if window is None else total.over(window)).alias(name) for name, total in sums.items()])


def exact_value(parts) -> Column:
    """The total of `exact_parts`, rounded to a double once; NULL if there was no value."""
    parts = _col(parts)
    units = F.try_add(F.try_multiply(parts["ones"].cast("decimal(38,0)"), F.lit(_UNIT).cast(_WHOLE)), parts["units"])
    exact = units.cast("double") / F.lit(float(_UNIT))
    return F.coalesce(exact + F.coalesce(parts["rest"], F.lit(0.0)), parts["plain"])


def exact_sum(c) -> Column:
    """The sum as if added without rounding, whatever order rows arrive in."""
    return exact_value(exact_parts(c))
