"""Categorical labels: age bands and geography flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow import schema


def age_band(
    age: str | Column = "customer_age",
    edges: Sequence[int] = schema.AGE_EDGES,
    labels: Sequence[str] = schema.AGE_LABELS,
) -> Column:
    """Band of an age, with bands closed on the right: (0, 24] is the first band.

    Ages of 0 or less, above the last edge, or NULL give NULL.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        cond = (a > F.lit(low)) & (a <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def geo_flag(state: str | Column = "state", cities: Sequence[str] = schema.CITIES_FILED_AS_STATE) -> Column:
    """`City Filed as State` for an exact city name, else `Clean` (NULL included)."""
    s = F.col(state) if isinstance(state, str) else state
    return F.when(s.isin(list(cities)), F.lit(schema.GEO_CITY)).otherwise(F.lit(schema.GEO_CLEAN))


def state_flag(state: str | Column = "state") -> Column:
    """`No State` when the state is NULL, else `Has State` (an empty text included)."""
    s = F.col(state) if isinstance(state, str) else state
    return F.when(s.isNull(), F.lit(schema.STATE_MISSING)).otherwise(F.lit(schema.STATE_PRESENT))
