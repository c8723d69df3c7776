"""Exact percentages and shares.

Doubles misround ties (23 of 80 is 28.75, which a double rounds to 28.7),
so a percentage is rounded half up in whole numbers, and only then given
as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_percent(numerator: Column | str, denominator: Column | str, places: int = 1) -> Column:
    """``numerator * 100 / denominator`` rounded half up; NULL when either is NULL or 0 is divided by."""
    steps = 10**places
    den = F.nullif(_as_col(denominator).cast("bigint") * 2, F.lit(0))
    doubled = _as_col(numerator).cast("bigint") * (200 * steps) + _as_col(denominator).cast("bigint")
    return (doubled - doubled % den) / den / steps


def half_up_percent_sql(numerator: str, denominator: str) -> str:
    """The same one-place half-up percentage as an integer-only DuckDB expression."""
    return f"(((2000 * ({numerator}) + ({denominator})) // (2 * ({denominator}))) / 10.0)::DOUBLE"
