"""Null-safe numeric column expressions.

Spark and pandas disagree on invalid numbers: Spark keeps NaN and +-inf as
ordinary values (NaN even compares greater than +inf), while the pipeline
treats NULL, NaN and +-inf alike as "no value". These helpers make that rule
explicit and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a finite number; False for NULL, NaN and +-inf."""
    return F.coalesce(F.abs(_col(c)) < F.lit(INF), F.lit(False))


def finite_or_null(c: Column | str) -> Column:
    """The value as double when finite, else NULL."""
    x = _col(c).cast("double")
    return F.when(is_finite(x), x)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; infinities are kept."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def ratio(num: Column, den: Column) -> Column:
    """num / den in double, NULL when the result is not finite (den = 0 included)."""
    return finite_or_null(F.try_divide(num.cast("double"), den.cast("double")))


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Bounds a value to [lo, hi]; NULL and NaN stay missing (never clipped to a bound)."""
    x = _col(c)
    return F.when(x.isNotNull() & ~F.isnan(x), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def is_up(c: Column | str) -> Column:
    """A direction flag: True only for a number strictly above zero (NULL and NaN are not up)."""
    x = _col(c)
    return F.coalesce(~F.isnan(x) & (x > 0), F.lit(False))
