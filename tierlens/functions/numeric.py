"""Null, NaN and infinity handling, and half-to-even rounding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlens.schema import MEASURES


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that aggregates skip it as pandas does."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def is_finite_value(c: str | Column) -> Column:
    """True when the value is non-null, not NaN and finite."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def all_usable(measures: list[str] = MEASURES) -> Column:
    """True when every measure of the row is non-null, not NaN and finite."""
    return reduce(lambda a, b: a & b, [is_finite_value(m) for m in measures])


def value_problem(c: str | Column) -> Column:
    """'null', 'nan' or 'infinite' for a bad measure value, else null."""
    c = col_of(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("nan"))
        .when(F.abs(c) == F.lit(float("inf")), F.lit("infinite"))
    )


def mean_skipping_nan(c: str | Column) -> Column:
    """Mean over non-null, non-NaN values; an infinite value makes it infinite."""
    return F.avg(nan_to_null(c))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round as NumPy does: scale by 10^digits, round ties to even, scale back.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    expansion; both differ from the scaled double arithmetic on many values.
    """
    c = col_of(c)
    if digits == 0:
        return F.rint(c)
    factor = float(10**digits)
    return F.rint(c * F.lit(factor)) / F.lit(factor)


def round_to_long(c: str | Column) -> Column:
    """Half-to-even whole number as bigint; null for null, NaN or infinity."""
    r = F.rint(col_of(c))
    return F.when(is_finite_value(r), r.try_cast("long"))

