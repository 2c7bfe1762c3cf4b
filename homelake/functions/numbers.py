"""Rounding, percentages and aggregates with the library's rules for undefined results."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    regr_sxx,
    regr_sxy,
    regr_syy,
    rint,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round the way NumPy does: scale, round half to even, then scale back.

    ``bround`` uses the decimal representation of a double instead, and differs on values like 2.675.
    """
    if decimals == 0:
        return rint(value)
    scale = 10.0**decimals
    return rint(value * scale) / scale


def percent(
    numerator: Column | str, denominator: Column | str, decimals: int | None = None
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    percentage = try_divide(numerator, denominator) * 100.0
    return percentage if decimals is None else round_half_even(percentage, decimals)


def sum_columns(col_names: Iterable[str]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, map(col, col_names))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 if it has no non-null values."""
    return zeroifnull(F.sum(value))


def count_pairs(n_left: Column, n_right: Column) -> Column:
    """Multiply two row counts as decimals, because the product can overflow 64 bits for a large commune."""
    return n_left.cast("decimal(18,0)") * n_right.cast("decimal(18,0)")


def correlation(x: Column, y: Column) -> Column:
    """Compute Pearson's r over a group's non-null pairs, rounded to 3 decimals, or 0 where undefined.

    Constant columns are detected with min and max, as merged partial variances may not be exactly 0.
    """
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    r = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    return when(both_vary, round_half_even(r, 3)).otherwise(0.0)
