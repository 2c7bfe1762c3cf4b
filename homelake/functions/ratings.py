"""Predicates and comparisons on the ``energy_class`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from homelake.domain import (
    BASE_CLASS,
    EFFICIENT_CLASSES,
    ENERGY_CLASSES,
    INEFFICIENT_CLASSES,
)


def has_class(*classes: str) -> Column:
    """Check whether the energy class exactly matches one of ``classes``. Null input returns null."""
    return col("energy_class").isin(*classes)


def is_rated() -> Column:
    return has_class(*ENERGY_CLASSES)


def is_efficient() -> Column:
    return has_class(*EFFICIENT_CLASSES)


def is_inefficient() -> Column:
    return has_class(*INEFFICIENT_CLASSES)


def ratio_to_base_class(value_col: str, group_cols: Sequence[str]) -> Column:
    """Divide ``value_col`` by the class D value in the same group. Expects one row per group and class."""
    base_value = F.max(when(has_class(BASE_CLASS), col(value_col))).over(
        Window.partitionBy(*group_cols)
    )
    return try_divide(value_col, base_value)
