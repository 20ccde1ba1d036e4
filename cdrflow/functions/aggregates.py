"""Aggregates whose result does not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_decimal(column: str | Column, scale: int) -> Column:
    """The value as decimal(38, scale); null when it cannot be one (infinite or out of range).

    A single corrupt value must not fail a job over the whole table.
    """
    c = F.col(column) if isinstance(column, str) else column
    return c.try_cast(f"decimal(38,{scale})")


def exact_sum(column: str | Column, scale: int = 9) -> Column:
    """Sum of a double column through a decimal, returned as double.

    Decimal addition is exact, so the result is the same whatever the number
    of partitions or the order rows arrive in, unlike a plain double sum.
    Values that no such decimal can hold are added as doubles.  Null values
    are skipped; the sum of no values is null.
    """
    return total_of_parts(*sum_parts(column, scale))


def sum_parts(column: str | Column, scale: int = 9) -> tuple[Column, Column]:
    """A sum to be added to later: the decimal sum, and that of the values which no such decimal can hold."""
    c = F.col(column) if isinstance(column, str) else column
    d = _as_decimal(c, scale)
    return F.sum(d), F.sum(F.when(d.isNull(), c))


def total_of_parts(exact: Column, beyond: Column) -> Column:
    """The sum, as double, whose parts (or sums of such parts) are given."""
    exact = exact.cast("double")
    return F.when(beyond.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + beyond)


def exact_mean(column: str | Column, scale: int = 12) -> Column:
    """Mean of the non-null values of a double column, summed as exact_sum does."""
    return exact_sum(column, scale) / F.count(column)
