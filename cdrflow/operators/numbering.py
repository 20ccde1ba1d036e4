"""Consecutive numbers over all rows of a table, without putting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrflow.workspace import materialize

# Spark's row ids hold the task in their upper bits and the row's place in it in the lower 33.
_PLACE_BITS = 33


def number_rows(df: DataFrame, name: str, *order: str) -> DataFrame:
    """Add ``name``: 1, 2, 3 and so on in the given order, which must be that of a unique key.

    The first pass sorts the rows into ranges and writes them with their place
    in the range; the second adds the sizes of the ranges before.  ``df`` is read
    twice, once to find the ranges, so an expensive one should be written first.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ranges.withColumn("_id", F.monotonically_increasing_id()), "ranges")
    placed = placed.select(
        *df.columns,
        F.shiftrightunsigned("_id", _PLACE_BITS).alias("_range"),
        F.col("_id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias("_place"),
    )
    # One row for each range.
    before = F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("_range").count().select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = placed.join(starts, "_range").withColumn(name, F.col("_before") + F.col("_place") + 1)
    return numbered.select(name, *df.columns)
