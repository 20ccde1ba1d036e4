"""Finding the rows that one table has more often than another, when nearly all are the same."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrflow.workspace import materialize

SECOND = 1_000_000  # microseconds
# Buckets of rows whose checksums are compared, from coarse to fine: a stretch of time, cut by row hash into so many parts.
LEVELS = ((3600 * SECOND, 1), (60 * SECOND, 16), (SECOND, 1024))


def row_hash(columns: list[str]) -> Column:
    """A hash of a row that tells nulls apart by their column."""
    nulls = reduce(lambda a, b: a + b, [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(columns)])
    return F.xxhash64(nulls, *columns)


def _bucket(level: int) -> Column:
    length, parts = LEVELS[level]
    return F.struct(F.floor(F.col("_at") / length).alias("time"), F.pmod("_hash", F.lit(parts)).alias("part"))


def differing_rows(left: DataFrame, right: DataFrame, at: str, in_left: str, in_right: str) -> DataFrame:
    """Every distinct row that the tables hold a different number of times, with both numbers.

    ``at`` is a timestamp column by which the rows are cut into buckets.  Each
    bucket's number of rows and sum of row hashes are compared; where they
    differ, so are those of finer buckets in it, and only the rows in the finest
    differing buckets are compared themselves.  Nulls equal nulls, 0.0 equals
    -0.0 and NaN equals NaN.
    """
    columns = left.columns
    doubles = [name for name, kind in left.dtypes if kind == "double"]

    def signed(df: DataFrame, sign: int) -> DataFrame:
        # Adding 0.0 turns -0.0 into 0.0.
        plain = df.select(columns).withColumns({name: F.col(name) + 0.0 for name in doubles})
        return plain.withColumns({"_hash": row_hash(columns), "_at": F.unix_micros(at), "_sign": F.lit(sign)})

    rows = signed(left, 1).union(signed(right, -1))
    open_rows = materialize(rows.select("_hash", "_at", "_sign"), "row-hashes")
    differing = None
    for level in range(len(LEVELS)):
        open_rows = open_rows.withColumn("_bucket", _bucket(level))
        checksum = F.sum(F.col("_sign") * F.col("_hash").cast("decimal(20,0)"))
        sums = open_rows.groupBy("_bucket").agg(F.sum("_sign").alias("rows"), checksum.alias("checksum"))
        differing = materialize(sums.where("rows <> 0 OR checksum <> 0").select("_bucket"), "differing-buckets")
        open_rows = open_rows.join(differing, "_bucket", "left_semi").drop("_bucket")
    suspects = rows.withColumn("_bucket", _bucket(len(LEVELS) - 1)).join(differing, "_bucket", "left_semi")
    counts = suspects.groupBy(columns).agg(
        F.count_if(F.col("_sign") > 0).alias(in_left), F.count_if(F.col("_sign") < 0).alias(in_right)
    )
    return counts.where(F.col(in_left) != F.col(in_right))
