"""Joins that stay balanced when a few keys carry a large share of the rows.

One subscriber can originate a large share of all usage.  A plain shuffle join
on customer_id would send all of that subscriber's records to one task.  The
heavy keys are found from an aggregate that is computed anyway (records per
customer, combined map-side; see rating.prepare_lookups), and only those keys
are salted: their records are spread over several buckets and their single
dimension row is copied into each bucket.  Every other key joins as usual.
Adaptive execution's skew handling stays on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows one join task should receive for a single key before it is split.
DEFAULT_ROWS_PER_TASK = 2_000_000


def heavy_keys(counts: DataFrame, key: str, rows: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """``key, buckets`` for every key with more than rows_per_task rows.

    There are fewer such keys than all rows divided by rows_per_task, so the
    table is small for any input.
    """
    heavy = counts.where((F.col(rows) > rows_per_task) & F.col(key).isNotNull())
    return heavy.select(key, F.ceil(F.col(rows) / rows_per_task).cast("int").alias("_buckets"))


def salted_join(facts: DataFrame, dimension: DataFrame, key: str, heavy: DataFrame, how: str = "inner", seed: int = 7) -> DataFrame:
    """Join facts to a dimension with one row per key, splitting the keys that heavy_keys found.

    A heavy key's fact rows get a random bucket; its dimension row is
    repeated for each bucket, so every fact row still meets it exactly once.
    The bucket is drawn from a seeded generator rather than row content, so
    identical repeated rows spread as well.
    """
    n = F.coalesce("_buckets", F.lit(1))
    heavy = F.broadcast(heavy)
    salted_facts = facts.join(heavy, key, "left").withColumn("_bucket", F.floor(F.rand(seed) * n).cast("int"))
    salted_dim = dimension.join(heavy, key, "left").withColumn("_bucket", F.explode(F.sequence(F.lit(0), n - 1)))
    return salted_facts.drop("_buckets").join(salted_dim.drop("_buckets"), [key, "_bucket"], how).drop("_bucket")
