"""Signs of misuse in stored usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrflow.sources import tables as T

# Calls of a number are compared within time slots, so a busy number's calls
# are spread over many tasks.  A call takes part in every slot that it touches.
SLOT_HOURS = 6

# Every pair of calls of a number is compared (DuckDB dialect).
SIMULTANEOUS_CALLS_SQL = """
WITH calls AS (
  SELECT row_number() OVER () AS id, caller_id, epoch_us("timestamp") AS started,
         epoch_us("timestamp") + duration_sec::BIGINT * 1000000 AS ended
  FROM (SELECT DISTINCT * FROM cleaned_cdrs WHERE record_type = 'voice' AND caller_id IS NOT NULL AND duration_sec > 0)
),
compared AS (
  SELECT a.id, a.caller_id, a.started,
         count(*) FILTER (b.started <= a.started AND b.ended > a.started) AS under_way,
         count(*) > 1 AS meets
  FROM calls a JOIN calls b ON a.caller_id = b.caller_id AND b.started < a.ended AND b.ended > a.started
  GROUP BY a.id, a.caller_id, a.started
),
peaks AS (SELECT *, max(under_way) OVER (PARTITION BY caller_id) AS peak FROM compared)
SELECT caller_id, count(*) AS calls, count(*) FILTER (meets) AS overlapping, any_value(peak) AS peak,
       make_timestamp(min(started) FILTER (under_way = peak)) AS peak_at
FROM peaks GROUP BY caller_id HAVING any_value(peak) > 1
"""


def simultaneous_calls(spark: SparkSession, tables_dir: str, slot_hours: int = SLOT_HOURS) -> DataFrame:
    """Numbers that make several calls at once, a sign of a cloned SIM card.

    Per number: its calls, those that overlap another one, the most calls
    under way at one instant and the first instant of that.  A call ends just
    before its start plus its duration.  Stored copies of a call are one call.
    """
    slot = slot_hours * 3_600_000_000
    spans = (
        T.read_cleaned(spark, tables_dir)
        .where("record_type = 'voice' AND caller_id IS NOT NULL AND duration_sec > 0 AND timestamp IS NOT NULL")
        .distinct()
        .select("caller_id", F.unix_micros("timestamp").alias("started"), "duration_sec")
        .withColumn("ended", F.col("started") + F.col("duration_sec").cast("long") * 1_000_000)
        .groupBy("caller_id", "started", "ended")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    slots = F.sequence(F.floor(F.col("started") / slot), F.floor((F.col("ended") - 1) / slot))
    spans = spans.select("*", F.explode(slots).alias("slot"))

    order = Window.partitionBy("caller_id", "slot").orderBy("started", "ended")
    longest_before = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = (
        (F.col("n") > 1)
        | F.coalesce(longest_before > F.col("started"), F.lit(False))
        | F.coalesce(F.lead("started").over(order) < F.col("ended"), F.lit(False))
    )
    calls = (
        spans.withColumn("overlaps", overlaps)
        .groupBy("caller_id", "started", "ended", "n")
        .agg(F.bool_or("overlaps").alias("overlaps"))
        .groupBy("caller_id")
        .agg(F.sum("n").alias("calls"), F.sum(F.when(F.col("overlaps"), F.col("n"))).alias("overlapping"))
    )

    # The number of calls under way changes where one starts or ends; a slot opens with those that run into it.
    opened = F.struct(F.greatest("started", F.col("slot") * slot).alias("at"), F.col("n").alias("change"))
    closed = F.struct(F.col("ended").alias("at"), (-F.col("n")).alias("change"))
    changes = (
        spans.select("caller_id", "slot", F.inline(F.array(opened, closed)))
        .where(F.col("at") < (F.col("slot") + 1) * slot)
        .groupBy("caller_id", "slot", "at")
        .agg(F.sum("change").alias("change"))
    )
    under_way = F.sum("change").over(Window.partitionBy("caller_id", "slot").orderBy("at"))
    peaks = (
        changes.select("caller_id", under_way.alias("peak"), (-F.col("at")).alias("earliest"))
        .groupBy("caller_id")
        .agg(F.max(F.struct("peak", "earliest")).alias("top"))
        .where("top.peak > 1")
    )
    return calls.join(peaks, "caller_id").select(
        "caller_id",
        "calls",
        "overlapping",
        F.col("top.peak").alias("peak"),
        F.timestamp_micros(-F.col("top.earliest")).alias("peak_at"),
    )
