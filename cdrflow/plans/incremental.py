"""Keeping a store of rated records current as usage arrives, without rating all of it again.

The price of a record is final unless its data volume is unknown and filled
with the customer's mean: new usage of the customer moves that mean.  So a run
prices the added records and, of the earlier ones, only the filled records of
customers with newly known volumes.

Each run is one append to the rated store, in a partition of its own:

* ``final``: priced records that no later usage can change.
* ``filled``: records with a filled volume.  Every run writes all of them, and
  their latest state counts.
* ``volume``: what the run adds to each customer's known volumes, from which the
  means follow, so no run reads the history again.
* ``delivery``: the deliveries of the cleaned store that the run covers.

A run that fails leaves the rated store as it was.  The next one rates every
delivery that is missing, so nothing is lost and nothing is rated twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdrflow import schemas
from cdrflow.functions.aggregates import sum_parts, total_of_parts
from cdrflow.operators import rating as OR
from cdrflow.operators.keys import require_unique_keys
from cdrflow.plans.mediation import run_mediation
from cdrflow.rules import DEFAULT_RULES, Rules
from cdrflow.sources import store

NEW, REVISED, KEPT = "new", "revised", "kept"
FINAL, FILLED, VOLUME, DELIVERY = "final", "filled", "volume", "delivery"
# What the store keeps of a record: its cleaned fields, to price it again, and its rating.
_FIELDS = [c for c in schemas.CLEANED_FIELDS if c != "rating_status"]
_STORED = StructType([schemas.CLEANED[c] for c in _FIELDS])
for _name in ("stored_status", "customer_id", "rating_status", "change", "delivery"):
    _STORED = _STORED.add(_name, "string")
for _name in ("billable_units", "unit_price", "cost", "previous_cost"):
    _STORED = _STORED.add(_name, "double")
# Known volumes of a customer: their exact sum, the sum of those that no decimal holds, and their number.
_STORED = _STORED.add("volume_sum", "decimal(38,12)").add("volume_beyond", "double").add("volumes", "long")
_PLACED = StructType([*_STORED.fields]).add("run", "integer").add("kind", "string")


def _kind() -> Column:
    filled = ~F.col("record_type").isin("voice", "sms") & F.col("data_volume_mb").isNull()
    return F.when(filled, FILLED).otherwise(FINAL)


def _volumes(cleaned: DataFrame, rules: Rules) -> DataFrame:
    """Each customer's known volumes in some records."""
    total, beyond = sum_parts("data_volume_mb", rules.volume_scale)
    known = cleaned.where((F.col("record_type") == "data") & F.col("data_volume_mb").isNotNull())
    return known.groupBy(F.col("user_id").alias("customer_id")).agg(
        total.cast("decimal(38,12)").alias("volume_sum"), beyond.alias("volume_beyond"), F.count(F.lit(1)).alias("volumes")
    )


def _append(rated: DataFrame, volumes: DataFrame, deliveries: list[str], rated_path: str, run: int) -> None:
    covered = rated.sparkSession.createDataFrame([(name,) for name in deliveries], "delivery string")
    written = rated.withColumn("kind", _kind())
    for part, kind in ((volumes, VOLUME), (covered, DELIVERY)):
        written = written.unionByName(part.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    columns = [F.col(f.name).cast(f.dataType) if f.name in written.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in _STORED]
    written.select(*columns, F.lit(run).alias("run"), "kind").write.mode("append").partitionBy("run", "kind").parquet(rated_path)


def _read(spark: SparkSession, rated_path: str) -> tuple[DataFrame, int]:
    """All runs of a rated store, and the number of the latest."""
    runs = spark.read.schema(_PLACED).parquet(rated_path)
    return runs, runs.agg(F.max("run")).first()[0] or 0


def start_rated_store(
    spark: SparkSession,
    store_path: str,
    rated_path: str,
    subscribers: DataFrame,
    catalog: DataFrame,
    tariffs: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Rate all records of the cleaned store into a new rated store.  Nothing may be added to the first meanwhile."""
    covered, cleaned = list(store.deliveries(spark, store_path)), store.read_store(spark, store_path)
    rated = OR.rate_details(cleaned, subscribers, catalog, tariffs, rules)
    _append(rated.withColumn("change", F.lit(NEW)), _volumes(cleaned, rules), covered, rated_path, 0)


def update_rated_store(
    spark: SparkSession,
    store_path: str,
    rated_path: str,
    subscribers: DataFrame,
    catalog: DataFrame,
    tariffs: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rate every delivery that the rated store lacks, and return the rows that are new or revised.

    A revised row has its cost before the run in ``previous_cost``.  Without
    added records nothing is written.
    """
    runs, latest = _read(spark, rated_path)
    run = latest + 1
    covered = {row.delivery for row in runs.where(F.col("kind") == DELIVERY).select("delivery").collect()}
    missing = [name for name in store.deliveries(spark, store_path) if name not in covered]
    added = store.read_deliveries(spark, store_path, missing)
    if not added.isEmpty():
        volumes = _volumes(added, rules)
        before = runs.where((F.col("kind") == FILLED) & (F.col("run") == latest))
        revised = before.join(volumes, "customer_id", "left_semi").select(
            *_FIELDS,
            F.col("stored_status").alias("rating_status"),
            F.lit(REVISED).alias("change"),
            F.col("cost").alias("previous_cost"),
        )
        arrived = added.withColumns({"change": F.lit(NEW), "previous_cost": F.lit(None).cast("double")})
        priced = OR.resolve_customer(arrived.unionByName(revised))
        stats = _stats(priced, volumes, runs.where(F.col("kind") == VOLUME))
        lookups = OR.prepare_lookups(priced, subscribers, catalog, tariffs, rules, stats=stats)
        kept = before.join(volumes, "customer_id", "left_anti").withColumn("change", F.lit(KEPT))
        rated = OR.price_records(priced, lookups).unionByName(kept.drop("run", "kind"), allowMissingColumns=True)
        _append(rated, volumes, missing, rated_path, run)
        runs, _ = _read(spark, rated_path)
    changed = runs.where((F.col("run") == run) & F.col("change").isin(NEW, REVISED))
    return changed.select(*schemas.RATED_FIELDS, "change", "previous_cost")


def _stats(priced: DataFrame, volumes: DataFrame, earlier: DataFrame) -> DataFrame:
    """Records to price per customer, and the mean of all its known volumes, from their sums so far."""
    parts = ["customer_id", "volume_sum", "volume_beyond", "volumes"]
    known = volumes.select(parts).union(earlier.select(parts)).withColumn("records", F.lit(0))
    counts = priced.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"))
    total = total_of_parts(F.sum("volume_sum"), F.sum("volume_beyond"))
    return (
        known.unionByName(counts, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(F.sum("records").alias("records"), (total / F.sum("volumes")).alias("user_mean_mb"))
    )


def mediate_and_update(
    messages: DataFrame,
    store_path: str,
    rated_path: str,
    subscribers: DataFrame,
    catalog: DataFrame,
    tariffs: DataFrame,
    as_of: date | str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Mediate new messages into the cleaned store and bring the rated store up to date (see ``update_rated_store``).

    Lookup keys are checked before anything is written.  A run can be repeated
    after any failure: messages that the store already has are not added again.
    """
    require_unique_keys(OR.eligible_subscribers(subscribers, rules), catalog, tariffs)
    run_mediation(messages, store_path, as_of, rules, store.delivery_name(messages))
    return update_rated_store(messages.sparkSession, store_path, rated_path, subscribers, catalog, tariffs, rules)


def read_rated_store(spark: SparkSession, rated_path: str) -> DataFrame:
    """Every rated record in its latest state."""
    runs, latest = _read(spark, rated_path)
    current = (F.col("kind") == FINAL) | ((F.col("kind") == FILLED) & (F.col("run") == latest))
    return runs.where(current).select(*schemas.RATED_FIELDS)
