"""Reports over rated and mediated usage.

All of them are aggregations that Spark combines map-side before the shuffle,
so a customer or cell with a very large share of the records never sends its
raw rows to one task.  Double totals are summed exactly (through decimals),
so a report does not change with partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrflow import rules as R
from cdrflow.functions.aggregates import exact_sum, sum_parts, total_of_parts
from cdrflow.functions.numbers import plan_prefix
from cdrflow.functions.pricing import cost as cost_expr
from cdrflow.functions.pricing import tier_band
from cdrflow.functions.text import region_key
from cdrflow.operators import rating as OR
from cdrflow.operators.mediation import clean_records
from cdrflow.plans.mediation import decoded_messages, mediated
from cdrflow.plans.rating import rated_details
from cdrflow.rules import CYCLE_START, DEFAULT_RULES, Rules
from cdrflow.sources import tables as T
from cdrflow.sources.messages import decode_messages as decode
from cdrflow.workspace import materialize


def _cost() -> F.Column:
    return F.col("cost")


def _details(spark, tables_dir, rules, details):
    """The rated records a report reads: a precomputed table when given, else a fresh rating."""
    if details is not None:
        return details
    return rated_details(spark, tables_dir, rules, subscriber_columns=("region",))


def _revenue(column: str = "cost") -> F.Column:
    return F.coalesce(exact_sum(column), F.lit(0.0))


def customer_usage_summary(
    spark: SparkSession,
    tables_dir: str,
    rules: Rules = DEFAULT_RULES,
    details: DataFrame | None = None,
) -> DataFrame:
    """Records, units and charges per customer and product over the rated store."""
    return (
        _details(spark, tables_dir, rules, details)
        .groupBy("customer_id", "product_code")
        .agg(
            F.count(F.lit(1)).alias("records"),
            exact_sum("billable_units").alias("units"),
            _revenue().alias("charged"),
            F.count_if(_cost().isNull()).alias("unpriced"),
        )
    )


def revenue_by_plan_product(
    spark: SparkSession,
    tables_dir: str,
    rules: Rules = DEFAULT_RULES,
    details: DataFrame | None = None,
) -> DataFrame:
    """Revenue and volume per rate plan and product."""
    return (
        _details(spark, tables_dir, rules, details)
        .groupBy("rate_plan_id", "product_code")
        .agg(
            F.count(F.lit(1)).alias("records"),
            exact_sum("billable_units").alias("units"),
            _revenue().alias("revenue"),
            F.count_if(F.col("rating_status") == R.UNMATCHED).alias("unmatched"),
        )
    )


def revenue_by_region(
    spark: SparkSession,
    tables_dir: str,
    rules: Rules = DEFAULT_RULES,
    details: DataFrame | None = None,
) -> DataFrame:
    """Revenue and customers per region, with spelling variants of a region grouped together.

    Records are first aggregated by the region text as stored, which leaves
    a handful of rows; only those are normalised (Unicode NFC, trimmed, lower
    case) and merged.  Each customer has exactly one eligible subscriber row
    (rating checks it), hence one stored region, so customer counts add up.
    """
    exact, beyond = sum_parts("cost")
    per_raw = (
        _details(spark, tables_dir, rules, details)
        .groupBy("region")
        .agg(
            F.countDistinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("records"),
            exact.alias("exact"),
            beyond.alias("beyond"),
        )
    )
    return (
        per_raw.withColumn("region", region_key(F.col("region")))
        .groupBy("region")
        .agg(
            F.sum("customers").cast("bigint").alias("customers"),
            F.sum("records").cast("bigint").alias("records"),
            F.coalesce(total_of_parts(F.sum("exact"), F.sum("beyond")), F.lit(0.0)).alias("revenue"),
        )
    )


def utc_date(column: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(column)) / micros_per_day).cast("int"))


def daily_service_usage(
    spark: SparkSession,
    tables_dir: str,
    rules: Rules = DEFAULT_RULES,
    details: DataFrame | None = None,
) -> DataFrame:
    """Records, units, revenue and unmatched records per UTC day and service."""
    return (
        _details(spark, tables_dir, rules, details).withColumn("usage_date", utc_date("timestamp"))
        .groupBy("usage_date", "record_type")
        .agg(
            F.count(F.lit(1)).alias("records"),
            exact_sum("billable_units").alias("units"),
            _revenue().alias("revenue"),
            F.count_if(F.col("rating_status") == R.UNMATCHED).alias("unmatched"),
        )
    )


def top_customers_by_cost(
    spark: SparkSession,
    tables_dir: str,
    rules: Rules = DEFAULT_RULES, top: int = 100,
    details: DataFrame | None = None,
) -> DataFrame:
    """The customers with the highest total charges, ranked; ties by customer_id.

    Totals are computed per customer with a map-side combined aggregation;
    only the top rows are ordered on one task.
    """
    totals = (
        _details(spark, tables_dir, rules, details)
        .groupBy("customer_id")
        .agg(exact_sum("cost").alias("total_cost"))
        .where(F.col("total_cost").isNotNull())
    )
    best = totals.orderBy(F.desc("total_cost"), F.asc("customer_id")).limit(top)
    order = Window.orderBy(F.desc("total_cost"), F.asc("customer_id"))
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "customer_id", "total_cost")


def unmatched_usage(
    spark: SparkSession,
    tables_dir: str,
    rules: Rules = DEFAULT_RULES,
    details: DataFrame | None = None,
) -> DataFrame:
    """Unpriced records per plan and product, with the cause."""
    return (
        _details(spark, tables_dir, rules, details)
        .where(F.col("rating_status") == R.UNMATCHED)
        .withColumn("cause", OR.unmatched_cause())
        .groupBy("rate_plan_id", "product_code", "cause")
        .agg(F.count(F.lit(1)).alias("records"), exact_sum("billable_units").alias("units"))
        .select("rate_plan_id", "product_code", "records", "units", "cause")
    )


def upper_tier_usage(
    spark: SparkSession,
    tables_dir: str,
    rules: Rules = DEFAULT_RULES,
    details: DataFrame | None = None,
) -> DataFrame:
    """How tiered usage splits across allowance, first band and upper band, per plan and product."""
    units = F.col("billable_units")
    return (
        _details(spark, tables_dir, rules, details)
        .where(F.col("rate_type") == "tiered")
        .withColumn("band", tier_band(units, F.col("free_units"), F.col("tier_threshold")))
        .groupBy("rate_plan_id", "product_code", "band")
        .agg(F.count(F.lit(1)).alias("records"), exact_sum(units).alias("units"))
    )


def repeated_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record IDs stored more than once, as exact replays or conflicting versions.

    Rows are counted by record_ID alone first; only those of the few repeated
    IDs are compared in full.
    """
    cleaned = T.read_cleaned(spark, tables_dir).where(F.col("record_ID").isNotNull())
    repeated = cleaned.groupBy("record_ID").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    cleaned = cleaned.join(repeated, "record_ID", "left_semi").select(cleaned.columns)
    versions = cleaned.groupBy(*cleaned.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("record_ID")
        .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
        .withColumn("kind", F.when(F.col("versions") == 1, F.lit("replay")).otherwise(F.lit("conflict")))
    )


def voice_destination_mix(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Calls, seconds and distinct callers per destination class of mediated voice traffic."""
    callee = F.col("callee_id")
    foreign_plan = tuple(p for p in rules.numbering_plan if not p[0].startswith(rules.home_prefix))
    destination = (
        F.when(callee == rules.unknown, F.lit("unknown"))
        .when(callee.startswith(rules.home_prefix), F.lit("domestic"))
        .otherwise(plan_prefix(callee, foreign_plan))
    )
    return (
        mediated(spark, tables_dir, as_of, rules)
        .where(F.col("record_type") == "voice")
        .groupBy(destination.alias("destination"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.sum(F.col("duration_sec").cast("bigint")).alias("seconds"),
            F.countDistinct("caller_id").alias("callers"),
        )
    )


def cell_technology_usage(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Records, voice seconds, data megabytes and SMS per cell and technology after mediation."""
    return (
        mediated(spark, tables_dir, as_of, rules)
        .groupBy("cell_id", "technology")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum(F.col("duration_sec").cast("bigint")), F.lit(0).cast("bigint")).alias("voice_seconds"),
            F.coalesce(exact_sum("data_volume_mb"), F.lit(0.0)).alias("data_mb"),
            F.count_if(F.col("record_type") == "sms").alias("sms"),
        )
    )


def voice_call_costs(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mediate the voice messages and price every call of an eligible subscriber."""
    voice = clean_records(decoded_messages(spark, tables_dir), as_of, rules).where(F.col("record_type") == "voice")
    # Rating reads the calls twice; written once, their messages are parsed once.
    details = rated_details(spark, tables_dir, rules, cleaned=materialize(voice, "voice-calls"))
    return details.select(
        "record_ID", "customer_id", "callee_id", "product_code", "duration_sec", "cost", "rating_status"
    )


def lag_band(lag_micros: F.Column) -> F.Column:
    """Band of the delay between a record's own time and its arrival on the bus."""
    hour = 3_600_000_000
    return (
        F.when(lag_micros.isNull(), F.lit("no_timestamp"))
        .when(lag_micros < 0, F.lit("future"))
        .when(lag_micros < hour, F.lit("under_1h"))
        .when(lag_micros < 24 * hour, F.lit("1h_to_1d"))
        .when(lag_micros < 7 * 24 * hour, F.lit("1d_to_7d"))
        .otherwise(F.lit("over_7d"))
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per arrival day and delay band, to size the freshness window.

    The delay is the bus acceptance time minus the record's own timestamp.
    stale_on_arrival counts the messages whose record date is already before
    their arrival date, which mediation run on the day of arrival would drop.
    """
    decoded = decode(T.read_messages(spark, tables_dir), keep=("broker_ts",))
    lag = F.unix_micros(F.col("broker_ts")) - F.unix_micros(F.col("timestamp"))
    return (
        decoded.select(
            utc_date("broker_ts").alias("arrival_date"),
            lag_band(lag).alias("lag_band"),
            (utc_date("timestamp") < utc_date("broker_ts")).alias("stale"),
        )
        .groupBy("arrival_date", "lag_band")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("stale")).alias("stale_on_arrival"))
    )


def hot_originators(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The originating numbers with the most stored records per UTC day, with their share of the day.

    Records are counted per day and originator first (combined map-side);
    the per-day ranking then keeps only the top rows of each partition before
    the shuffle (Spark's window group limit), so a busy day never gathers all
    its originators in one task.  Day totals are summed from the same counts.
    """
    resolved = OR.resolve_customer(T.read_cleaned(spark, tables_dir)).withColumn("usage_date", utc_date("timestamp"))
    daily = resolved.groupBy("usage_date", F.col("customer_id").alias("originator")).agg(
        F.count(F.lit(1)).alias("records")
    )
    totals = daily.groupBy("usage_date").agg(F.sum("records").alias("day_records"))
    order = Window.partitionBy("usage_date").orderBy(F.desc("records"), F.asc_nulls_last("originator"))
    ranked = daily.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "usage_date").select(
        "usage_date",
        F.col("rank").cast("int").alias("rank"),
        "originator",
        "records",
        (F.col("records") / F.col("day_records")).alias("share"),
    )


def monthly_customer_statement(
    spark: SparkSession,
    tables_dir: str,
    rules: Rules = DEFAULT_RULES,
    details: DataFrame | None = None,
) -> DataFrame:
    """Per UTC month, customer and product: records, billable units, charges and unpriced records.

    The statement lines of a monthly invoice, built from per-record prices
    (allowances apply per record, as in rating).
    """
    return (
        _details(spark, tables_dir, rules, details)
        .withColumn("usage_month", F.trunc(utc_date("timestamp"), "month"))
        .groupBy("usage_month", "customer_id", "product_code")
        .agg(
            F.count(F.lit(1)).alias("records"),
            exact_sum("billable_units").alias("units"),
            _revenue().alias("charged"),
            F.count_if(_cost().isNull()).alias("unpriced"),
        )
    )


def monthly_bill(
    spark: SparkSession,
    tables_dir: str,
    rules: Rules = DEFAULT_RULES,
    details: DataFrame | None = None,
) -> DataFrame:
    """Monthly charges per customer and product with allowances and tiers applied to the month's total.

    Per-record rating grants the free allowance to every record; a monthly bill
    grants it once per month.  The month's units are summed first (combined
    map-side, so a heavy customer costs one row per task), then the tariff's
    formula is applied to the total.  per_record_cost is the sum of the
    per-record costs, for comparison; both are null when the product has no
    complete tariff.
    """
    rated = _details(spark, tables_dir, rules, details).withColumn(
        "usage_month", F.trunc(utc_date("timestamp"), "month")
    )
    tariff = ("rate_type", "free_units", "unit_price", "tier_threshold", "tier_price")
    totals = rated.groupBy("usage_month", "customer_id", "rate_plan_id", "product_code", *tariff).agg(
        F.count(F.lit(1)).alias("records"),
        exact_sum("billable_units").alias("units"),
        exact_sum("cost").alias("per_record_cost"),
    )
    monthly_cost = cost_expr(
        F.col("rate_type"),
        F.col("units"),
        F.col("free_units"),
        F.col("unit_price"),
        F.col("tier_threshold"),
        F.col("tier_price"),
    )
    return totals.select(
        "usage_month",
        "customer_id",
        "rate_plan_id",
        "product_code",
        "records",
        "units",
        monthly_cost.alias("monthly_cost"),
        "per_record_cost",
    )
