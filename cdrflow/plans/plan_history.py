"""Rating and billing under the rate plan that a customer had at the time of each record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrflow.functions.aggregates import exact_sum
from cdrflow.functions.pricing import cost as cost_expr
from cdrflow.operators import rating as OR
from cdrflow.rules import DEFAULT_RULES, Rules
from cdrflow.sources import tables as T


def plan_in_force(history: Column, at: Column) -> Column:
    """The plan of the latest change at or before a time; null before the first and while there is none."""
    return F.array_max(F.filter(history, lambda change: change["valid_from"] <= at))["rate_plan_id"]


def _details(spark: SparkSession, tables_dir: str, rules: Rules) -> DataFrame:
    """Every record of an eligible customer, priced under the plan in force.

    A customer has few plan changes, so all of them travel with the customer's
    profile row, and the usage is joined once, as in ordinary rating.
    """
    changes = T.read_plan_changes(spark, tables_dir)
    history = changes.groupBy("customer_id").agg(
        F.collect_set(F.struct("valid_from", "rate_plan_id")).alias("plan_history")
    )
    lines = T.read_subscribers(spark, tables_dir)
    eligible = OR.eligible_subscribers(lines, rules, ("status", "subscription_type")).dropDuplicates(["customer_id"])
    resolved = OR.resolve_customer(T.read_cleaned(spark, tables_dir))
    lookups = OR.prepare_lookups(
        resolved,
        eligible.join(history, "customer_id", "left"),
        T.read_catalog(spark, tables_dir),
        T.read_rate_plans(spark, tables_dir),
        rules,
        ("plan_history",),
    )
    joined = OR.join_subscribers(resolved, lookups).withColumn(
        "rate_plan_id", plan_in_force(F.col("plan_history"), F.col("timestamp"))
    )
    return OR.price(OR.impute_volume(OR.join_tariffs(OR.join_catalog(joined, lookups.catalog), lookups.tariffs)))


def rate_at_plan_in_force(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stored records priced under the plan that their customer had at the time, at today's prices."""
    return _details(spark, tables_dir, rules).select(
        "record_ID", "customer_id", "rate_plan_id", *OR.RATED_COLUMNS[2:]
    )


def subscriber_bill(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly bill lines per customer, plan and product, with one allowance per line and month.

    ``record_charges`` is what the same records cost one by one, each with an
    allowance of its own.
    """
    tariff = ("rate_type", "free_units", "unit_price", "tier_threshold", "tier_price")
    month = F.trunc(F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone())), "month")
    lines = (
        _details(spark, tables_dir, rules)
        .groupBy(month.alias("month"), "customer_id", "rate_plan_id", "product_code", *tariff)
        .agg(
            F.count(F.lit(1)).alias("records"),
            exact_sum("billable_units").alias("units"),
            F.coalesce(exact_sum("cost"), F.lit(0.0)).alias("record_charges"),
        )
    )
    charge = cost_expr(*(F.col(c) for c in ("rate_type", "units", "free_units", "unit_price", "tier_threshold", "tier_price")))
    return lines.select(
        "month", "customer_id", "rate_plan_id", "product_code", "records", "units", charge.alias("charge"), "record_charges"
    )
