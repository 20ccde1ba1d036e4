"""Invoices, what calls cost to other networks, and revenue with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrflow.functions.aggregates import exact_sum, sum_parts, total_of_parts
from cdrflow.functions.text import region_key
from cdrflow.operators.numbering import number_rows
from cdrflow.plans.plan_history import subscriber_bill
from cdrflow.plans.rating import rated_details
from cdrflow.plans.rating_sql import rated_query
from cdrflow.plans.reports import utc_date
from cdrflow.rules import DEFAULT_RULES, UNKNOWN, Rules
from cdrflow.sources import tables as T
from cdrflow.workspace import materialize

TERMINATION_COSTS_SQL = """
WITH calls AS (
  SELECT row_number() OVER () AS id, date_trunc('month', "timestamp")::DATE AS month, callee_id,
         greatest(coalesce(duration_sec, 0), 0) AS seconds
  FROM cleaned_cdrs WHERE record_type = 'voice'
),
rates AS (
  SELECT id, arg_max(destination, length(prefix)) AS destination, arg_max(price_per_min, length(prefix)) AS price
  FROM calls JOIN carrier_rates ON starts_with(callee_id, prefix) AND callee_id <> 'inconnu' GROUP BY id
)
SELECT month, destination, count(*) AS calls, sum(seconds)::BIGINT AS seconds, coalesce(sum(seconds / 60 * price), 0) AS cost
FROM calls LEFT JOIN rates USING (id) GROUP BY month, destination
"""

_REGION = "lower(regexp_replace(nfc_normalize(region), '^[\\s\\v\\pZ]+|[\\s\\v\\pZ]+$', '', 'g'))"
REVENUE_SUBTOTALS_SQL = rated_query(f"""
SELECT 3 - (grouping(region) + grouping(rate_plan_id) + grouping(product_code))::INTEGER AS level, region, rate_plan_id,
       product_code, count(*) AS records, count(DISTINCT customer_id) AS customers,
       coalesce(sum(cost::DECIMAL(38, 9))::DOUBLE, 0) AS revenue
FROM (SELECT * REPLACE ({_REGION} AS region) FROM rated) GROUP BY ROLLUP (region, rate_plan_id, product_code)
""")


def invoice_run(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One invoice per customer and month, numbered without gaps by month and customer over all of them."""
    invoices = (
        subscriber_bill(spark, tables_dir, rules)
        .groupBy("month", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(exact_sum("charge"), F.lit(0.0)).alias("total"),
            F.count_if(F.col("charge").isNull()).alias("unpriced"),
        )
    )
    return number_rows(materialize(invoices, "invoices"), "invoice_number", "month", "customer_id")


def termination_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What other networks charge for ending the calls, per month and destination.

    A call has the rate of the longest prefix of the called number.  Calls are
    first added up per called number, and each number is looked up once, by its
    beginnings of every length that a prefix has.
    """
    rates = T.read_carrier_rates(spark, tables_dir)
    seconds = F.greatest(F.coalesce("duration_sec", F.lit(0)), F.lit(0)).cast("long")
    calls = (
        T.read_cleaned(spark, tables_dir)
        .where("record_type = 'voice'")
        .groupBy(F.trunc(utc_date("timestamp"), "month").alias("month"), "callee_id")
        .agg(F.count(F.lit(1)).alias("calls"), F.sum(seconds).alias("seconds"))
    )
    calls = materialize(calls, "calls-by-number")
    # No longer than the longest number.
    lengths = sorted(row[0] for row in rates.select(F.length("prefix")).distinct().collect())
    numbers = calls.select("callee_id").where(F.col("callee_id") != UNKNOWN).distinct()
    starts = F.filter(
        F.array(*[F.when(F.length("callee_id") >= n, F.substring("callee_id", 1, n)) for n in lengths]), lambda x: x.isNotNull()
    )
    found = (
        numbers.select("callee_id", F.explode(starts).alias("prefix"))
        .join(rates, "prefix")
        .groupBy("callee_id")
        .agg(F.max_by(F.struct("destination", "price_per_min"), F.length("prefix")).alias("rate"))
        .select("callee_id", "rate.*")
    )
    return (
        calls.join(found, "callee_id", "left")
        .groupBy("month", "destination")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("seconds").alias("seconds"),
            F.coalesce(exact_sum(F.col("seconds") / 60 * F.col("price_per_min"), scale=15), F.lit(0.0)).alias("cost"),
        )
    )


def revenue_subtotals(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue by region, plan and product (level 3), with subtotals (2 and 1) and the grand total (0).

    A column that a level does not group by is null, as are missing regions, plans and products; ``level`` tells them apart.
    """
    exact, beyond = sum_parts("cost")
    key = ["region", "rate_plan_id", "product_code"]
    # One row per customer, plan and product, from which all levels follow.
    customers = materialize(
        rated_details(spark, tables_dir, rules, subscriber_columns=("region",))
        .groupBy(*key, "customer_id")
        .agg(F.count(F.lit(1)).alias("records"), exact.alias("exact"), beyond.alias("beyond")),
        "customer-revenue",
    )
    names = customers.select(F.col("region").alias("stored")).distinct().withColumn("normal", region_key(F.col("stored")))
    named = customers.join(names, F.col("region").eqNullSafe(F.col("stored"))).withColumn("region", F.col("normal"))
    level = F.lit(3) - sum((F.grouping(name).cast("int") for name in key), F.lit(0))
    total = total_of_parts(F.sum("exact"), F.sum("beyond"))
    return (
        named.rollup(*key)
        .agg(
            level.alias("level"),
            F.sum("records").alias("records"),
            F.count_distinct("customer_id").alias("customers"),
            F.coalesce(total, F.lit(0.0)).alias("revenue"),
        )
        .select("level", *key, "records", "customers", "revenue")
    )
