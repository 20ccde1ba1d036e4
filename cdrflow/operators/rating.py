"""Rating: join cleaned records to subscribers, products and tariffs, then price them.

Plan shape, chosen for very large usage tables:

* Per-customer statistics (record count, exact volume sum and count) come from
  one aggregation combined map-side, so a hot customer never reaches a single
  task with its raw rows.  They are written once to the checkpoint folder:
  the same table feeds the heavy-key detection and the mean volumes.
* Eligible subscribers and their mean volume form one profile row per
  customer; records meet it in a single join on customer_id, salted for the
  heavy customers only.
* The catalog and tariffs carry no join hint: Spark broadcasts them by their
  measured size, and splits popular products if it has to shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cdrflow.functions.aggregates import exact_mean
from cdrflow.functions.pricing import cost as cost_expr
from cdrflow.functions.pricing import final_status, literal_status
from cdrflow.operators import skew
from cdrflow.operators.keys import raise_on_repeats, repeated_lookup_keys, repeated_subscribers
from cdrflow.rules import DEFAULT_RULES, Rules
from cdrflow.workspace import materialize


def _rt() -> Column:
    return F.col("record_type")


def customer_expr() -> Column:
    """The billed party: caller for voice, sender for SMS, otherwise the data user."""
    return (
        F.when(_rt() == "voice", F.col("caller_id"))
        .when(_rt() == "sms", F.col("sender_id"))
        .otherwise(F.col("user_id"))
    )


def resolve_customer(cleaned: DataFrame) -> DataFrame:
    """Add customer_id, the billed party of each record."""
    return cleaned.withColumn("customer_id", customer_expr())


def eligible_subscribers(subscribers: DataFrame, rules: Rules = DEFAULT_RULES, extra=()) -> DataFrame:
    """Active postpaid lines with their rate plan; status and type match exactly."""
    return subscribers.where(
        (F.col("status") == rules.eligible_status) & (F.col("subscription_type") == rules.eligible_subscription)
    ).select("customer_id", "rate_plan_id", *extra)


def customer_mean_volume(cleaned: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean of the known data volumes per data user, over every stored data record."""
    return (
        cleaned.where(_rt() == "data")
        .groupBy(F.col("user_id").alias("customer_id"))
        .agg(exact_mean("data_volume_mb", rules.volume_scale).alias("user_mean_mb"))
    )


def customer_stats(resolved: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Records per customer and the mean of its data volumes (null without any)."""
    volume = F.when(_rt() == "data", F.col("data_volume_mb"))
    return resolved.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("records"),
        exact_mean(volume, rules.volume_scale).alias("user_mean_mb"),
    )


@dataclass
class Lookups:
    """The dimension tables rating needs, validated and ready to join."""

    profile: DataFrame  # customer_id, rate_plan_id, user_mean_mb, extra subscriber columns
    catalog: DataFrame
    tariffs: DataFrame
    heavy_customers: DataFrame  # customer_id and the number of tasks that its records are spread over


def customer_profile(stats: DataFrame, eligible: DataFrame, extra=()) -> DataFrame:
    """One row per customer seen in usage (``stats``, as customer_stats gives them) or among eligible lines.

    Columns: customer_id, records (usage rows), user_mean_mb, lines (eligible
    subscriber rows carrying the number, null when none), rate_plan_id and the
    extra subscriber columns.  Both sides are aggregated before they meet, so
    the join is one-to-one whatever the skew of the usage.
    """
    lines = (
        eligible.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.first("rate_plan_id").alias("rate_plan_id"),
            *[F.first(c).alias(c) for c in extra],
        )
    )
    return stats.join(lines, "customer_id", "full_outer")


def prepare_lookups(
    resolved: DataFrame,
    subscribers: DataFrame,
    catalog: DataFrame,
    tariffs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    subscriber_columns=(),
    check_keys: bool = True,
    rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK,
    stats: DataFrame | None = None,
) -> Lookups:
    """Validate lookup keys, build the customer profile and find heavy customers.

    ``stats`` replaces customer_stats where they are known without reading the usage.

    The profile is written once to the checkpoint folder.  An observation on
    that write tells whether any subscriber line repeats, and only then are
    the repeats read from it.
    """
    extra = tuple(subscriber_columns)
    observation = Observation("customer-profile")
    if stats is None:
        stats = customer_stats(resolved, rules)
    profile = materialize(
        customer_profile(stats, eligible_subscribers(subscribers, rules, extra), extra).observe(
            observation, F.count_if(F.col("lines") > 1).alias("repeated")
        ),
        "customer-profile",
    )
    if check_keys:
        found = [tuple(row) for row in repeated_lookup_keys(catalog, tariffs).limit(5).collect()]
        if observation.get["repeated"]:
            repeated = profile.where(F.col("lines") > 1).select("customer_id", "lines").limit(5).collect()
            found = [("subscriber", *row) for row in repeated] + found
        raise_on_repeats(found)
    return Lookups(
        profile.where(F.col("lines").isNotNull()).select("customer_id", "rate_plan_id", "user_mean_mb", *extra),
        catalog,
        tariffs,
        skew.heavy_keys(profile, "customer_id", "records", rows_per_task),
    )


def join_subscribers(resolved: DataFrame, lookups: Lookups) -> DataFrame:
    """Keep records of eligible customers and attach their plan, mean volume and profile columns."""
    return skew.salted_join(resolved, lookups.profile, "customer_id", lookups.heavy_customers, "inner")


def attach_plan(
    resolved: DataFrame,
    subscribers: DataFrame,
    rules: Rules = DEFAULT_RULES,
    rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Keep records of eligible customers and attach their rate plan alone, for jobs that don't price them."""
    eligible = eligible_subscribers(subscribers, rules)
    raise_on_repeats(map(tuple, repeated_subscribers(eligible).limit(5).collect()))
    records = resolved.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"))
    heavy = skew.heavy_keys(records, "customer_id", "records", rows_per_task)
    return skew.salted_join(resolved, eligible, "customer_id", heavy, "inner")


def join_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach rate_type and unit by exact product_code; no match leaves them null."""
    products = catalog.select("product_code", "rate_type", "unit", F.lit(True).alias("in_catalog"))
    return df.join(products, "product_code", "left")


def join_tariffs(df: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Attach the tariff of the record's plan and product; no match leaves nulls."""
    prices = tariffs.select(
        "rate_plan_id",
        "product_code",
        "unit_price",
        "free_units",
        "tier_threshold",
        "tier_price",
        F.lit(True).alias("in_tariff"),
    )
    return df.join(prices, ["rate_plan_id", "product_code"], "left")


def impute_volume(df: DataFrame) -> DataFrame:
    """imputed_mb: the volume, else the customer's mean, else 0.0."""
    return df.withColumn(
        "imputed_mb", F.coalesce(F.col("data_volume_mb"), F.col("user_mean_mb"), F.lit(0.0))
    )


def billable_units_expr() -> Column:
    """Seconds for voice (null or negative as 0), 1 per SMS, otherwise the imputed megabytes."""
    seconds = F.greatest(F.coalesce(F.col("duration_sec"), F.lit(0)), F.lit(0))
    return (
        F.when(_rt() == "voice", seconds.cast("double"))
        .when(_rt() == "sms", F.lit(1.0))
        .otherwise(F.col("imputed_mb"))
    )


def price(df: DataFrame, status_rule: str = "final") -> DataFrame:
    """Add billable_units, cost and the final rating_status (stored status kept as stored_status)."""
    priced = df.withColumn("billable_units", billable_units_expr()).withColumn(
        "cost",
        cost_expr(
            F.col("rate_type"),
            F.col("billable_units"),
            F.col("free_units"),
            F.col("unit_price"),
            F.col("tier_threshold"),
            F.col("tier_price"),
        ),
    )
    priced = priced.withColumnRenamed("rating_status", "stored_status")
    if status_rule == "final":
        status = final_status(F.col("cost"), F.col("stored_status"))
    elif status_rule == "literal":
        status = literal_status(F.col("cost"), F.col("data_volume_mb"), F.col("duration_sec"))
    else:
        raise ValueError(f"unknown status rule {status_rule!r}")
    return priced.withColumn("rating_status", status)


def rate_details(
    cleaned: DataFrame,
    subscribers: DataFrame,
    catalog: DataFrame,
    tariffs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    status_rule: str = "final",
    subscriber_columns=(),
    rows_per_task: int = skew.DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Every matched record with its lookups, units, cost and status, before the final projection."""
    resolved = resolve_customer(cleaned)
    lookups = prepare_lookups(
        resolved, subscribers, catalog, tariffs, rules, subscriber_columns, rows_per_task=rows_per_task
    )
    return price_records(resolved, lookups, status_rule)


def price_records(resolved: DataFrame, lookups: Lookups, status_rule: str = "final") -> DataFrame:
    """Join records with a customer_id to prepared lookups and price them; other columns are passed on."""
    joined = join_catalog(join_subscribers(resolved, lookups), lookups.catalog)
    return price(impute_volume(join_tariffs(joined, lookups.tariffs)), status_rule)


RATED_COLUMNS = ("record_ID", "customer_id", "product_code", "billable_units", "unit_price", "cost", "rating_status")


def rate(
    cleaned: DataFrame,
    subscribers: DataFrame,
    catalog: DataFrame,
    tariffs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    status_rule: str = "final",
) -> DataFrame:
    """Rated records: record_ID, customer_id, product_code, billable_units, unit_price, cost, rating_status."""
    return rate_details(cleaned, subscribers, catalog, tariffs, rules, status_rule).select(*RATED_COLUMNS)


def unmatched_cause() -> Column:
    """Why a record has no price: no catalog row, no tariff row, or an incomplete tariff."""
    return (
        F.when(F.col("in_catalog").isNull(), F.lit("no_product"))
        .when(F.col("in_tariff").isNull(), F.lit("no_tariff"))
        .otherwise(F.lit("incomplete_tariff"))
    )


def imputation_source() -> Column:
    return F.when(F.col("user_mean_mb").isNotNull(), F.lit("customer_mean")).otherwise(F.lit("zero"))

