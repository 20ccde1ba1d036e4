"""Rating jobs over a folder of tables.

The stored cleaned records are joined to eligible subscribers, the product
catalog and the tariffs, missing data volumes are filled and each record is
priced.  Every function takes a Spark session and the folder of tables and
returns a DataFrame; the steps of the chain are exposed one by one so each
can be inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrflow import rules as R
from cdrflow.operators import rating as OR
from cdrflow.operators.keys import raise_on_repeats, repeated_lookup_keys, repeated_products
from cdrflow.operators.keys import reference_key_check as key_check
from cdrflow.rules import DEFAULT_RULES, Rules
from cdrflow.sources import csv, store
from cdrflow.sources import tables as T
from cdrflow.sources.console import preview


def _lookup_tables(spark: SparkSession, tables_dir: str):
    return T.read_subscribers(spark, tables_dir), T.read_catalog(spark, tables_dir), T.read_rate_plans(spark, tables_dir)


def rated_details(
    spark: SparkSession,
    tables_dir: str,
    rules: Rules = DEFAULT_RULES,
    status_rule: str = "final",
    subscriber_columns=(),
    cleaned: DataFrame | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Every matched stored record with lookups, units, cost and status (all columns).

    The records come from `cleaned` when given, else from the partitioned
    store at store_path (record_type restored from its folders), else from
    the cleaned_cdrs table of the folder.
    """
    subs, catalog, tariffs = _lookup_tables(spark, tables_dir)
    if cleaned is not None:
        records = cleaned
    elif store_path is not None:
        records = store.read_store(spark, store_path)
    else:
        records = T.read_cleaned(spark, tables_dir)
    return OR.rate_details(records, subs, catalog, tariffs, rules, status_rule, subscriber_columns)


def _subscribed(spark, tables_dir, rules):
    resolved = OR.resolve_customer(T.read_cleaned(spark, tables_dir))
    return OR.attach_plan(resolved, T.read_subscribers(spark, tables_dir), rules)


def eligible_subscribers(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active postpaid subscriber lines with their rate plan."""
    return OR.eligible_subscribers(T.read_subscribers(spark, tables_dir), rules)


def reference_key_check(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keys repeated among eligible subscribers, catalog products or tariff plan-product pairs."""
    subs, catalog, tariffs = _lookup_tables(spark, tables_dir)
    return key_check(OR.eligible_subscribers(subs, rules), catalog, tariffs)


def resolve_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The billed party of each stored record."""
    return OR.resolve_customer(T.read_cleaned(spark, tables_dir)).select("record_ID", "record_type", "customer_id")


def customer_mean_volume(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean known data volume per data user over the whole store."""
    return OR.customer_mean_volume(T.read_cleaned(spark, tables_dir), rules)


def join_subscribers(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stored records of eligible customers with their rate plan."""
    return _subscribed(spark, tables_dir, rules).select("record_ID", "customer_id", "record_type", "product_code", "rate_plan_id")


def join_catalog(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Subscriber-joined records with their product's rate type and unit."""
    catalog = T.read_catalog(spark, tables_dir)
    raise_on_repeats(map(tuple, repeated_products(catalog).limit(5).collect()))
    return OR.join_catalog(_subscribed(spark, tables_dir, rules), catalog).select(
        "record_ID", "customer_id", "product_code", "rate_plan_id", "rate_type", "unit"
    )


def join_tariffs(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Catalog-joined records with the tariff of their plan and product."""
    catalog, tariffs = T.read_catalog(spark, tables_dir), T.read_rate_plans(spark, tables_dir)
    raise_on_repeats(map(tuple, repeated_lookup_keys(catalog, tariffs).limit(5).collect()))
    joined = OR.join_catalog(_subscribed(spark, tables_dir, rules), catalog)
    return OR.join_tariffs(joined, tariffs).select(
        "record_ID",
        "customer_id",
        "product_code",
        "rate_plan_id",
        "rate_type",
        "unit_price",
        "free_units",
        "tier_threshold",
        "tier_price",
    )


def impute_volume(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Data records of eligible customers with the volume used for billing."""
    details = rated_details(spark, tables_dir, rules).where(F.col("record_type") == "data")
    return details.select(
        "record_ID",
        "customer_id",
        "data_volume_mb",
        "user_mean_mb",
        "imputed_mb",
        F.when(F.col("stored_status") == R.NEEDS_REVIEW, F.lit(R.IMPUTED))
        .otherwise(F.col("stored_status"))
        .alias("rating_status"),
    )


def billable_units(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Billable units of every record of an eligible customer."""
    return rated_details(spark, tables_dir, rules).select("record_ID", "record_type", "billable_units")


def price_flat(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cost of records of flat-rate products."""
    return (
        rated_details(spark, tables_dir, rules)
        .where(F.col("rate_type") == "flat")
        .select("record_ID", "product_code", "billable_units", "free_units", "unit_price", "cost")
    )


def price_tiered(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cost of records of tiered products."""
    return (
        rated_details(spark, tables_dir, rules)
        .where(F.col("rate_type") == "tiered")
        .select("record_ID", "product_code", "billable_units", "free_units", "tier_threshold", "cost")
    )


def rating_status(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Final status of each priced record next to its stored status."""
    return rated_details(spark, tables_dir, rules).select("record_ID", "cost", "stored_status", "rating_status")


def rate_cdrs(
    spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES, store_path: str | None = None
) -> DataFrame:
    """Batch rating of the cleaned records: the folder's table, or the partitioned store at store_path."""
    return rated_details(spark, tables_dir, rules, store_path=store_path).select(*OR.RATED_COLUMNS)


def rate_cdrs_literal_status(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Batch rating with the original status rule, kept for comparison."""
    return rated_details(spark, tables_dir, rules, status_rule="literal").select(*OR.RATED_COLUMNS)


def preview_rated(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES, n: int = 20) -> DataFrame:
    """Print up to n rated records untruncated and return them."""
    return preview(rate_cdrs(spark, tables_dir, rules), n)


def imputation_audit(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rated data records whose volume was filled, with the value used and its source."""
    details = rated_details(spark, tables_dir, rules)
    return details.where((F.col("record_type") == "data") & F.col("data_volume_mb").isNull()).select(
        "record_ID", "customer_id", "user_mean_mb", "imputed_mb", OR.imputation_source().alias("source")
    )


def rate_from_csv_lookups(
    cleaned: DataFrame,
    subscribers_csv: str,
    catalog_csv: str,
    rate_plans_csv: str,
    rules: Rules = DEFAULT_RULES,
    status_rule: str = "final",
    line_breaks: bool = False,
) -> DataFrame:
    """Rate cleaned records with subscribers, catalog and tariffs in the CSV form in which they are delivered.

    ``line_breaks`` says that subscriber fields may hold them; one task then reads each subscriber file.
    """
    spark = cleaned.sparkSession
    return OR.rate(
        cleaned,
        csv.read_subscribers_csv(spark, subscribers_csv, line_breaks),
        csv.read_catalog_csv(spark, catalog_csv),
        csv.read_rate_plans_csv(spark, rate_plans_csv),
        rules,
        status_rule,
    )
