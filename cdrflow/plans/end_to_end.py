"""End-to-end jobs that take every input and output location as an argument."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cdrflow import schemas
from cdrflow.operators import rating as OR
from cdrflow.operators.keys import require_unique_keys
from cdrflow.plans import reports
from cdrflow.plans.mediation import run_mediation
from cdrflow.plans.rating import rated_details
from cdrflow.rules import DEFAULT_RULES, Rules
from cdrflow.sources import store
from cdrflow.workspace import spread


def mediate_and_rate(
    spark: SparkSession,
    messages_path: str,
    store_path: str,
    subscribers_path: str,
    catalog_path: str,
    rate_plans_path: str,
    as_of: date | str | None = None,
    rules: Rules = DEFAULT_RULES,
    status_rule: str = "final",
) -> DataFrame:
    """Mediate new messages into the store, then rate the whole store.

    Lookup keys are validated, the new records are added to the store
    (partitioned by record_type), and the store - history and new records alike -
    is rated, so customer mean volumes cover both.  A run can be repeated after
    a failure: messages that the store already has are not added again.
    """
    subscribers = spark.read.schema(schemas.SUBSCRIBERS).parquet(subscribers_path)
    catalog = spark.read.schema(schemas.CATALOG).parquet(catalog_path)
    tariffs = spark.read.schema(schemas.RATE_PLANS).parquet(rate_plans_path)
    require_unique_keys(OR.eligible_subscribers(subscribers, rules), catalog, tariffs)
    messages = spark.read.schema(schemas.MESSAGE).parquet(messages_path)
    run_mediation(spread(messages), store_path, as_of, rules, store.delivery_name(messages))
    cleaned = store.read_store(spark, store_path)
    return OR.rate(cleaned, subscribers, catalog, tariffs, rules, status_rule)


RATED_STORE_REPORTS = (
    "customer_usage_summary",
    "revenue_by_plan_product",
    "revenue_by_region",
    "daily_service_usage",
    "top_customers_by_cost",
    "unmatched_usage",
    "upper_tier_usage",
    "monthly_customer_statement",
    "monthly_bill",
)


def rate_and_report(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    names=RATED_STORE_REPORTS,
) -> dict:
    """Rate the store once, keep the rated records, and write every rated-store report from them.

    The rating join - the one large shuffle - runs a single time; each report
    is then a small aggregation over the written rated records.  Returns the
    folder written for each output; one that exists is an error.
    """
    details_path = f"{out_dir.rstrip('/')}/rated_details"
    rated_details(spark, tables_dir, rules, subscriber_columns=("region",)).write.parquet(details_path)
    details = spark.read.parquet(details_path)
    written = {"rated_details": details_path}
    for name in names:
        path = f"{out_dir.rstrip('/')}/{name}"
        getattr(reports, name)(spark, tables_dir, rules, details=details).write.parquet(path)
        written[name] = path
    return written
