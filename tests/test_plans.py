"""Physical plan checks: the shapes the jobs rely on to scale."""

from collections import Counter

from cdrflow.operators import rating as OR
from cdrflow.plans import mediation as PM
from cdrflow.plans import reports as RP
from cdrflow.sources import tables as T


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_mediation_parses_once_and_never_shuffles_by_key(spark, sf001):
    plan = PM.mediated(spark, sf001, "2026-03-01")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert "hashpartitioning" not in plan
    assert "EvalPython" not in plan


def test_rating_salts_customers_and_leaves_small_lookups_to_spark(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = T.read_cleaned(spark, sf001)
        rated = OR.rate_details(
            cleaned, T.read_subscribers(spark, sf001), T.read_catalog(spark, sf001), T.read_rate_plans(spark, sf001),
            rows_per_task=200,
        ).select(*OR.RATED_COLUMNS)
        plan = executed_plan(rated)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") >= 2
    assert "hashpartitioning(product_code" not in plan
    assert "hashpartitioning(customer_id" in plan and "_bucket" in plan
    assert "EvalPython" not in plan


def test_per_day_ranking_limits_before_the_shuffle(spark, sf001):
    plan = executed_plan(RP.hot_originators(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_results_do_not_depend_on_partitioning(spark, sf001):
    first = RP.revenue_by_plan_product(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = RP.revenue_by_plan_product(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert Counter(first) == Counter(second)


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from cdrflow.plans import mediation as PM

    def run():
        fresh = PM.fresh_records(spark, sf001).count()
        daily = Counter(RP.daily_service_usage(spark, sf001).collect())
        return fresh, daily

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == tokyo
