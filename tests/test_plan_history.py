"""Rating under the plan in force, monthly bills, and repeated deliveries, on small tables made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F

from cdrflow import schemas
from cdrflow.plans import mediation, plan_history, rating
from cdrflow.workspace import new_folder


def test_bill_under_changing_plans_by_hand(spark):
    folder, caller = new_folder(spark, "tables"), "212600000001"

    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    def call(name, day, seconds):
        row = dict.fromkeys(schemas.CLEANED_FIELDS)
        row.update(record_ID=name, record_type="voice", timestamp=datetime(2026, 1, day, 12), caller_id=caller)
        return tuple((row | {"duration_sec": seconds, "product_code": "V", "rating_status": "ready"}).values())

    table("cleaned_cdrs", [call("a", 1, 60), call("b", 10, 80), call("c", 11, 80), call("d", 20, 50), call("e", 25, 50)], schemas.CLEANED)
    line = (caller, None, "postpaid", "active", None, "Today")
    table("subscribers", [line, line], schemas.SUBSCRIBERS)
    changes = [(5, "Basic"), (15, None), (22, "Smart")]
    table("plan_changes", [(caller, datetime(2026, 1, day), plan) for day, plan in changes], schemas.PLAN_CHANGES)
    table("product_catalog", [("V", "voice", "second", "flat", None)], schemas.CATALOG)
    table("rate_plans", [("Basic", "V", "voice", 2.0, 100, None, None), ("Smart", "V", "voice", 1.0, 10, None, None)], schemas.RATE_PLANS)

    rated = {r.record_ID: (r.rate_plan_id, r.cost, r.rating_status) for r in plan_history.rate_at_plan_in_force(spark, folder).collect()}
    none = (None, None, "unmatched")
    assert rated == {"a": none, "b": ("Basic", 0, "rated"), "c": ("Basic", 0, "rated"), "d": none, "e": ("Smart", 40, "rated")}
    bill = {r.rate_plan_id: (r.records, r.units, r.charge, r.record_charges) for r in plan_history.subscriber_bill(spark, folder).collect()}
    assert bill == {None: (2, 110, None, 0), "Basic": (2, 160, 120, 0), "Smart": (1, 50, 40, 40)}


def test_the_plan_in_force_today_gives_the_ordinary_rating(spark, sf0001):
    now = rating.rated_details(spark, sf0001).select("record_ID", "customer_id", "rate_plan_id", "cost")
    then = plan_history.rate_at_plan_in_force(spark, sf0001).select(now.columns)
    assert now.count() == then.count()
    same = now.distinct().alias("n").join(then.distinct().alias("t"), ["record_ID", "customer_id", "rate_plan_id"])
    assert same.count() > 0
    assert now.join(then, now.columns[:3], "left_semi").exceptAll(then.join(now, now.columns[:3], "left_semi")).count() == 0


def test_each_record_is_kept_once_in_its_latest_version(spark, sf001):
    found = mediation.deduplicate_usage(spark, sf001)
    kept = mediation.mediated(spark, sf001)
    assert found.agg(F.sum("deliveries")).first()[0] == kept.count()
    assert found.where("record_ID IS NOT NULL").groupBy("record_ID").count().where("count > 1").count() == 0
    assert found.where("deliveries > 1").count() > 0
