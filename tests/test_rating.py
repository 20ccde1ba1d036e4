"""Rating: lookups, imputation, pricing, status, key checks and the expected-result SQL."""

import pytest
from pyspark.sql import functions as F

from cdrflow import schemas
from cdrflow.operators import rating as OR
from cdrflow.operators.keys import DuplicateKeyError, repeated_lookup_keys
from cdrflow.operators.skew import heavy_keys, salted_join
from cdrflow.plans import rating as PR
from cdrflow.plans import rating_sql as SQL
from cdrflow.plans import reports_sql as RSQL
from cdrflow.plans import reports as RP
from cdrflow.sources import tables as T
from tests.oracle import assert_same, duck

ORACLE = {
    "eligible_subscribers": SQL.ELIGIBLE_SUBSCRIBERS_SQL,
    "reference_key_check": SQL.REFERENCE_KEY_CHECK_SQL,
    "resolve_customer": SQL.RESOLVE_CUSTOMER_SQL,
    "customer_mean_volume": SQL.CUSTOMER_MEAN_VOLUME_SQL,
    "join_subscribers": SQL.JOIN_SUBSCRIBERS_SQL,
    "join_catalog": SQL.JOIN_CATALOG_SQL,
    "join_tariffs": SQL.JOIN_TARIFFS_SQL,
    "impute_volume": SQL.IMPUTE_VOLUME_SQL,
    "billable_units": SQL.BILLABLE_UNITS_SQL,
    "price_flat": SQL.PRICE_FLAT_SQL,
    "price_tiered": SQL.PRICE_TIERED_SQL,
    "rating_status": SQL.RATING_STATUS_SQL,
    "rate_cdrs": SQL.RATE_CDRS_SQL,
    "rate_cdrs_literal_status": SQL.RATE_CDRS_LITERAL_STATUS_SQL,
    "imputation_audit": SQL.IMPUTATION_AUDIT_SQL,
}

REPORTS = {
    "customer_usage_summary": RSQL.CUSTOMER_USAGE_SUMMARY_SQL,
    "revenue_by_plan_product": RSQL.REVENUE_BY_PLAN_PRODUCT_SQL,
    "revenue_by_region": RSQL.REVENUE_BY_REGION_SQL,
    "daily_service_usage": RSQL.DAILY_SERVICE_USAGE_SQL,
    "top_customers_by_cost": RSQL.TOP_CUSTOMERS_BY_COST_SQL,
    "unmatched_usage": RSQL.UNMATCHED_USAGE_SQL,
    "upper_tier_usage": RSQL.UPPER_TIER_USAGE_SQL,
    "repeated_record_ids": RSQL.REPEATED_RECORD_IDS_SQL,
    "voice_call_costs": RSQL.VOICE_CALL_COSTS_SQL,
    "late_arrivals": RSQL.LATE_ARRIVALS_SQL,
    "hot_originators": RSQL.HOT_ORIGINATORS_SQL,
    "monthly_customer_statement": RSQL.MONTHLY_CUSTOMER_STATEMENT_SQL,
    "monthly_bill": RSQL.MONTHLY_BILL_SQL,
    "voice_destination_mix": RSQL.VOICE_DESTINATION_MIX_SQL,
    "cell_technology_usage": RSQL.CELL_TECHNOLOGY_USAGE_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_rating_matches_expected_sql(spark, sf001, name):
    assert_same(getattr(PR, name)(spark, sf001), duck(sf001), ORACLE[name])


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_match_expected_sql(spark, sf001, name):
    assert_same(getattr(RP, name)(spark, sf001), duck(sf001), REPORTS[name])


def test_repeated_eligible_subscriber_stops_rating(spark, odd):
    found = PR.reference_key_check(spark, odd)
    assert_same(found, duck(odd), SQL.REFERENCE_KEY_CHECK_SQL)
    key = found.where("lookup = 'subscriber'").first().key_value
    with pytest.raises(DuplicateKeyError, match="subscriber"):
        PR.rate_cdrs(spark, odd)
    assert key


def test_lookup_rows_are_joined_once(spark, sf001):
    joined = PR.join_subscribers(spark, sf001).count()
    assert PR.join_catalog(spark, sf001).count() == joined
    assert PR.join_tariffs(spark, sf001).count() == joined


def test_heavy_customers_are_salted_without_changing_results(spark, sf001):
    cleaned = T.read_cleaned(spark, sf001)
    subs, cat, tar = T.read_subscribers(spark, sf001), T.read_catalog(spark, sf001), T.read_rate_plans(spark, sf001)
    plain = OR.rate_details(cleaned, subs, cat, tar).select(*OR.RATED_COLUMNS)
    salted = OR.rate_details(cleaned, subs, cat, tar, rows_per_task=25).select(*OR.RATED_COLUMNS)
    resolved = OR.resolve_customer(cleaned)
    lookups = OR.prepare_lookups(resolved, subs, cat, tar, rows_per_task=25)
    assert lookups.heavy_customers.agg(F.max("_buckets")).first()[0] >= 2
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0


def test_salted_join_spreads_identical_rows(spark):
    # one key holds every row, all of them identical copies (made up for the test)
    key = F.substring(F.concat(F.lit("k"), F.col("id").cast("string")), 1, 1)  # "k", computed per row
    facts = spark.range(4000).select(key.alias("key"), F.lit(1).alias("v"))
    dim = spark.createDataFrame([("k", "dim")], "key string, d string")
    heavy = spark.createDataFrame([("k", 8)], "key string, _buckets int")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    saved = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        plain = salted_join(facts, dim, "key", heavy.where("false"))
        salted = salted_join(facts, dim, "key", heavy)

        def spread(df):
            return df.groupBy(F.spark_partition_id()).count().count()

        assert plain.count() == salted.count() == 4000
        assert spread(plain) == 1
        assert spread(salted) >= 4
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_every_heavy_key_is_split(spark):
    counts = spark.range(1000).select(F.col("id").cast("string").alias("key"), (F.col("id") + 1).alias("n"))
    found = {row.key: row._buckets for row in heavy_keys(counts, "key", "n", 100).collect()}
    assert len(found) == 900 and found["100"] == 2 and found["999"] == 10


def test_mean_volume_keeps_small_and_very_large_values(spark):
    rows = [("a", "data", v) for v in (0.004, 0.004, 0.001, None)] + [("b", "data", v) for v in (1e30, 3e30)]
    usage = spark.createDataFrame(rows, "user_id string, record_type string, data_volume_mb double")
    means = {row.customer_id: row.user_mean_mb for row in OR.customer_mean_volume(usage).collect()}
    assert means == {"a": pytest.approx(0.003), "b": pytest.approx(2e30)}


def test_keys_with_a_bar_inside_are_different(spark):
    tariffs = spark.createDataFrame([("A|B", "C"), ("A", "B|C"), ("X", "Y"), ("X", "Y"), (None, "Y"), (None, "Y")], "rate_plan_id string, product_code string")
    catalog = spark.createDataFrame([("p",)], "product_code string")
    assert [tuple(row) for row in repeated_lookup_keys(catalog, tariffs).collect()] == [("tariff", "X|Y", 2)]


def test_imputation_by_hand(spark):
    # made-up store: one customer with volumes 100, 300 and null, one with only nulls
    rows = [
        ("a1", "data", "212600000001", 100.0, 60, "DATA_STANDARD", "ready"),
        ("a2", "data", "212600000001", 300.0, 60, "DATA_STANDARD", "ready"),
        ("a3", "data", "212600000001", None, 60, "DATA_STANDARD", "needs_review"),
        ("b1", "data", "212600000002", None, -1, "DATA_STANDARD", "needs_review"),
        ("c1", "data", "212600000003", 10.0, 5, "DATA_PROMO", "ready"),
    ]
    cleaned = spark.createDataFrame(
        rows, "record_ID string, record_type string, user_id string, data_volume_mb double, "
        "session_duration_sec int, product_code string, rating_status string"
    )
    for f in schemas.CLEANED.fields:
        if f.name not in cleaned.columns:
            cleaned = cleaned.withColumn(f.name, F.lit(None).cast(f.dataType))
    subs = spark.createDataFrame(
        [(c, "2025-01-01", "postpaid", "active", "R", "Basic") for c in ("212600000001", "212600000002", "212600000003")],
        schemas.SUBSCRIBERS,
    )
    catalog = spark.createDataFrame([("DATA_STANDARD", "data", "MB", "flat", None)], schemas.CATALOG)
    tariffs = spark.createDataFrame([("Basic", "DATA_STANDARD", "data", 0.02, 0, None, None)], schemas.RATE_PLANS)
    got = {r.record_ID: r for r in OR.rate_details(cleaned, subs, catalog, tariffs).collect()}
    assert got["a3"].imputed_mb == 200.0 and got["a3"].rating_status == "imputed"
    assert got["b1"].billable_units == 0.0 and got["b1"].cost == 0.0 and got["b1"].rating_status == "imputed"
    assert got["c1"].cost is None and got["c1"].rating_status == "unmatched"
    assert got["a1"].rating_status == "rated" and got["a1"].cost == pytest.approx(2.0)


def test_preview_returns_rows_it_prints(spark, sf001, capsys):
    shown = PR.preview_rated(spark, sf001)
    rows = shown.collect()
    assert len(rows) == 20
    full = PR.rate_cdrs(spark, sf001)
    assert shown.exceptAll(full).count() == 0
    out = capsys.readouterr().out
    assert rows[0].record_ID in out


def test_reports_from_one_rating_pass(spark, sf001):
    from cdrflow.plans.end_to_end import rate_and_report
    from cdrflow.workspace import new_folder

    written = rate_and_report(spark, sf001, new_folder(spark, "test-reports"))
    con = duck(sf001)
    for name in ("revenue_by_plan_product", "revenue_by_region", "top_customers_by_cost", "upper_tier_usage"):
        assert_same(spark.read.parquet(written[name]), con, REPORTS[name])


STORE_AND_MESSAGE_REPORTS = ("repeated_record_ids", "late_arrivals", "hot_originators", "voice_destination_mix",
                             "cell_technology_usage")


@pytest.mark.parametrize("name", STORE_AND_MESSAGE_REPORTS)
def test_unrated_reports_on_odd_rows(spark, odd, name):
    assert_same(getattr(RP, name)(spark, odd), duck(odd), REPORTS[name])


@pytest.mark.parametrize("name", ["customer_mean_volume", "resolve_customer", "eligible_subscribers"])
def test_lookup_queries_on_odd_rows(spark, odd, name):
    assert_same(getattr(PR, name)(spark, odd), duck(odd), ORACLE[name])


def test_rating_a_partitioned_store_equals_rating_the_table(spark, sf001):
    from cdrflow.plans import exchange
    from cdrflow.workspace import new_folder

    path = new_folder(spark, "test-rate-store")
    exchange.cleaned_store_roundtrip(spark, sf001, path)
    from_store = PR.rate_cdrs(spark, sf001, store_path=path)
    from_table = PR.rate_cdrs(spark, sf001)
    assert from_store.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_store).count() == 0


def test_many_records_without_customer_do_not_break_salting(spark):
    # made-up store: most voice records have no caller, one customer is busy
    rows = [(f"n{i}", "voice", None, 60, "VOICE_NAT", "ready") for i in range(60)]
    rows += [(f"b{i}", "voice", "212600000001", 200, "VOICE_NAT", "ready") for i in range(40)]
    cleaned = spark.createDataFrame(
        rows, "record_ID string, record_type string, caller_id string, duration_sec int, product_code string, "
        "rating_status string"
    )
    for f in schemas.CLEANED.fields:
        if f.name not in cleaned.columns:
            cleaned = cleaned.withColumn(f.name, F.lit(None).cast(f.dataType))
    subs = spark.createDataFrame([("212600000001", "2025-01-01", "postpaid", "active", "R", "Basic")], schemas.SUBSCRIBERS)
    catalog = spark.createDataFrame([("VOICE_NAT", "voice", "second", "flat", None)], schemas.CATALOG)
    tariffs = spark.createDataFrame([("Basic", "VOICE_NAT", "voice", 0.01, 100, None, None)], schemas.RATE_PLANS)
    resolved = OR.resolve_customer(cleaned)
    lookups = OR.prepare_lookups(resolved, subs, catalog, tariffs, rows_per_task=10)
    assert [tuple(row) for row in lookups.heavy_customers.collect()] == [("212600000001", 4)]
    rated = OR.rate_details(cleaned, subs, catalog, tariffs, rows_per_task=10).collect()
    assert len(rated) == 40 and all(r.cost == pytest.approx(1.0) for r in rated)
