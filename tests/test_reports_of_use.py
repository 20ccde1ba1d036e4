"""Consistency, behaviour and billing jobs, compared with SQL over the whole tables and with small tables made up here."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cdrflow import schemas
from cdrflow.operators.comparison import differing_rows
from cdrflow.operators.numbering import number_rows
from cdrflow.plans import billing, consistency, mediation, plan_history, reports
from cdrflow.sources import store, tables
from cdrflow.workspace import new_folder
from tests.oracle import assert_same, duck

AS_OF = "2026-03-01"


@pytest.mark.parametrize(
    "job, sql",
    [
        (consistency.store_comparison, consistency.STORE_COMPARISON_SQL),
        (billing.termination_costs, billing.TERMINATION_COSTS_SQL),
    ],
)
def test_results_match_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        found = job(spark, folder)
        assert found.count() > 0
        assert_same(found, duck(folder), sql, digits=9)


def test_revenue_subtotals(spark, sf001):
    found = billing.revenue_subtotals(spark, sf001)
    assert_same(found, duck(sf001), billing.REVENUE_SUBTOTALS_SQL, digits=12)
    regions = found.where("level = 1").select("region", "customers", "records", "revenue")
    assert regions.exceptAll(reports.revenue_by_region(spark, sf001)).isEmpty()


def used(minutes, user="a", volume=1.0, cell="inconnu"):
    row = dict.fromkeys(schemas.CLEANED_FIELDS)
    at = datetime(2026, 1, 1, 23) + timedelta(minutes=minutes)
    row.update(record_ID=str(minutes), record_type="data", timestamp=at, user_id=user, data_volume_mb=volume, cell_id=cell)
    return tuple(row.values())


def cleaned(spark, rows):
    folder = new_folder(spark, "tables")
    spark.createDataFrame(rows, schemas.CLEANED).write.parquet(f"{folder}/cleaned_cdrs.parquet")
    return folder


def test_invoices_are_numbered_without_gaps(spark, sf001):
    found = billing.invoice_run(spark, sf001).collect()
    lines = plan_history.subscriber_bill(spark, sf001)
    assert [r.invoice_number for r in sorted(found, key=lambda r: (r.month, r.customer_id.encode()))] == list(range(1, len(found) + 1))
    assert len(found) == lines.select("month", "customer_id").distinct().count()
    assert sum(r.lines for r in found) == lines.count()
    assert sum(r.unpriced for r in found) == lines.where("charge IS NULL").count()
    assert sum(r.total for r in found) == pytest.approx(lines.agg(F.sum("charge")).first()[0])


def test_numbers_of_rows_in_many_tasks(spark):
    rows = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("x"), F.lit(date(2026, 1, 1)).alias("d"))
    assert number_rows(rows, "n", "d", "x").where("n <> x + 1").isEmpty()
    assert number_rows(rows.where("x < 0"), "n", "d", "x").isEmpty()


def test_rows_that_differ_only_in_where_a_null_is(spark):
    at = datetime(2026, 1, 1)
    schema = "at timestamp, a string, b string, c double"
    left = spark.createDataFrame([(at, "x", None, 0.0), (at, "y", "y", float("nan")), (None, "n", None, 1.0), (None, "n", None, 1.0)], schema)
    right = spark.createDataFrame([(at, None, "x", -0.0), (at, "y", "y", float("nan")), (None, "n", None, 1.0)], schema)
    found = sorted(map(str, differing_rows(left, right, "at", "l", "r").select("a", "b", "l", "r").collect()))
    assert found == ["Row(a='n', b=None, l=2, r=1)", "Row(a='x', b=None, l=1, r=0)", "Row(a=None, b='x', l=0, r=1)"]


def test_lost_usage_is_recovered_once(spark, sf0001):
    messages, path = tables.read_messages(spark, sf0001), new_folder(spark, "store")
    mediation.run_mediation(messages.where("msg_offset % 100 > 20"), path, AS_OF)
    lost = consistency.recover_lost_usage(messages, path, AS_OF)
    due = mediation.mediated(spark, sf0001, AS_OF).select(*schemas.CLEANED_FIELDS)
    stored = store.read_store(spark, path)
    assert lost.count() > 0 and stored.count() == due.count() and stored.exceptAll(due).isEmpty()
    assert consistency.recover_lost_usage(messages, path, AS_OF).isEmpty()
