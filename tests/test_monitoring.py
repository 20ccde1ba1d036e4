"""Overlapping calls and stream reports."""

from datetime import datetime

from pyspark.sql import functions as F

from cdrflow import schemas
from cdrflow.plans import fraud, mediation, mediation_sql, streams
from cdrflow.workspace import new_folder
from tests.oracle import assert_same, duck


def test_overlapping_calls_by_hand(spark):
    def call(name, caller, day, hour, minute, seconds):
        # made-up calls
        row = dict.fromkeys(schemas.CLEANED_FIELDS)
        row.update(record_ID=name, record_type="voice", timestamp=datetime(2026, 1, day, hour, minute), caller_id=caller)
        return tuple((row | {"duration_sec": seconds}).values())

    rows = [
        call("a", "x", 1, 23, 50, 1200),  # runs past midnight, until 00:10
        call("b", "x", 2, 0, 5, 600),
        call("b", "x", 2, 0, 5, 600),  # a stored copy, not another call
        call("c", "x", 2, 0, 15, 60),  # starts when b ends
        call("d", "y", 1, 8, 0, 60),
        call("e", "y", 1, 8, 1, 60),
        call("f", "z", 1, 8, 0, 60),
        call("g", "z", 1, 8, 0, 60),
        call("h", "z", 1, 7, 0, 3 * 86400),
        call("i", None, 1, 8, 0, 60),
        call("j", None, 1, 8, 0, 60),
        call("k", "y", 1, 8, 0, 0),
    ]
    folder = new_folder(spark, "tables")
    spark.createDataFrame(rows, schemas.CLEANED).write.parquet(f"{folder}/cleaned_cdrs.parquet")
    found = {tuple(row) for row in fraud.simultaneous_calls(spark, folder).collect()}
    assert found == {("x", 3, 2, 2, datetime(2026, 1, 2, 0, 5)), ("z", 3, 3, 3, datetime(2026, 1, 1, 8, 0))}


def test_overlapping_calls_match_a_comparison_of_all_pairs(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same(fraud.simultaneous_calls(spark, tables), duck(tables), fraud.SIMULTANEOUS_CALLS_SQL)


def test_null_statistics_of_a_stream_match_the_whole_table(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same(streams.stream_null_statistics(spark, tables), duck(tables), mediation_sql.STREAM_NULL_STATISTICS_SQL)


def test_service_preview_shows_cleaned_records_of_every_service(spark, sf001):
    shown = streams.stream_service_preview(spark, sf001)
    assert shown.columns == ["batch_id", *schemas.CLEANED_FIELDS]
    sizes = {(row.batch_id, row.record_type): row["count"] for row in shown.groupBy("batch_id", "record_type").count().collect()}
    assert {service for _, service in sizes} == {"voice", "sms", "data"}
    assert max(sizes.values()) <= 20
    cleaned = mediation.mediated(spark, sf001).select(*schemas.CLEANED_FIELDS)
    assert shown.select(*schemas.CLEANED_FIELDS).exceptAll(cleaned).count() == 0
    assert shown.where(F.col("batch_id").isNull()).count() == 0
