"""Round trips through the formats the jobs exchange: the Parquet store, CSV and bus messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrflow import schemas
from cdrflow.plans.mediation import decoded_messages
from cdrflow.sources import csv, store
from cdrflow.sources import tables as T
from cdrflow.sources.messages import encode_messages
from cdrflow.workspace import new_folder

# Expected-result SQL (DuckDB): a lossless round trip returns the table itself.
CLEANED_STORE_ROUNDTRIP_SQL = """SELECT record_ID, record_type, "timestamp", cell_id, technology, caller_id, callee_id,
  duration_sec, sender_id, receiver_id, user_id, data_volume_mb, session_duration_sec, product_code, rating_status
FROM cleaned_cdrs"""
EXPORT_SUBSCRIBERS_CSV_SQL = """SELECT customer_id, activation_date, subscription_type, status, region, rate_plan_id
FROM subscribers"""


def cleaned_store_roundtrip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the cleaned records as a store partitioned by record_type and read it back."""
    target = path or new_folder(spark, "store-copy")
    store.write_store(T.read_cleaned(spark, tables_dir), target, mode="append")
    return store.read_store(spark, target)


def export_subscribers_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export subscribers as a UTF-8 CSV folder with a header and read it back as text."""
    target = path or new_folder(spark, "subscribers-csv")
    csv.write_csv(T.read_subscribers(spark, tables_dir), target)
    return csv.read_subscribers_csv(spark, target, line_breaks=True).select(*schemas.SUBSCRIBERS.fieldNames())


def publish_cdr_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records with a record_ID, encoded back into keyed JSON messages."""
    records = decoded_messages(spark, tables_dir).where(F.col("record_ID").isNotNull())
    return encode_messages(records)
