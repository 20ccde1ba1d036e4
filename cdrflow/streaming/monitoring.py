"""Watching a message stream: missing values per service, and previews of the cleaned records.

Each micro-batch is reported on the console as it comes, and the few rows
reported are appended to a folder.  A batch that is repeated after a failure is
reported again; readers take its last report only.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdrflow import schemas
from cdrflow.operators.mediation import clean_records, fresh_records, required_fields, route_by_service
from cdrflow.rules import DEFAULT_RULES, SERVICES, Rules
from cdrflow.sources.console import preview
from cdrflow.sources.messages import decode_messages

SHARED_FIELDS = ("record_ID", "cell_id", "technology", "product_code")
PREVIEW_ROWS = 20


def null_counts(routed: DataFrame) -> DataFrame:
    """``record_type, field, records, nulls`` for every field that belongs to a record's service."""
    fields = [f for f in schemas.RAW_FIELDS if f not in ("record_type", "timestamp")]
    counts = routed.groupBy("record_type").agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(F.col(f).isNull()).alias(f) for f in fields]
    )
    rows = F.lit(None)
    for service, own in schemas.SERVICE_FIELDS.items():
        found = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("nulls")) for f in (*SHARED_FIELDS, *own)])
        rows = F.when(F.col("record_type") == service, found).otherwise(rows)
    return counts.select("record_type", "records", F.inline(rows)).select("record_type", "field", "records", "nulls")


def _report(
    stream: DataFrame, shown: Callable[[DataFrame], DataFrame], path: str, checkpoint_path: str, available_now: bool
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = shown(batch).select(F.lit(batch_id).cast("long").alias("batch_id"), "*", F.current_timestamp().alias("reported_at"))
        rows.coalesce(1).write.mode("append").parquet(path)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """What was reported of each micro-batch, with its ``batch_id``."""
    last = F.max("reported_at").over(Window.partitionBy("batch_id"))
    return spark.read.parquet(path).withColumn("last", last).where("reported_at = last").drop("reported_at", "last")


def start_null_statistics(
    messages: DataFrame,
    path: str,
    checkpoint_path: str,
    as_of: date | str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Count missing values of each micro-batch's fresh records before they are cleaned."""
    routed = route_by_service(fresh_records(required_fields(decode_messages(messages, keep=())), as_of))
    # A batch has one row for each service and field.
    return _report(routed, lambda batch: preview(null_counts(batch), 100), path, checkpoint_path, available_now)


def start_service_preview(
    messages: DataFrame,
    path: str,
    checkpoint_path: str,
    as_of: date | str | None = None,
    rules: Rules = DEFAULT_RULES,
    rows: int = PREVIEW_ROWS,
    available_now: bool = False,
) -> StreamingQuery:
    """Show up to ``rows`` cleaned records of each service from every micro-batch."""

    def shown(batch: DataFrame) -> DataFrame:
        voice, sms, data = (preview(batch.where(F.col("record_type") == service), rows) for service in SERVICES)
        return voice.union(sms).union(data)

    cleaned = clean_records(decode_messages(messages, keep=()), as_of, rules).select(*schemas.CLEANED_FIELDS)
    return _report(cleaned, shown, path, checkpoint_path, available_now)
