"""Continuous mediation of the message stream into the cleaned store.

The stream applies exactly the batch cleaning rules (the same single-pass
filter and projection, no state between micro-batches) and appends to the
its own folder of the store through Spark's file sink, which records each
committed batch in that folder's _spark_metadata log.  With a checkpoint, a restart resumes from the
last committed batch: no message is lost and none is written twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdrflow import schemas
from cdrflow.operators.mediation import clean_records, reject_reason, stage_counts
from cdrflow.rules import DEFAULT_RULES, Rules
from cdrflow.sources.messages import decode_messages
from cdrflow.sources.store import stream_folder


def mediation_stream(
    messages: DataFrame,
    as_of: date | str | None = None,
    rules: Rules = DEFAULT_RULES,
    parallelism: int | None = None,
) -> DataFrame:
    """Cleaned records of a message stream, observed per micro-batch.

    Each batch's progress carries the 'mediation' metrics: input, required,
    fresh and cleaned records per service.  parallelism spreads each
    micro-batch over that many tasks before parsing, for sources that deliver
    a batch in fewer, larger partitions than there are cores.
    """
    if parallelism:
        messages = messages.repartition(parallelism)
    decoded = decode_messages(messages, keep=())
    observed = decoded.observe("mediation", *stage_counts(decoded, as_of, rules))
    return clean_records(observed, as_of, rules)


def start_mediation_stream(
    messages: DataFrame,
    store_path: str,
    checkpoint_path: str,
    as_of: date | str | None = None,
    rules: Rules = DEFAULT_RULES,
    processing_time: str | None = None,
    available_now: bool = False,
    query_name: str | None = None,
    parallelism: int | None = None,
) -> StreamingQuery:
    """Start appending the cleaned stream to a Parquet store partitioned by record_type.

    A checkpoint location is required.  By default the query runs with
    Spark's default trigger; processing_time sets a fixed interval (fewer,
    larger files) and available_now processes what is there and stops.
    """
    if not checkpoint_path:
        raise ValueError("a checkpoint location is required for exactly-once output")
    writer = (
        mediation_stream(messages, as_of, rules, parallelism)
        .select(*schemas.CLEANED_FIELDS)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("record_type")
        .option("checkpointLocation", checkpoint_path)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(stream_folder(store_path, checkpoint_path))


def start_quarantine_stream(
    messages: DataFrame,
    quarantine_path: str,
    checkpoint_path: str,
    as_of: date | str | None = None,
    rules: Rules = DEFAULT_RULES,
    processing_time: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Continuously append rejected messages with their reason, partitioned by reason.

    A second query on the same source as the mediation stream, with its own
    checkpoint: each rejected message lands exactly once, and together with
    the store every message is accounted for.
    """
    if not checkpoint_path:
        raise ValueError("a checkpoint location is required for exactly-once output")
    # The offsets of a bus repeat in each of its partitions.
    place = [name for name in ("msg_partition", "msg_offset") if name in messages.columns]
    decoded = decode_messages(messages, keep=place)
    rejects = (
        decoded.withColumn("reason", reject_reason(as_of, rules))
        .where(F.col("reason").isNotNull())
        .select(*place, "record_ID", "record_type", "reason")
    )
    writer = (
        rejects.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("reason")
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(quarantine_path)


def batch_metrics(query: StreamingQuery) -> list[dict]:
    """Per micro-batch mediation counts from the query's recent progress."""
    out = []
    for progress in query.recentProgress:
        metrics = (progress.observedMetrics or {}).get("mediation")
        if metrics is not None:
            out.append({"batch": progress.batchId, **metrics.asDict()})
    return out


def start_console_preview(stream: DataFrame, rows: int = 20, query_name: str | None = None) -> StreamingQuery:
    """Print up to `rows` untruncated rows of every micro-batch on the console (for watching a stream)."""
    writer = stream.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
    if query_name:
        writer = writer.queryName(query_name)
    return writer.outputMode("append").start()
