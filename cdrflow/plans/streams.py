"""Streaming jobs over a folder of tables: the message table is read as a stream.

Each job runs the stream until every available message is processed
(availableNow) and returns what it wrote.  Outputs and checkpoints go to
fresh folders under the session's checkpoint directory unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrflow import schemas
from cdrflow.rules import CYCLE_START, DEFAULT_RULES, Rules
from cdrflow.operators import rating as OR
from cdrflow.sources import store
from cdrflow.sources import tables as T
from cdrflow.sources.messages import decode_messages, read_message_files_stream
from cdrflow.streaming import monitoring, start_mediation_stream, start_publish_stream, start_quarantine_stream
from cdrflow.streaming import alerts, traffic
from cdrflow.workspace import new_folder, parse_tasks, spread

MESSAGE_TABLE = "cdr_messages.parquet"
GROUP_TABLE = "group_messages.parquet"
# Charges of a month above which a customer is reported.
SPEND_LIMIT = 50.0
# Files of the message table that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def message_stream(
    spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH, name: str = MESSAGE_TABLE
) -> DataFrame:
    """A message table of a folder of tables, a file or a folder of files, as a stream.

    A stream's source must be a folder or a pattern, so the table's own name
    is written as a pattern that only it matches.
    """
    table = f"{tables_dir.rstrip('/')}/{name[:-1]}[{name[-1]}]"
    return read_message_files_stream(spark, table, files_per_batch)


def stream_mediation(
    spark: SparkSession,
    tables_dir: str,
    as_of=CYCLE_START,
    rules: Rules = DEFAULT_RULES,
    store_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Mediate the message stream into a partitioned store and return the store's rows."""
    out = store_path or new_folder(spark, "stream-store")
    checkpoint = checkpoint_path or new_folder(spark, "stream-checkpoint")
    query = start_mediation_stream(
        message_stream(spark, tables_dir),
        out,
        checkpoint,
        as_of,
        rules,
        available_now=True,
        parallelism=parse_tasks(spark),
    )
    query.awaitTermination()
    return store.read_store(spark, out)


def stream_publish_messages(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Publish the decoded message stream as keyed JSON messages and return what was published."""
    out = output_path or new_folder(spark, "published")
    checkpoint = checkpoint_path or new_folder(spark, "publish-checkpoint")
    records = decode_messages(spread(message_stream(spark, tables_dir)), keep=())
    start_publish_stream(records, checkpoint, output_path=out, available_now=True).awaitTermination()
    return spark.read.schema("msg_key binary, value binary").parquet(out)


def stream_mediation_quarantine(
    spark: SparkSession,
    tables_dir: str,
    as_of=CYCLE_START,
    rules: Rules = DEFAULT_RULES,
    quarantine_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Stream the messages that mediation drops, with the first rule they fail, into a quarantine folder."""
    out = quarantine_path or new_folder(spark, "quarantine")
    checkpoint = checkpoint_path or new_folder(spark, "quarantine-checkpoint")
    start_quarantine_stream(
        message_stream(spark, tables_dir), out, checkpoint, as_of, rules, available_now=True
    ).awaitTermination()
    columns = "msg_offset bigint, record_ID string, record_type string, reason string"
    return spark.read.schema(columns).parquet(out).select("msg_offset", "record_ID", "record_type", "reason")


def stream_null_statistics(
    spark: SparkSession, tables_dir: str, as_of=CYCLE_START, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Missing values per service and field of the fresh records in the stream, over all its micro-batches."""
    out = new_folder(spark, "null-statistics")
    messages = message_stream(spark, tables_dir, files_per_batch)
    query = monitoring.start_null_statistics(messages, out, new_folder(spark, "null-checkpoint"), as_of, available_now=True)
    query.awaitTermination()
    reports = monitoring.read_reports(spark, out)
    return reports.groupBy("record_type", "field").agg(F.sum("records").alias("records"), F.sum("nulls").alias("nulls"))


def stream_service_preview(
    spark: SparkSession,
    tables_dir: str,
    as_of=CYCLE_START,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """The cleaned records of each service that were shown while the stream was mediated."""
    out = new_folder(spark, "service-preview")
    messages = message_stream(spark, tables_dir, files_per_batch)
    query = monitoring.start_service_preview(
        messages, out, new_folder(spark, "preview-checkpoint"), as_of, rules, available_now=True
    )
    query.awaitTermination()
    return monitoring.read_reports(spark, out)


def spend_alerts(
    spark: SparkSession,
    tables_dir: str,
    limit: float = SPEND_LIMIT,
    as_of=CYCLE_START,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Customers whose charges of a month passed the limit, each reported once while the messages came in.

    Unknown volumes count as the customer's mean over the stored history.
    """
    history = OR.resolve_customer(T.read_cleaned(spark, tables_dir))
    lines, catalog, tariffs = (read(spark, tables_dir) for read in (T.read_subscribers, T.read_catalog, T.read_rate_plans))
    lookups = OR.prepare_lookups(history, lines, catalog, tariffs, rules)
    out, messages = new_folder(spark, "spend-alerts"), message_stream(spark, tables_dir, files_per_batch)
    checkpoint = new_folder(spark, "alerts-checkpoint")
    alerts.start_spend_alerts(messages, lookups, out, checkpoint, limit, as_of, rules, available_now=True).awaitTermination()
    return spark.read.schema(alerts.ALERT).parquet(out)


def live_cell_load(
    spark: SparkSession,
    tables_dir: str,
    as_of=CYCLE_START,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Records per cell and quarter hour, with late and future-dated ones apart, once all messages have come in."""
    out, messages = new_folder(spark, "cell-load"), message_stream(spark, tables_dir, files_per_batch)
    checkpoint = new_folder(spark, "load-checkpoint")
    traffic.start_cell_load(messages, out, checkpoint, as_of, rules, available_now=True).awaitTermination()
    return traffic.read_cell_load(spark, out)


def call_backs(
    spark: SparkSession,
    tables_dir: str,
    as_of=CYCLE_START,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Calls of the closed groups that answer a text message between the same two numbers within ten minutes."""
    out, messages = new_folder(spark, "call-backs"), message_stream(spark, tables_dir, files_per_batch, GROUP_TABLE)
    checkpoint = new_folder(spark, "call-backs-checkpoint")
    traffic.start_call_backs(messages, out, checkpoint, as_of, rules, available_now=True).awaitTermination()
    return traffic.read_call_backs(spark, out)
