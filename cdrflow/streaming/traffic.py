"""Traffic while it happens: the load of each cell, and calls that answer a text message.

Both rest on the delay between a record's time and its arrival on the bus.
Records that arrive within an hour are timely.  Messages come in the order of
the bus, so once a timely record of some time has been seen, no timely one from
over an hour earlier can follow, and what was kept for it can go.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdrflow.operators.mediation import clean_records
from cdrflow.rules import DEFAULT_RULES, Rules
from cdrflow.sources.messages import decode_messages
from cdrflow.streaming.start import append_to, keep_updates, latest, start

MINUTE = 60_000_000  # microseconds
TIMELY_MINUTES, ANSWER_MINUTES, QUARTER_MINUTES = 60, 10, 15
# The hour, and ten minutes by which messages may be out of order.
WATERMARK = "70 minutes"

LOAD_KEY = ["arrival", "cell_id", "quarter_start"]
LOAD = "arrival timestamp, cell_id string, quarter_start timestamp, records long, late long, ahead long"
ANSWER = "msg_offset long, caller_id string, callee_id string, called_at timestamp, text_offset long, text_at timestamp"


def _cleaned(messages: DataFrame, as_of: date | str | None, rules: Rules) -> DataFrame:
    envelope = ("msg_offset", "broker_ts")
    return clean_records(decode_messages(messages, keep=envelope), as_of, rules, passthrough=envelope)


def _delay() -> Column:
    return F.unix_micros("broker_ts") - F.unix_micros("timestamp")


def _quarter(at: Column) -> Column:
    """Start of the quarter hour (UTC) that holds a time."""
    return F.timestamp_micros(F.floor(F.unix_micros(at) / (QUARTER_MINUTES * MINUTE)) * QUARTER_MINUTES * MINUTE)


def cell_load(messages: DataFrame, as_of: date | str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Records of each cell and quarter hour: timely ones, late ones, and those dated ahead of their arrival.

    Timely records are counted in the quarter hour that they belong to, which
    is complete an hour after its end.  The others can belong to any time, so
    they are counted by the quarter hour in which they arrive (``arrival``), and
    a quarter's count is the sum over these.  So no count is kept for ever and none is lost.
    """
    late, ahead = _delay() > TIMELY_MINUTES * MINUTE, _delay() < 0
    seen = _cleaned(messages, as_of, rules).select(
        "cell_id",
        _quarter(F.col("timestamp")).alias("quarter_start"),
        F.when(late | ahead, F.col("broker_ts")).otherwise(F.col("timestamp")).alias("at"),
        late.alias("late"),
        ahead.alias("ahead"),
    )
    return (
        seen.withWatermark("at", WATERMARK)
        .groupBy(F.window("at", f"{QUARTER_MINUTES} minutes"), "cell_id", "quarter_start")
        .agg(
            F.count_if(~F.col("late") & ~F.col("ahead")).alias("records"),
            F.count_if("late").alias("late"),
            F.count_if("ahead").alias("ahead"),
        )
        .select(F.col("window.start").alias("arrival"), *LOAD_KEY[1:], "records", "late", "ahead")
    )


def start_cell_load(
    messages: DataFrame,
    path: str,
    checkpoint_path: str,
    as_of: date | str | None = None,
    rules: Rules = DEFAULT_RULES,
    processing_time: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Write each cell's counts whenever they change; ``read_cell_load`` gives their present state."""
    return start(keep_updates(cell_load(messages, as_of, rules), path), checkpoint_path, processing_time, available_now)


def read_cell_load(spark: SparkSession, path: str) -> DataFrame:
    """``cell_id, quarter_start, records, late, ahead`` as far as the stream has come."""
    counts = [F.sum(name).alias(name) for name in ("records", "late", "ahead")]
    return latest(spark, path, LOAD, LOAD_KEY).groupBy("cell_id", "quarter_start").agg(*counts)


def answered_texts(messages: DataFrame, as_of: date | str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every call with each text message that it answers: from the called number, at most ten minutes earlier.

    Only timely records take part.  Both sides forget records that nothing can match any more.
    """
    timely = _cleaned(messages, as_of, rules).where(_delay().between(0, TIMELY_MINUTES * MINUTE))
    calls = timely.where("record_type = 'voice'").select(
        "msg_offset", "caller_id", "callee_id", F.col("timestamp").alias("called_at")
    )
    texts = timely.where("record_type = 'sms'").select(
        F.col("msg_offset").alias("text_offset"), "sender_id", "receiver_id", F.col("timestamp").alias("text_at")
    )
    answers = (
        (F.col("caller_id") == F.col("receiver_id"))
        & (F.col("callee_id") == F.col("sender_id"))
        & (F.col("called_at") > F.col("text_at"))
        & (F.col("called_at") <= F.col("text_at") + F.expr(f"INTERVAL {ANSWER_MINUTES} MINUTES"))
    )
    return (
        calls.withWatermark("called_at", WATERMARK)
        .join(texts.withWatermark("text_at", WATERMARK), answers)
        .select("msg_offset", "caller_id", "callee_id", "called_at", "text_offset", "text_at")
    )


def start_call_backs(
    messages: DataFrame,
    path: str,
    checkpoint_path: str,
    as_of: date | str | None = None,
    rules: Rules = DEFAULT_RULES,
    processing_time: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Append every answered text once; ``read_call_backs`` gives the calls."""
    return start(append_to(answered_texts(messages, as_of, rules), path), checkpoint_path, processing_time, available_now)


def read_call_backs(spark: SparkSession, path: str) -> DataFrame:
    """Calls that answer a text, how many they answer, and the latest of these."""
    answers = spark.read.schema(ANSWER).parquet(path)
    return answers.groupBy("msg_offset", "caller_id", "callee_id", "called_at").agg(
        F.count(F.lit(1)).alias("texts"), F.max(F.struct("text_at", "text_offset"))["text_offset"].alias("text_offset")
    )
