"""Bus messages: decoding JSON payloads, encoding records, and the Kafka source.

A payload is one flat JSON object.  Decoding uses the fixed record schema, so
key names match exactly and case-sensitively, a broken payload gives nulls in
every field, and a field of the wrong JSON type is null on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrflow import schemas

# Timestamps travel as ISO-8601 local date-time text meaning UTC.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

JSON_READ_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}
JSON_WRITE_OPTIONS = {"timestampFormat": WRITE_TIMESTAMP_FORMAT, "timeZone": "UTC"}


def parse_record(value: Column) -> Column:
    """Struct of the 14 record fields parsed from a binary or text JSON payload.

    The JSON reader stops after the first complete value, so the payload is
    read as the only element of a list: anything before or after the object,
    even a second object, makes it broken (null), like a truncated one.  Text
    fields and the timestamp are read as variants first, because the reader
    would otherwise turn a number or an object sent for them into text.
    """
    wrapped = F.concat(F.lit("["), value.cast("string"), F.lit("]"))
    parsed = F.array(F.from_json(wrapped, T.ArrayType(_WIRE_RECORD), JSON_READ_OPTIONS))
    # A lambda's argument is computed once, however often it is used.
    return F.transform(parsed, lambda found: F.when(F.size(found) == 1, _typed_record(found[0])))[0]


_WIRE_RECORD = T.StructType(
    [
        T.StructField(f.name, T.VariantType() if isinstance(f.dataType, (T.StringType, T.TimestampType)) else f.dataType)
        for f in schemas.RAW_RECORD.fields
    ]
)


def _typed_record(raw: Column) -> Column:
    """The declared types; a variant that is no JSON string is null."""
    fields = []
    for field in schemas.RAW_RECORD.fields:
        value = raw[field.name]
        if isinstance(field.dataType, (T.StringType, T.TimestampType)):
            value = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        if isinstance(field.dataType, T.TimestampType):
            value = F.try_to_timestamp(F.concat(value, F.lit("Z")), F.lit(f"{TIMESTAMP_FORMAT}XXX"))
        fields.append(value.alias(field.name))
    return F.when(raw.isNotNull(), F.struct(*fields))


def decode_messages(messages: DataFrame, keep=("msg_offset",)) -> DataFrame:
    """One row per message: the kept envelope columns and the 14 decoded fields.

    The parsed struct is flattened through a generator, so the JSON is parsed
    once even when later filters reference several fields.  A payload that is
    not a JSON object yields a row of nulls, never a lost message.
    """
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RAW_RECORD.fields])
    parsed = F.coalesce(parse_record(F.col("value")), empty)
    return messages.select(*keep, F.inline(F.array(parsed)))


def encode_messages(records: DataFrame, key: str = "record_ID") -> DataFrame:
    """Keyed JSON messages (msg_key, value) for the bus, one per record.

    Nulls are left out of the JSON; timestamps are written with six fractional
    digits and no zone, meaning UTC, so decoding returns the record unchanged.
    """
    body = F.to_json(F.struct(*[F.col(n) for n in schemas.RAW_FIELDS]), JSON_WRITE_OPTIONS)
    return records.select(
        F.col(key).cast("binary").alias("msg_key"),
        body.cast("binary").alias("value"),
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The topic as a stream of (msg_partition, msg_offset, msg_key, value, broker_ts).

    Offsets repeat across partitions; both together name a message.

    Needs the Spark Kafka connector on the classpath.  The query's checkpoint
    records the offsets consumed, so a restart resumes where it stopped.
    min_partitions splits large topic partitions so that a micro-batch is
    parsed by more tasks than the topic has partitions.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value"),
        F.col("timestamp").alias("broker_ts"),
    )


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict:
    """Options of a Kafka write of (key, value) rows to one topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish encoded messages to a topic (batch)."""
    (
        messages.select(F.col("msg_key").alias("key"), "value")
        .write.format("kafka")
        .options(**kafka_sink_options(bootstrap_servers, topic))
        .save()
    )


def read_message_files_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages landed as Parquet files in a folder (or in folders matching a pattern), read as a stream."""
    reader = spark.readStream.schema(schemas.MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
