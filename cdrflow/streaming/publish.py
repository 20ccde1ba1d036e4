"""Publishing usage records as keyed JSON messages, continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdrflow.sources.messages import encode_messages, kafka_sink_options


def start_publish_stream(
    records: DataFrame,
    checkpoint_path: str,
    output_path: str | None = None,
    kafka_servers: str | None = None,
    topic: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Encode a stream of decoded records (non-null record_ID) and publish them.

    With kafka_servers and topic the messages go to Kafka (key, value);
    otherwise they are appended as Parquet (msg_key, value) under output_path.
    The checkpoint makes a restart skip what was already published.
    """
    if not checkpoint_path:
        raise ValueError("a checkpoint location is required")
    messages = encode_messages(records.where(F.col("record_ID").isNotNull()))
    if kafka_servers:
        writer = (
            messages.select(F.col("msg_key").alias("key"), "value")
            .writeStream.format("kafka")
            .options(**kafka_sink_options(kafka_servers, topic))
        )
    else:
        writer = messages.writeStream.format("parquet").option("path", output_path)
    writer = writer.option("checkpointLocation", checkpoint_path).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
