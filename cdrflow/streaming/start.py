"""Starting streams, and keeping results that change while a stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, checkpoint_path: str, processing_time: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Start a query that runs at an interval, as fast as it can, or until it has caught up."""
    if not checkpoint_path:
        raise ValueError("a checkpoint location is required for exactly-once output")
    writer = writer.option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def append_to(stream: DataFrame, path: str) -> DataStreamWriter:
    """Append a stream's rows to a Parquet folder, each exactly once."""
    return stream.writeStream.format("parquet").outputMode("append").option("path", path)


def keep_updates(stream: DataFrame, path: str) -> DataStreamWriter:
    """Write the rows of an aggregation whenever they change; ``latest`` reads the newest state of each."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return stream.writeStream.foreachBatch(write).outputMode("update")


def latest(spark: SparkSession, path: str, schema: str, key: list[str]) -> DataFrame:
    """The newest state of every row written by ``keep_updates``.

    A micro-batch that was repeated after a failure has written equal rows twice, which changes nothing.
    """
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(path)
    values = [name for name in rows.columns if name not in (*key, "batch_id")]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
    return newest.select(*key, "newest.*")
