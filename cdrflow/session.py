"""Session settings for running the jobs on large data.

The jobs work with any session; these settings are what they are tuned for.
Adaptive execution re-plans joins and shuffle sizes from runtime statistics
and splits skewed join partitions that the explicit salting misses.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per input split.
PARTITION_BYTES = 256 * 1024 * 1024

SCALE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.sortBeforeRepartition": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # The store has three record_type folders: write them side by side instead
    # of sorting every task's rows by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def shuffle_partitions(input_bytes: int, partition_bytes: int = PARTITION_BYTES, minimum: int = 8) -> int:
    """Shuffle partitions that keep each partition near partition_bytes for an input of input_bytes."""
    return max(minimum, math.ceil(input_bytes / partition_bytes))


def configure(builder: SparkSession.Builder, input_bytes: int | None = None) -> SparkSession.Builder:
    """Apply the scale settings to a session builder; size the shuffle from the input when given."""
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    if input_bytes:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions(input_bytes)))
    return builder
