"""Readers of the Parquet tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdrflow import schemas
from cdrflow.workspace import spread, table_path


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bus messages landed as Parquet (msg_offset, msg_key, value, broker_ts).

    The jobs downstream parse every payload, in as many tasks as the session sets.
    """
    return spread(spark.read.schema(schemas.MESSAGE).parquet(table_path(tables_dir, "cdr_messages")))


def read_cleaned(spark: SparkSession, tables_dir: str, name: str = "cleaned_cdrs") -> DataFrame:
    """The store of cleaned records kept as one table, or a copy of it."""
    return spark.read.schema(schemas.CLEANED).parquet(table_path(tables_dir, name))


def read_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SUBSCRIBERS).parquet(table_path(tables_dir, "subscribers"))


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.CATALOG).parquet(table_path(tables_dir, "product_catalog"))


def read_rate_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.RATE_PLANS).parquet(table_path(tables_dir, "rate_plans"))


def read_plan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each customer took up which rate plan."""
    return spark.read.schema(schemas.PLAN_CHANGES).parquet(table_path(tables_dir, "plan_changes"))


def read_carrier_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What other networks charge for ending a call, by number prefix."""
    return spark.read.schema(schemas.CARRIER_RATES).parquet(table_path(tables_dir, "carrier_rates"))
