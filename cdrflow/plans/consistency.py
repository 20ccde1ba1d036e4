"""Whether stored usage is complete and the same everywhere."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrflow import schemas
from cdrflow.operators.comparison import differing_rows
from cdrflow.operators.mediation import clean_records
from cdrflow.rules import DEFAULT_RULES, Rules
from cdrflow.sources import store
from cdrflow.sources import tables as T
from cdrflow.sources.messages import decode_messages
from cdrflow.workspace import materialize

STORE_COMPARISON_SQL = """
SELECT * FROM (
  SELECT * EXCLUDE side, count(*) FILTER (side = 1) AS in_store, count(*) FILTER (side = 2) AS in_copy
  FROM (SELECT *, 1 AS side FROM cleaned_cdrs UNION ALL BY NAME SELECT *, 2 AS side FROM cleaned_cdrs_copy)
  GROUP BY ALL
) WHERE in_store <> in_copy
"""


def store_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the cleaned store has more or less often than its copy at another site."""
    return differing_rows(
        T.read_cleaned(spark, tables_dir), T.read_cleaned(spark, tables_dir, "cleaned_cdrs_copy"), "timestamp", "in_store", "in_copy"
    )


def recover_lost_usage(
    messages: DataFrame, store_path: str, as_of: date | str | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add to the store what mediating all these messages yields beyond its present rows, and return that.

    For use after an outage, without knowing when it was.  A row counts as
    often as the messages repeat it.  A second run adds nothing.
    """
    spark = messages.sparkSession
    due = clean_records(decode_messages(messages, keep=()), as_of, rules).select(*schemas.CLEANED_FIELDS)
    lacking = differing_rows(due, store.read_store(spark, store_path), "timestamp", "due", "stored").where("due > stored")
    lost = lacking.select(*schemas.CLEANED_FIELDS, F.explode(F.sequence(F.lit(1), F.col("due") - F.col("stored"))))
    lost = materialize(lost.select(*schemas.CLEANED_FIELDS), "lost-usage")
    if not lost.isEmpty():
        store.write_delivery(lost, store_path, f"recovered_{store.delivery_name(lost)}")
    return lost
