"""Mediation jobs over a folder of tables.

Each function takes a Spark session and the folder holding the tables as
<name>.parquet, and returns a DataFrame.  Jobs that write take their output
folder from the session's checkpoint directory unless one is given.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cdrflow import rules as R
from cdrflow import schemas
from cdrflow.functions.numbers import is_valid_number
from cdrflow.operators import mediation as M
from cdrflow.rules import CYCLE_START, DEFAULT_RULES, Rules
from cdrflow.sources import store
from cdrflow.sources.messages import decode_messages as decode
from cdrflow.sources.tables import read_messages
from cdrflow.workspace import new_folder

log = logging.getLogger("cdrflow.mediation")

DECODED_COLUMNS = ("msg_offset", *schemas.RAW_FIELDS)
KEEP = ("msg_offset",)


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into msg_offset and the 14 record fields."""
    return decode(read_messages(spark, tables_dir), keep=KEEP)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode each message's JSON payload with the fixed record schema."""
    return decoded_messages(spark, tables_dir).select(*DECODED_COLUMNS)


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records carrying both record_type and timestamp."""
    return M.required_fields(decoded_messages(spark, tables_dir)).select(*DECODED_COLUMNS)


def _fresh(spark, tables_dir, as_of):
    return M.fresh_records(M.required_fields(decoded_messages(spark, tables_dir)), as_of)


def fresh_records(spark: SparkSession, tables_dir: str, as_of: date | str | None = CYCLE_START) -> DataFrame:
    """Records dated on or after as_of."""
    return _fresh(spark, tables_dir, as_of).select(*DECODED_COLUMNS)


def _routed(spark, tables_dir, as_of):
    return M.route_by_service(_fresh(spark, tables_dir, as_of))


def route_by_service(spark: SparkSession, tables_dir: str, as_of: date | str | None = CYCLE_START) -> DataFrame:
    """Fresh records of known services, with other services' fields nulled."""
    return _routed(spark, tables_dir, as_of).select(*DECODED_COLUMNS)


def validate_numbers(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per message, whether each phone-number field is a number of the plan."""
    decoded = decoded_messages(spark, tables_dir)
    return decoded.select(
        "msg_offset",
        *[
            is_valid_number(f, rules.numbering_plan).alias(f.replace("_id", "_valid"))
            for f in schemas.PHONE_FIELDS
        ],
    )


def _valid(spark, tables_dir, as_of, rules):
    return M.valid_originators(_routed(spark, tables_dir, as_of), rules)


def valid_originators(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Routed records whose originator is a valid number."""
    return _valid(spark, tables_dir, as_of, rules).select(*DECODED_COLUMNS)


def _filled(spark, tables_dir, as_of, rules):
    return M.fill_defaults(_valid(spark, tables_dir, as_of, rules), rules)


def fill_defaults(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid records with default markers in missing cell, technology and counterparty fields."""
    return _filled(spark, tables_dir, as_of, rules).select(*DECODED_COLUMNS)


def _normalized(spark, tables_dir, as_of, rules):
    return M.normalize_technology(_filled(spark, tables_dir, as_of, rules), rules)


def normalize_technology(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Records with technology aliases mapped to generation names."""
    return _normalized(spark, tables_dir, as_of, rules).select(*DECODED_COLUMNS)


def _masked(spark, tables_dir, as_of, rules):
    return M.mask_counterparty(_normalized(spark, tables_dir, as_of, rules), rules)


def mask_counterparty(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Records with invalid callees and receivers replaced by the unknown marker."""
    return _masked(spark, tables_dir, as_of, rules).select(*DECODED_COLUMNS)


def classify_voice(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Voice records' national or international product from the masked callee."""
    masked = _masked(spark, tables_dir, as_of, rules).where(F.col("record_type") == "voice")
    return M.classify_voice(masked, rules).select("msg_offset", "callee_id", "product_code")


def flag_data_quality(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Data records' review flag and cleaned session duration."""
    data = _filled(spark, tables_dir, as_of, rules).where(F.col("record_type") == "data")
    return M.flag_data_quality(data).select("msg_offset", "data_volume_mb", "session_duration_sec", "rating_status")


def clean_voice(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleaned voice records."""
    return M.clean_voice(_routed(spark, tables_dir, as_of), rules)


def clean_sms(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleaned SMS records."""
    return M.clean_sms(_routed(spark, tables_dir, as_of), rules)


def clean_data(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleaned data records; bad measures are flagged, never dropped."""
    return M.clean_data(_routed(spark, tables_dir, as_of), rules)


def union_services(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The three cleaners' outputs in one table, matched by column name."""
    routed = _routed(spark, tables_dir, as_of)
    return M.union_services(M.clean_voice(routed, rules), M.clean_sms(routed, rules), M.clean_data(routed, rules))


def mediated(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Single-pass mediation of every message into the 15 cleaned columns (no write)."""
    return M.clean_records(decoded_messages(spark, tables_dir), as_of, rules)


def run_mediation(
    messages: DataFrame,
    store_path: str,
    as_of: date | str | None = None,
    rules: Rules = DEFAULT_RULES,
    delivery: str | None = None,
) -> dict:
    """Decode, clean and append messages to a store partitioned by record_type.

    Stage and per-service counts are gathered by an observation on the same
    pass that writes, and returned.  An input with nothing to keep adds no
    data files to the store.  With the name of a ``delivery``, messages that the
    store already has under it are not added again, and no counts are returned.
    """
    decoded = decode(messages, keep=())
    observation = Observation("mediation")
    observed = decoded.observe(observation, *M.stage_counts(decoded, as_of, rules))
    cleaned = M.clean_records(observed, as_of, rules)
    if delivery is None:
        store.write_store(cleaned, store_path, mode="append")
    elif not store.write_delivery(cleaned, store_path, delivery):
        log.info("%s already has delivery %s", store_path, delivery)
        return {}
    counts = dict(observation.get)
    log.info("mediation into %s: %s", store_path, counts)
    return counts


def mediate_cdrs(
    spark: SparkSession,
    tables_dir: str,
    as_of=CYCLE_START,
    rules: Rules = DEFAULT_RULES,
    store_path: str | None = None,
) -> DataFrame:
    """Batch mediation of the message table into a partitioned store, read back."""
    path = store_path or new_folder(spark, "cleaned-store")
    run_mediation(read_messages(spark, tables_dir), path, as_of, rules)
    return store.read_store(spark, path)


def mediation_counts(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Records at each mediation stage and cleaned records per service, in one pass."""
    decoded = decoded_messages(spark, tables_dir)
    counts = decoded.agg(*M.stage_counts(decoded, as_of, rules))

    def row(stage, service, column):
        return F.struct(
            F.lit(stage).alias("stage"),
            F.lit(service).cast("string").alias("service"),
            F.col(column).alias("records"),
        )

    rows = [row("input", None, "input"), row("required", None, "required"), row("fresh", None, "fresh")]
    rows += [row("cleaned", s, f"cleaned_{s}") for s in R.SERVICES]
    return counts.select(F.inline(F.array(*rows)))


def classify_rejects(decoded: DataFrame, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rejected messages with the first check they fail."""
    return (
        decoded.withColumn("reason", M.reject_reason(as_of, rules))
        .where(F.col("reason").isNotNull())
        .select("msg_offset", "record_ID", "record_type", "reason")
    )


def write_rejects(messages: DataFrame, path: str, as_of=None, rules: Rules = DEFAULT_RULES) -> None:
    """Append rejected messages with their reason to a quarantine folder, partitioned by reason."""
    rejects = classify_rejects(decode(messages, keep=KEEP), as_of, rules)
    rejects.write.mode("append").partitionBy("reason").parquet(path)


def mediation_rejects(
    spark: SparkSession,
    tables_dir: str,
    as_of=CYCLE_START,
    rules: Rules = DEFAULT_RULES,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Every message mediation drops, with its reason, written to a quarantine folder and read back."""
    path = quarantine_path or new_folder(spark, "quarantine")
    write_rejects(read_messages(spark, tables_dir), path, as_of, rules)
    return spark.read.schema(
        "msg_offset bigint, record_ID string, record_type string, reason string"
    ).parquet(path).select("msg_offset", "record_ID", "record_type", "reason")


def deduplicate_usage(spark: SparkSession, tables_dir: str, as_of=CYCLE_START, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per usage record: its latest message that mediation keeps, and how many there were.

    Messages with the same record_ID are deliveries or corrections of one
    record; a message without one is a record of its own.  Versions combine
    before the shuffle.
    """
    cleaned = M.clean_records(decoded_messages(spark, tables_dir), as_of, rules, passthrough=KEEP)
    own = F.when(F.col("record_ID").isNull(), F.col("msg_offset"))
    latest = cleaned.groupBy("record_ID", own.alias("own")).agg(
        F.max_by(F.struct(*cleaned.columns), "msg_offset").alias("latest"), F.count(F.lit(1)).alias("deliveries")
    )
    return latest.select("latest.*", "deliveries")
