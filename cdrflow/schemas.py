"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One usage record as it travels on the bus, a flat JSON object.
RAW_RECORD = _struct(
    ("record_ID", S),
    ("record_type", S),
    ("timestamp", T.TimestampType()),
    ("cell_id", S),
    ("technology", S),
    ("caller_id", S),
    ("callee_id", S),
    ("duration_sec", I),
    ("sender_id", S),
    ("receiver_id", S),
    ("user_id", S),
    ("data_volume_mb", D),
    ("session_duration_sec", I),
    ("product_code", S),
)
RAW_FIELDS = RAW_RECORD.fieldNames()

# Fields that belong to one service only; the others are shared.
SERVICE_FIELDS = {
    "voice": ("caller_id", "callee_id", "duration_sec"),
    "sms": ("sender_id", "receiver_id"),
    "data": ("user_id", "data_volume_mb", "session_duration_sec"),
}
PHONE_FIELDS = ("caller_id", "callee_id", "sender_id", "receiver_id", "user_id")

# A cleaned record: the raw fields plus its rating status.
CLEANED = _struct(*[(f.name, f.dataType) for f in RAW_RECORD.fields], ("rating_status", S))
CLEANED_FIELDS = CLEANED.fieldNames()

# Messages as read from the bus (or its Parquet landing table).
MESSAGE = _struct(
    ("msg_offset", L),
    ("msg_key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("broker_ts", T.TimestampType()),
)

SUBSCRIBERS = _struct(
    ("customer_id", S),
    ("activation_date", S),
    ("subscription_type", S),
    ("status", S),
    ("region", S),
    ("rate_plan_id", S),
)

PLAN_CHANGES = _struct(
    ("customer_id", S),
    ("valid_from", T.TimestampType()),
    ("rate_plan_id", S),
)

CATALOG = _struct(
    ("product_code", S),
    ("service_type", S),
    ("unit", S),
    ("rate_type", S),
    ("description", S),
)

RATE_PLANS = _struct(
    ("rate_plan_id", S),
    ("product_code", S),
    ("service_type", S),
    ("unit_price", D),
    ("free_units", I),
    ("tier_threshold", I),
    ("tier_price", D),
)

CARRIER_RATES = _struct(
    ("prefix", S),
    ("destination", S),
    ("price_per_min", D),
)

RATED = _struct(
    ("record_ID", S),
    ("customer_id", S),
    ("product_code", S),
    ("billable_units", D),
    ("unit_price", D),
    ("cost", D),
    ("rating_status", S),
)
RATED_FIELDS = RATED.fieldNames()
