"""Expected-result SQL (DuckDB dialect) stating what each mediation query returns.

The tables are visible as views under their own names.  Tests run these
statements with DuckDB and compare the results with the Spark jobs.  They
restate the rules independently: JSON is decoded with DuckDB's JSON
functions, not with Spark's parser.
"""

from __future__ import annotations

from cdrflow.rules import CYCLE_START, NUMBERING_PLAN

# Whole-number pattern of the numbering plan, for regexp_full_match.
PLAN = "(?:" + "|".join(f"{p}[0-9]{{{n}}}" for p, n in NUMBERING_PLAN) + ")"
AS_OF = f"TIMESTAMP '{CYCLE_START.isoformat()} 00:00:00'"

_TS_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def _text(name: str) -> str:
    return f"""CASE WHEN json_type(j, '$."{name}"') = 'VARCHAR' THEN j ->> '$."{name}"' END AS {name}"""


def _int(name: str) -> str:
    return (
        f"""CASE WHEN json_type(j, '$."{name}"') IN ('BIGINT', 'UBIGINT') """
        f"""THEN TRY_CAST(j ->> '$."{name}"' AS INTEGER) END AS {name}"""
    )


_FIELDS = ",\n    ".join(
    [
        _text("record_ID"),
        _text("record_type"),
        f"""CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR'
              AND regexp_full_match(j ->> '$."timestamp"', '{_TS_TEXT}')
         THEN TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP) END AS "timestamp\"""",
        _text("cell_id"),
        _text("technology"),
        _text("caller_id"),
        _text("callee_id"),
        _int("duration_sec"),
        _text("sender_id"),
        _text("receiver_id"),
        _text("user_id"),
        """CASE WHEN json_type(j, '$."data_volume_mb"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(j ->> '$."data_volume_mb"' AS DOUBLE) END AS data_volume_mb""",
        _int("session_duration_sec"),
        _text("product_code"),
    ]
)

# Common table expressions: decoded (msg_offset + 14 fields, naive UTC timestamp).
DECODED_CTES = f"""
src AS (
  SELECT msg_offset, TRY_CAST(decode(value) AS JSON) AS raw FROM cdr_messages
),
objects AS (
  SELECT msg_offset, CASE WHEN json_type(raw) = 'OBJECT' THEN raw END AS j FROM src
),
decoded AS (
  SELECT msg_offset,
    {_FIELDS}
  FROM objects
)"""

_DECODED_OUT = """msg_offset, record_ID, record_type, timezone('UTC', "timestamp") AS "timestamp", cell_id, technology,
  caller_id, callee_id, duration_sec, sender_id, receiver_id, user_id, data_volume_mb, session_duration_sec, product_code"""

DECODE_MESSAGES_SQL = f"WITH {DECODED_CTES}\nSELECT {_DECODED_OUT} FROM decoded"

REQUIRED_CTES = DECODED_CTES + """,
required AS (SELECT * FROM decoded WHERE record_type IS NOT NULL AND "timestamp" IS NOT NULL)"""
REQUIRED_FIELDS_SQL = f"WITH {REQUIRED_CTES}\nSELECT {_DECODED_OUT} FROM required"

FRESH_CTES = REQUIRED_CTES + f""",
fresh AS (SELECT * FROM required WHERE "timestamp" >= {AS_OF})"""
FRESH_RECORDS_SQL = f"WITH {FRESH_CTES}\nSELECT {_DECODED_OUT} FROM fresh"

ROUTED_CTES = FRESH_CTES + """,
routed AS (
  SELECT msg_offset, record_ID, record_type, "timestamp", cell_id, technology,
    CASE WHEN record_type = 'voice' THEN caller_id END AS caller_id,
    CASE WHEN record_type = 'voice' THEN callee_id END AS callee_id,
    CASE WHEN record_type = 'voice' THEN duration_sec END AS duration_sec,
    CASE WHEN record_type = 'sms' THEN sender_id END AS sender_id,
    CASE WHEN record_type = 'sms' THEN receiver_id END AS receiver_id,
    CASE WHEN record_type = 'data' THEN user_id END AS user_id,
    CASE WHEN record_type = 'data' THEN data_volume_mb END AS data_volume_mb,
    CASE WHEN record_type = 'data' THEN session_duration_sec END AS session_duration_sec,
    product_code
  FROM fresh WHERE record_type IN ('voice', 'sms', 'data')
)"""
ROUTE_BY_SERVICE_SQL = f"WITH {ROUTED_CTES}\nSELECT {_DECODED_OUT} FROM routed"

VALIDATE_NUMBERS_SQL = f"""WITH {DECODED_CTES}
SELECT msg_offset,
  regexp_full_match(caller_id, '{PLAN}') AS caller_valid,
  regexp_full_match(callee_id, '{PLAN}') AS callee_valid,
  regexp_full_match(sender_id, '{PLAN}') AS sender_valid,
  regexp_full_match(receiver_id, '{PLAN}') AS receiver_valid,
  regexp_full_match(user_id, '{PLAN}') AS user_valid
FROM decoded"""

VALID_CTES = ROUTED_CTES + f""",
valid AS (
  SELECT * FROM routed
  WHERE coalesce(regexp_full_match(CASE record_type WHEN 'voice' THEN caller_id WHEN 'sms' THEN sender_id
                                                    ELSE user_id END, '{PLAN}'), false)
)"""
VALID_ORIGINATORS_SQL = f"WITH {VALID_CTES}\nSELECT {_DECODED_OUT} FROM valid"

FILLED_CTES = VALID_CTES + """,
filled AS (
  SELECT msg_offset, record_ID, record_type, "timestamp",
    coalesce(cell_id, 'inconnu') AS cell_id, coalesce(technology, '4G') AS technology,
    caller_id,
    CASE WHEN record_type = 'voice' THEN coalesce(callee_id, 'inconnu') ELSE callee_id END AS callee_id,
    duration_sec, sender_id,
    CASE WHEN record_type = 'sms' THEN coalesce(receiver_id, 'inconnu') ELSE receiver_id END AS receiver_id,
    user_id, data_volume_mb, session_duration_sec, product_code
  FROM valid
)"""
FILL_DEFAULTS_SQL = f"WITH {FILLED_CTES}\nSELECT {_DECODED_OUT} FROM filled"

NORMALIZED_CTES = FILLED_CTES + """,
normalized AS (
  SELECT * REPLACE (CASE technology WHEN 'LTE' THEN '4G' WHEN 'NR' THEN '5G' WHEN 'UMTS' THEN '3G'
                    ELSE technology END AS technology)
  FROM filled
)"""
NORMALIZE_TECHNOLOGY_SQL = f"WITH {NORMALIZED_CTES}\nSELECT {_DECODED_OUT} FROM normalized"

MASKED_CTES = NORMALIZED_CTES + f""",
masked AS (
  SELECT * REPLACE (
    CASE WHEN record_type = 'voice' AND NOT coalesce(regexp_full_match(callee_id, '{PLAN}'), false)
         THEN 'inconnu' ELSE callee_id END AS callee_id,
    CASE WHEN record_type = 'sms' AND NOT coalesce(regexp_full_match(receiver_id, '{PLAN}'), false)
         THEN 'inconnu' ELSE receiver_id END AS receiver_id)
  FROM normalized
)"""
MASK_COUNTERPARTY_SQL = f"WITH {MASKED_CTES}\nSELECT {_DECODED_OUT} FROM masked"

CLASSIFY_VOICE_SQL = f"""WITH {MASKED_CTES}
SELECT msg_offset, callee_id,
  CASE WHEN callee_id = 'inconnu' OR starts_with(callee_id, '212') THEN 'VOICE_NAT' ELSE 'VOICE_INT' END AS product_code
FROM masked WHERE record_type = 'voice'"""

FLAG_DATA_QUALITY_SQL = f"""WITH {FILLED_CTES}
SELECT msg_offset, data_volume_mb,
  CASE WHEN session_duration_sec >= 0 THEN session_duration_sec END AS session_duration_sec,
  CASE WHEN data_volume_mb IS NULL OR session_duration_sec IS NULL OR session_duration_sec < 0
       THEN 'needs_review' ELSE 'ready' END AS rating_status
FROM filled WHERE record_type = 'data'"""

_CLEANED_OUT = """record_ID, record_type, timezone('UTC', "timestamp") AS "timestamp", cell_id, technology,
  caller_id, callee_id, duration_sec, sender_id, receiver_id, user_id, data_volume_mb, session_duration_sec,
  product_code, rating_status"""

CLEANED_CTES = MASKED_CTES + """,
cleaned AS (
  SELECT msg_offset, record_ID, record_type, "timestamp", cell_id, technology,
    caller_id, callee_id, duration_sec, sender_id, receiver_id, user_id, data_volume_mb,
    CASE WHEN record_type = 'data' AND session_duration_sec >= 0 THEN session_duration_sec
         WHEN record_type = 'data' THEN NULL ELSE session_duration_sec END AS session_duration_sec,
    CASE WHEN record_type = 'voice' THEN
           CASE WHEN callee_id = 'inconnu' OR starts_with(callee_id, '212') THEN 'VOICE_NAT' ELSE 'VOICE_INT' END
         WHEN record_type = 'sms' THEN 'SMS_STD'
         ELSE product_code END AS product_code,
    CASE WHEN record_type = 'data' AND (data_volume_mb IS NULL OR session_duration_sec IS NULL
                                        OR session_duration_sec < 0)
         THEN 'needs_review' ELSE 'ready' END AS rating_status
  FROM masked
  WHERE record_type <> 'voice' OR duration_sec > 0
)"""

CLEAN_VOICE_SQL = f"WITH {CLEANED_CTES}\nSELECT {_CLEANED_OUT} FROM cleaned WHERE record_type = 'voice'"
CLEAN_SMS_SQL = f"WITH {CLEANED_CTES}\nSELECT {_CLEANED_OUT} FROM cleaned WHERE record_type = 'sms'"
CLEAN_DATA_SQL = f"WITH {CLEANED_CTES}\nSELECT {_CLEANED_OUT} FROM cleaned WHERE record_type = 'data'"
UNION_SERVICES_SQL = f"WITH {CLEANED_CTES}\nSELECT {_CLEANED_OUT} FROM cleaned"
MEDIATE_CDRS_SQL = UNION_SERVICES_SQL
STREAM_MEDIATION_SQL = UNION_SERVICES_SQL

MEDIATION_COUNTS_SQL = f"""WITH {CLEANED_CTES}
SELECT 'input' AS stage, CAST(NULL AS VARCHAR) AS service, (SELECT count(*) FROM decoded) AS records
UNION ALL SELECT 'required', NULL, (SELECT count(*) FROM required)
UNION ALL SELECT 'fresh', NULL, (SELECT count(*) FROM fresh)
UNION ALL SELECT 'cleaned', 'voice', (SELECT count(*) FROM cleaned WHERE record_type = 'voice')
UNION ALL SELECT 'cleaned', 'sms', (SELECT count(*) FROM cleaned WHERE record_type = 'sms')
UNION ALL SELECT 'cleaned', 'data', (SELECT count(*) FROM cleaned WHERE record_type = 'data')"""

MEDIATION_REJECTS_SQL = f"""WITH {DECODED_CTES}
SELECT msg_offset, record_ID, record_type, reason FROM (
  SELECT msg_offset, record_ID, record_type,
    CASE
      WHEN record_ID IS NULL AND record_type IS NULL AND "timestamp" IS NULL AND cell_id IS NULL
           AND technology IS NULL AND caller_id IS NULL AND callee_id IS NULL AND duration_sec IS NULL
           AND sender_id IS NULL AND receiver_id IS NULL AND user_id IS NULL AND data_volume_mb IS NULL
           AND session_duration_sec IS NULL AND product_code IS NULL THEN 'undecodable'
      WHEN record_type IS NULL OR "timestamp" IS NULL THEN 'missing_required'
      WHEN "timestamp" < {AS_OF} THEN 'stale'
      WHEN record_type NOT IN ('voice', 'sms', 'data') THEN 'unknown_service'
      WHEN NOT coalesce(regexp_full_match(CASE record_type WHEN 'voice' THEN caller_id WHEN 'sms' THEN sender_id
                                                           ELSE user_id END, '{PLAN}'), false)
           THEN 'invalid_originator'
      WHEN record_type = 'voice' AND NOT coalesce(duration_sec > 0, false) THEN 'bad_duration'
    END AS reason
  FROM decoded
) WHERE reason IS NOT NULL"""

_FIELDS_OF_SERVICES = {
    "voice": ("caller_id", "callee_id", "duration_sec"),
    "sms": ("sender_id", "receiver_id"),
    "data": ("user_id", "data_volume_mb", "session_duration_sec"),
}

# Missing values of each service's own fields and of those that all services share.
STREAM_NULL_STATISTICS_SQL = f"WITH routed AS MATERIALIZED ({ROUTE_BY_SERVICE_SQL}) " + " UNION ALL ".join(
    f"SELECT record_type, '{field}' AS field, count(*) AS records, count(*) - count({field}) AS nulls "
    f"FROM routed WHERE record_type = '{service}' GROUP BY record_type"
    for service, own in _FIELDS_OF_SERVICES.items()
    for field in ("record_ID", "cell_id", "technology", "product_code", *own)
)
