"""Mediation: validate and clean decoded usage records.

Every operator takes and returns a DataFrame of decoded records (the 14 raw
fields plus any envelope columns such as msg_offset, which pass through
unchanged).  None of them shuffles: mediation is a chain of filters and
projections that Spark fuses into one code-generated stage, so it serves a
batch table and a stream alike.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrflow import rules as R
from cdrflow import schemas
from cdrflow.functions.numbers import is_valid_number
from cdrflow.functions.text import normalize_technology as technology_expr
from cdrflow.rules import DEFAULT_RULES, Rules


def _rt() -> Column:
    return F.col("record_type")


def as_of_date(as_of: date | str | None) -> date:
    """The freshness date: the given one, or today's UTC date when None."""
    if as_of is None:
        return datetime.now(timezone.utc).date()
    if isinstance(as_of, str):
        return date.fromisoformat(as_of)
    if isinstance(as_of, datetime):
        return as_of.date()
    return as_of


MICROS_PER_DAY = 86_400_000_000


def day_start(as_of: date | str | None) -> Column:
    """Midnight UTC starting the as_of date, as a timestamp.

    Built from epoch microseconds, so it does not depend on the session zone.
    Without as_of it is today's midnight, evaluated when the query runs: a
    long-running stream moves to the new day at midnight UTC.
    """
    if as_of is None:
        now = F.unix_micros(F.current_timestamp())
        return F.timestamp_micros(F.floor(now / MICROS_PER_DAY) * MICROS_PER_DAY)
    d = as_of_date(as_of)
    micros = int(datetime(d.year, d.month, d.day, tzinfo=timezone.utc).timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))


def originator(rules: Rules = DEFAULT_RULES) -> Column:
    """The originating number of each record by its service; null for other types."""
    expr = None
    for service, fld in R.ORIGINATOR.items():
        cond = _rt() == service
        expr = F.when(cond, F.col(fld)) if expr is None else expr.when(cond, F.col(fld))
    return expr


def originator_is_valid(rules: Rules = DEFAULT_RULES) -> Column:
    """True when the originator is a valid number; a null or invalid one is false."""
    return F.coalesce(is_valid_number(originator(rules), rules.numbering_plan), F.lit(False))


def required_fields(df: DataFrame) -> DataFrame:
    """Keep records carrying both record_type and timestamp (drops undecodable payloads)."""
    return df.where(_rt().isNotNull() & F.col("timestamp").isNotNull())


def fresh_records(df: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """Keep records dated on or after as_of (UTC); future-dated records pass."""
    return df.where(F.col("timestamp") >= day_start(as_of))


def route_by_service(df: DataFrame, services=R.SERVICES) -> DataFrame:
    """Keep the known services (exact, case-sensitive) and null out other services' fields."""
    routed = df.where(_rt().isin(list(services)))
    nulled = {}
    for service, fields in schemas.SERVICE_FIELDS.items():
        for fld in fields:
            dtype = schemas.RAW_RECORD[fld].dataType
            nulled[fld] = F.when(_rt() == service, F.col(fld)).otherwise(F.lit(None).cast(dtype))
    return routed.withColumns(nulled)


def valid_originators(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep records whose caller, sender or data user is a valid number of the plan."""
    return df.where(originator_is_valid(rules))


def fill_defaults(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Null cell and technology get default markers, as do null voice callees and SMS receivers."""
    unknown = F.lit(rules.unknown)
    return df.withColumns(
        {
            "cell_id": F.coalesce(F.col("cell_id"), unknown),
            "technology": F.coalesce(F.col("technology"), F.lit(rules.default_technology)),
            "callee_id": F.when(_rt() == "voice", F.coalesce(F.col("callee_id"), unknown)).otherwise(
                F.col("callee_id")
            ),
            "receiver_id": F.when(_rt() == "sms", F.coalesce(F.col("receiver_id"), unknown)).otherwise(
                F.col("receiver_id")
            ),
        }
    )


def normalize_technology(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Map technology aliases exactly; every other value is unchanged."""
    return df.withColumn("technology", technology_expr(F.col("technology"), rules.technology_aliases))


def _masked(fld: str, rules: Rules) -> Column:
    c = F.col(fld)
    return F.when(is_valid_number(c, rules.numbering_plan), c).otherwise(F.lit(rules.unknown))


def mask_counterparty(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace invalid voice callees and SMS receivers with the unknown marker."""
    return df.withColumns(
        {
            "callee_id": F.when(_rt() == "voice", _masked("callee_id", rules)).otherwise(F.col("callee_id")),
            "receiver_id": F.when(_rt() == "sms", _masked("receiver_id", rules)).otherwise(F.col("receiver_id")),
        }
    )


def voice_product(callee: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """National when the masked callee is unknown or on the home network, else international."""
    return F.when(
        (callee == F.lit(rules.unknown)) | callee.startswith(rules.home_prefix), F.lit(R.VOICE_NATIONAL)
    ).otherwise(F.lit(R.VOICE_INTERNATIONAL))


def classify_voice(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Set the voice product from the masked callee, replacing any incoming code."""
    return df.withColumn(
        "product_code",
        F.when(_rt() == "voice", voice_product(F.col("callee_id"), rules)).otherwise(F.col("product_code")),
    )


def _bad_session() -> Column:
    s = F.col("session_duration_sec")
    return s.isNull() | (s < 0)


def data_status() -> Column:
    """needs_review when the volume is null or the session duration null or negative."""
    return F.when(F.col("data_volume_mb").isNull() | _bad_session(), F.lit(R.NEEDS_REVIEW)).otherwise(
        F.lit(R.READY)
    )


def flag_data_quality(df: DataFrame) -> DataFrame:
    """Flag data records for review and mark a null or negative session duration unknown.

    A negative volume is kept and not flagged.  Other services get status ready.
    """
    is_data = _rt() == "data"
    return df.withColumns(
        {
            "rating_status": F.when(is_data, data_status()).otherwise(F.lit(R.READY)),
            "session_duration_sec": F.when(
                is_data & _bad_session(), F.lit(None).cast("int")
            ).otherwise(F.col("session_duration_sec")),
        }
    )


def _finish(df: DataFrame, passthrough) -> DataFrame:
    return df.select(*passthrough, *schemas.CLEANED_FIELDS)


def clean_voice(routed: DataFrame, rules: Rules = DEFAULT_RULES, passthrough=()) -> DataFrame:
    """Voice cleaner: valid caller, positive duration, defaults, aliases, masked callee, product."""
    df = routed.where((_rt() == "voice") & (F.col("duration_sec") > 0))
    df = valid_originators(df, rules)
    df = classify_voice(mask_counterparty(normalize_technology(fill_defaults(df, rules), rules), rules), rules)
    return _finish(df.withColumn("rating_status", F.lit(R.READY)), passthrough)


def clean_sms(routed: DataFrame, rules: Rules = DEFAULT_RULES, passthrough=()) -> DataFrame:
    """SMS cleaner: valid sender, defaults, aliases, masked receiver, standard SMS product."""
    df = valid_originators(routed.where(_rt() == "sms"), rules)
    df = mask_counterparty(normalize_technology(fill_defaults(df, rules), rules), rules)
    df = df.withColumns({"product_code": F.lit(R.SMS_PRODUCT), "rating_status": F.lit(R.READY)})
    return _finish(df, passthrough)


def clean_data(routed: DataFrame, rules: Rules = DEFAULT_RULES, passthrough=()) -> DataFrame:
    """Data cleaner: valid user, defaults, aliases, review flags; bad measures are kept."""
    df = valid_originators(routed.where(_rt() == "data"), rules)
    df = flag_data_quality(normalize_technology(fill_defaults(df, rules), rules))
    return _finish(df, passthrough)


def union_services(*parts: DataFrame) -> DataFrame:
    """Union cleaned parts by column name; a column a part lacks becomes null."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def reject_reason(as_of: date | str | None = None, rules: Rules = DEFAULT_RULES) -> Column:
    """The first mediation check a decoded record fails, or null when it is kept."""
    all_null = F.lit(True)
    for name in schemas.RAW_FIELDS:
        all_null = all_null & F.col(name).isNull()
    return (
        F.when(all_null, F.lit("undecodable"))
        .when(_rt().isNull() | F.col("timestamp").isNull(), F.lit("missing_required"))
        .when(F.col("timestamp") < day_start(as_of), F.lit("stale"))
        .when(~_rt().isin(list(R.SERVICES)), F.lit("unknown_service"))
        .when(~originator_is_valid(rules), F.lit("invalid_originator"))
        .when((_rt() == "voice") & ~F.coalesce(F.col("duration_sec") > 0, F.lit(False)), F.lit("bad_duration"))
    )


def keep_condition(as_of: date | str | None = None, rules: Rules = DEFAULT_RULES) -> Column:
    """True for records mediation keeps: exactly when reject_reason() is null."""
    return (
        _rt().isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("timestamp") >= day_start(as_of))
        & _rt().isin(list(R.SERVICES))
        & originator_is_valid(rules)
        & ((_rt() != "voice") | F.coalesce(F.col("duration_sec") > 0, F.lit(False)))
    )


def clean_records(decoded: DataFrame, as_of: date | str | None = None, rules: Rules = DEFAULT_RULES, passthrough=()) -> DataFrame:
    """Single-pass mediation of decoded records into the 15 cleaned columns.

    One filter keeps the records no check rejects, and one projection applies
    every service's cleaning rules, so the result equals the union of the
    three cleaners without splitting the input.
    """
    unknown = F.lit(rules.unknown)
    is_voice, is_sms, is_data = _rt() == "voice", _rt() == "sms", _rt() == "data"
    callee = F.when(is_voice, _masked("callee_id", rules))
    receiver = F.when(is_sms, _masked("receiver_id", rules))

    def own(service_cond, fld):
        return F.when(service_cond, F.col(fld)).otherwise(F.lit(None).cast(schemas.RAW_RECORD[fld].dataType))

    kept = decoded.where(keep_condition(as_of, rules))
    return kept.select(
        *passthrough,
        "record_ID",
        "record_type",
        "timestamp",
        F.coalesce(F.col("cell_id"), unknown).alias("cell_id"),
        technology_expr(
            F.coalesce(F.col("technology"), F.lit(rules.default_technology)), rules.technology_aliases
        ).alias("technology"),
        own(is_voice, "caller_id").alias("caller_id"),
        callee.alias("callee_id"),
        own(is_voice, "duration_sec").alias("duration_sec"),
        own(is_sms, "sender_id").alias("sender_id"),
        receiver.alias("receiver_id"),
        own(is_data, "user_id").alias("user_id"),
        own(is_data, "data_volume_mb").alias("data_volume_mb"),
        F.when(is_data & ~_bad_session(), F.col("session_duration_sec")).alias("session_duration_sec"),
        F.when(is_voice, voice_product(callee, rules))
        .when(is_sms, F.lit(R.SMS_PRODUCT))
        .otherwise(F.col("product_code"))
        .alias("product_code"),
        F.when(is_data, data_status()).otherwise(F.lit(R.READY)).alias("rating_status"),
    )


def stage_counts(decoded: DataFrame, as_of: date | str | None = None, rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Aggregate expressions counting records at each mediation stage.

    Used with agg() for a batch table and with observe() on a write, so a
    single pass yields every count.
    """
    required = _rt().isNotNull() & F.col("timestamp").isNotNull()
    fresh = required & (F.col("timestamp") >= day_start(as_of))
    kept = keep_condition(as_of, rules)
    exprs = [
        F.count(F.lit(1)).alias("input"),
        F.count_if(required).alias("required"),
        F.count_if(fresh).alias("fresh"),
    ]
    exprs += [F.count_if(kept & (_rt() == s)).alias(f"cleaned_{s}") for s in R.SERVICES]
    return exprs
