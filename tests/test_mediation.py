"""Mediation: decoding, cleaning rules, single-pass form and the expected-result SQL."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cdrflow import schemas
from cdrflow.operators import mediation as M
from cdrflow.plans import mediation as PM
from cdrflow.plans import mediation_sql as SQL
from cdrflow.sources.messages import decode_messages
from tests.oracle import assert_same, duck

AS_OF = date(2026, 3, 1)


def message_frame(spark, payloads):
    rows = [
        (i, str(i).encode(), None if p is None else p.encode("utf-8"), datetime(2026, 3, 1, 12))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def record(**changes):
    """A valid, fresh voice record (made up for the test), with some fields changed."""
    base = {
        "record_ID": "r-1",
        "record_type": "voice",
        "timestamp": "2026-03-01T10:00:00.123456",
        "cell_id": "C01",
        "technology": "4G",
        "caller_id": "212600000001",
        "callee_id": "212700000002",
        "duration_sec": 60,
    }
    for k, v in changes.items():
        if v is ...:
            base.pop(k, None)
        else:
            base[k] = v
    return json.dumps(base)


def decoded(spark, payloads):
    return decode_messages(message_frame(spark, payloads))


def cleaned(spark, payloads):
    return M.clean_records(decoded(spark, payloads), AS_OF).collect()


def test_decode_damaged_payloads(spark):
    # deliberately damaged payloads, made up for the test
    payloads = [
        record(),
        record()[:40],  # truncated
        "",
        "null",
        None,
        "[1, 2]",
        record(Record_Type="voice", record_type=...),  # key in another case
        record(duration_sec="60"),  # string for an int
        record(timestamp="01/03/2026 10:00:00"),
        record(timestamp="2026-03-01 10:00:00"),
        record(timestamp="2026-03-01"),
        record(caller_id=" 212600000001 "),
        record() + " trailing junk",
        record() + "\n",
    ]
    rows = decoded(spark, payloads).orderBy("msg_offset").collect()
    assert len(rows) == len(payloads)
    assert rows[0].duration_sec == 60 and rows[0].timestamp == datetime(2026, 3, 1, 10, 0, 0, 123456)
    for i in (1, 2, 3, 4, 5):
        assert all(rows[i][f] is None for f in schemas.RAW_FIELDS), i
    assert rows[6].record_type is None and rows[6].caller_id == "212600000001"
    assert rows[7].duration_sec is None and rows[7].caller_id == "212600000001"
    assert rows[8].timestamp is None and rows[9].timestamp is None and rows[10].timestamp is None
    assert rows[11].caller_id == " 212600000001 "
    assert all(rows[12][f] is None for f in schemas.RAW_FIELDS)
    assert rows[13].caller_id == "212600000001"


def test_cleaning_cases(spark):
    # made-up records, each differing from a valid one in one field
    cases = {
        "fresh midnight": record(timestamp="2026-03-01T00:00:00"),
        "future": record(timestamp="2026-04-20T00:00:00"),
        "stale": record(timestamp="2026-02-28T23:59:59.999999"),
        "mms": record(record_type="mms"),
        "VOICE": record(record_type="VOICE"),
        "null caller": record(caller_id=None),
        "plus caller": record(caller_id="+212600000001"),
        "short caller": record(caller_id="21260000000"),
        "newline caller": record(caller_id="212600000001\n"),
        "zero duration": record(duration_sec=0),
        "negative duration": record(duration_sec=-5),
        "null duration": record(duration_sec=None),
        "defaults": record(cell_id=None, technology=None),
        "alias": record(technology="UMTS"),
        "lower alias": record(technology="lte"),
        "foreign callee": record(callee_id="33655555555"),
        "landline callee": record(callee_id="212522000000"),
        "junk callee": record(callee_id="x7Kq2LmP0aZt"),
        "null callee": record(callee_id=...),
    }
    names = list(cases)
    ids = {n: f"r-{i}" for i, n in enumerate(names)}
    payloads = [json.loads(cases[n]) | {"record_ID": ids[n]} for n in names]
    rows = {r.record_ID: r for r in cleaned(spark, [json.dumps(p) for p in payloads])}
    kept = {n for n in names if ids[n] in rows}
    assert kept == {
        "fresh midnight", "future", "defaults", "alias", "lower alias",
        "foreign callee", "landline callee", "junk callee", "null callee",
    }

    def row(n):
        return rows[ids[n]]

    assert (row("defaults").cell_id, row("defaults").technology) == ("inconnu", "4G")
    assert row("alias").technology == "3G" and row("lower alias").technology == "lte"
    assert row("foreign callee").product_code == "VOICE_INT"
    for n in ("landline callee", "junk callee", "null callee"):
        assert (row(n).callee_id, row(n).product_code) == ("inconnu", "VOICE_NAT")
    assert all(r.rating_status == "ready" for r in rows.values())


def test_sms_and_data_rules(spark):
    sms = record(record_type="sms", caller_id=..., callee_id=..., duration_sec=17,
                 sender_id="212600000001", receiver_id="4915112345678", product_code="X")
    data = [
        record(record_ID=f"d{i}", record_type="data", caller_id=..., callee_id=..., duration_sec=...,
               user_id="212700000009", data_volume_mb=v, session_duration_sec=s, product_code=p)
        for i, (v, s, p) in enumerate([(10.5, 0, "DATA_PLUS"), (None, 30, None), (5.0, -1, "data_plus"),
                                       (-3.0, None, "DATA_PROMO")])
    ]
    rows = {r.record_ID: r for r in cleaned(spark, [sms, *data])}
    s = rows["r-1"]
    assert (s.product_code, s.receiver_id, s.duration_sec, s.rating_status) == ("SMS_STD", "4915112345678", None, "ready")
    assert (rows["d0"].rating_status, rows["d0"].session_duration_sec) == ("ready", 0)
    assert rows["d1"].rating_status == "needs_review" and rows["d1"].product_code is None
    assert (rows["d2"].rating_status, rows["d2"].session_duration_sec, rows["d2"].product_code) == (
        "needs_review", None, "data_plus")
    assert rows["d3"].data_volume_mb == -3.0 and rows["d3"].rating_status == "needs_review"


def test_single_pass_equals_union_of_cleaners(spark, sf001):
    routed = M.route_by_service(M.fresh_records(M.required_fields(PM.decoded_messages(spark, sf001)), AS_OF))
    union = M.union_services(M.clean_voice(routed), M.clean_sms(routed), M.clean_data(routed))
    single = PM.mediated(spark, sf001, AS_OF)
    assert union.exceptAll(single).count() == 0 and single.exceptAll(union).count() == 0


def test_every_message_is_kept_or_rejected(spark, odd):
    decoded_df = PM.decoded_messages(spark, odd)
    kept = M.clean_records(decoded_df, AS_OF, passthrough=("msg_offset",)).select("msg_offset")
    rejected = PM.classify_rejects(decoded_df, AS_OF).select("msg_offset")
    total = decoded_df.count()
    assert kept.count() + rejected.count() == total
    assert kept.union(rejected).distinct().count() == total


def test_mediation_writes_store_and_counts(spark, sf0001):
    path = PM.new_folder(spark, "test-store")
    counts = PM.run_mediation(PM.read_messages(spark, sf0001), path, AS_OF)
    back = PM.store.read_store(spark, path)
    assert counts["cleaned_voice"] + counts["cleaned_sms"] + counts["cleaned_data"] == back.count()
    assert counts["input"] == PM.read_messages(spark, sf0001).count()
    empty = PM.read_messages(spark, sf0001).where(F.lit(False))
    before = back.inputFiles()
    PM.run_mediation(empty, path, AS_OF)
    assert sorted(PM.store.read_store(spark, path).inputFiles()) == sorted(before)


ORACLE = {
    "decode_messages": SQL.DECODE_MESSAGES_SQL,
    "required_fields": SQL.REQUIRED_FIELDS_SQL,
    "fresh_records": SQL.FRESH_RECORDS_SQL,
    "route_by_service": SQL.ROUTE_BY_SERVICE_SQL,
    "validate_numbers": SQL.VALIDATE_NUMBERS_SQL,
    "valid_originators": SQL.VALID_ORIGINATORS_SQL,
    "fill_defaults": SQL.FILL_DEFAULTS_SQL,
    "normalize_technology": SQL.NORMALIZE_TECHNOLOGY_SQL,
    "mask_counterparty": SQL.MASK_COUNTERPARTY_SQL,
    "classify_voice": SQL.CLASSIFY_VOICE_SQL,
    "flag_data_quality": SQL.FLAG_DATA_QUALITY_SQL,
    "clean_voice": SQL.CLEAN_VOICE_SQL,
    "clean_sms": SQL.CLEAN_SMS_SQL,
    "clean_data": SQL.CLEAN_DATA_SQL,
    "union_services": SQL.UNION_SERVICES_SQL,
    "mediation_counts": SQL.MEDIATION_COUNTS_SQL,
    "mediation_rejects": SQL.MEDIATION_REJECTS_SQL,
    "mediate_cdrs": SQL.MEDIATE_CDRS_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLE))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, name, folder):
    from tests.conftest import data_root

    tables = f"{data_root()}/{folder}"
    assert_same(getattr(PM, name)(spark, tables), duck(tables), ORACLE[name])


def test_default_freshness_is_todays_utc_midnight(spark):
    from datetime import timezone

    today = datetime.now(timezone.utc).date()
    # made-up records: one from yesterday, one from today
    yesterday = datetime(today.year, today.month, today.day) - timedelta(seconds=1)
    payloads = [record(timestamp=yesterday.isoformat()), record(timestamp=f"{today.isoformat()}T00:00:00")]
    kept = M.fresh_records(M.required_fields(decoded(spark, payloads))).collect()
    assert [r.msg_offset for r in kept] == [1]
