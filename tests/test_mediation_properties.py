"""Randomised differential checks of mediation: Spark against the DuckDB statement, and law checks."""

import datetime as dt
import json

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cdrflow import schemas
from cdrflow.operators import mediation as M
from cdrflow.plans import mediation_sql as SQL
from cdrflow.sources.messages import decode_messages
from tests.oracle import duck_rows, spark_rows

AS_OF = dt.date(2026, 3, 1)
MISSING = object()

# Pools of field values, valid and odd, all made up for the test.
NUMBERS = ["212600000001", "212712345678", "33612345678", "4915112345678", "212522000000", "+212600000001",
           "2126000000", "212600000001\n", "x7Kq2LmP0aZt", "", None, MISSING]
FIELDS = {
    "record_ID": st.sampled_from(["r1", "r2", None, MISSING]),
    "record_type": st.sampled_from(["voice", "sms", "data", "VOICE", " sms", "mms", "", None, MISSING]),
    "timestamp": st.sampled_from(["2026-03-01T00:00:00", "2026-02-28T23:59:59.999999", "2026-03-05T10:11:12.5",
                                  "2026-04-20T08:00:00", "01/03/2026 10:00:00", "2026-03-02", None, MISSING]),
    "cell_id": st.sampled_from(["C1", "", None, MISSING]),
    "technology": st.sampled_from(["LTE", "NR", "UMTS", "lte", "4g ", "", "2G", None, MISSING]),
    "caller_id": st.sampled_from(NUMBERS),
    "callee_id": st.sampled_from(NUMBERS),
    "duration_sec": st.sampled_from([-5, 0, 1, 60, "60", 2.5, None, MISSING]),
    "sender_id": st.sampled_from(NUMBERS),
    "receiver_id": st.sampled_from(NUMBERS),
    "user_id": st.sampled_from(NUMBERS),
    "data_volume_mb": st.sampled_from([0.0, -3.5, 12.34, 2000, "7", None, MISSING]),
    "session_duration_sec": st.sampled_from([-1, 0, 30, None, MISSING]),
    "product_code": st.sampled_from(["DATA_PLUS", "data_plus", "DATA_PROMO", "VOICE_NAT", None, MISSING]),
}
RECORD = st.fixed_dictionaries(FIELDS).map(lambda d: {k: v for k, v in d.items() if v is not MISSING})
PAYLOAD = st.one_of(RECORD.map(json.dumps), st.sampled_from(["", "null", "{\"record_type\": \"voice\"", "[]"]))


def _frames(spark, payloads):
    rows = [(i, b"k", p.encode(), dt.datetime(2026, 3, 1, 12)) for i, p in enumerate(payloads)]
    sdf = spark.createDataFrame(rows, schemas.MESSAGE)
    pdf = pd.DataFrame(rows, columns=["msg_offset", "msg_key", "value", "broker_ts"])
    return sdf, pdf


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payloads=st.lists(PAYLOAD, min_size=1, max_size=40))
def test_random_messages_match_duckdb_and_partition_the_input(spark, payloads):
    sdf, pdf = _frames(spark, payloads)
    decoded = decode_messages(sdf)
    cleaned = M.clean_records(decoded, AS_OF)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("cdr_messages", pdf)
    assert spark_rows(cleaned) == duck_rows(con, SQL.MEDIATE_CDRS_SQL)
    routed = M.route_by_service(M.fresh_records(M.required_fields(decoded), AS_OF))
    union = M.union_services(M.clean_voice(routed), M.clean_sms(routed), M.clean_data(routed))
    assert spark_rows(union) == spark_rows(cleaned)
    kept = M.clean_records(decoded, AS_OF, passthrough=("msg_offset",)).count()
    rejected = decoded.where(M.reject_reason(AS_OF).isNotNull()).count()
    assert kept + rejected == len(payloads)
