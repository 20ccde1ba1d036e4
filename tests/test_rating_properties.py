"""Randomised differential check of rating: Spark against the DuckDB statement on made-up tables."""

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cdrflow import schemas
from cdrflow.operators import rating as OR
from cdrflow.plans import rating_sql as SQL
from tests.oracle import duck_rows, spark_rows

# Everything below is made up for the test: numbers, plans, products and prices.
CUSTOMERS = ["212600000001", "212600000002", "212700000003", "33612345678", "212600000009"]
PRODUCTS = ["VOICE_NAT", "VOICE_INT", "SMS_STD", "DATA_STANDARD", "DATA_PLUS", "ROAM", "CONF", "DATA_PROMO", None]
CATALOG = [
    ("VOICE_NAT", "voice", "second", "flat", None),
    ("VOICE_INT", "voice", "second", "flat", None),
    ("SMS_STD", "sms", "event", "flat", None),
    ("DATA_STANDARD", "data", "MB", "flat", None),
    ("DATA_PLUS", "data", "MB", "tiered", None),
    ("ROAM", "data", "MB", "tiered", None),
    ("CONF", "voice", "second", "per_call", None),
]

# Weighted towards data records on tiered products, so every band is reached.
record = st.tuples(
    st.sampled_from(["voice", "sms", "data", "data", "data"]),
    st.sampled_from(CUSTOMERS),
    st.sampled_from([None, -3, 0, 10, 500]),
    st.sampled_from([None, 0.0, -2.5, 100.25, 1999.99, 5000.0, 5000.0, 3500.5]),
    st.sampled_from(PRODUCTS + ["DATA_PLUS", "DATA_PLUS", "ROAM"]),
    st.sampled_from(["ready", "needs_review"]),
)
tariff = st.tuples(
    st.sampled_from([0.005, 0.01, 0.02]),
    st.sampled_from([0, 50, 1000]),
    st.sampled_from([None, 1500, 3000, 3000]),
    st.sampled_from([None, 0.03, 0.05, 0.05]),
)


def _tables(records, plans, lines):
    cleaned = []
    for i, (rt, who, dur, vol, prod, status) in enumerate(records):
        row = dict.fromkeys(schemas.CLEANED_FIELDS)
        row.update(record_ID=f"r{i % 7}", record_type=rt, product_code=prod, rating_status=status)
        if rt == "voice":
            row.update(caller_id=who, duration_sec=dur)
        elif rt == "sms":
            row.update(sender_id=who)
        else:
            row.update(user_id=who, data_volume_mb=vol)
        cleaned.append(tuple(row[f] for f in schemas.CLEANED_FIELDS))
    subscribers = [(c, "2025-01-01", "postpaid", "active", "R", plan) for c, plan in zip(CUSTOMERS[:4], lines)]
    subscribers += [(CUSTOMERS[0], "2024-01-01", "prepaid", "active", "R", "A")]
    tariffs = []
    for plan, prices in zip(["A", "B"], plans):
        for product, (price, free, threshold, tier) in zip(
            ["VOICE_NAT", "VOICE_INT", "SMS_STD", "DATA_STANDARD", "DATA_PLUS", "ROAM", "CONF"], prices
        ):
            tariffs.append((plan, product, "x", price, free, threshold, tier))
    return cleaned, subscribers, tariffs


def _arrow(rows, schema):
    types = {"string": pa.string(), "int": pa.int32(), "double": pa.float64(), "timestamp": pa.timestamp("us", tz="UTC")}
    fields = [pa.field(f.name, types[f.dataType.simpleString()]) for f in schema.fields]
    return pa.table({f.name: [r[i] for r in rows] for i, f in enumerate(fields)}, schema=pa.schema(fields))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    records=st.lists(record, min_size=10, max_size=40),
    plans=st.lists(st.lists(tariff, min_size=7, max_size=7), min_size=2, max_size=2),
    lines=st.lists(st.sampled_from(["A", "B", "A", "B", "A ", None, "Z"]), min_size=4, max_size=4),
)
def test_random_stores_rate_like_duckdb(spark, records, plans, lines):
    cleaned, subscribers, tariffs = _tables(records, plans, lines)
    frames = {
        "cleaned_cdrs": (cleaned, schemas.CLEANED),
        "subscribers": (subscribers, schemas.SUBSCRIBERS),
        "product_catalog": (CATALOG, schemas.CATALOG),
        "rate_plans": (tariffs, schemas.RATE_PLANS),
    }
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    sdfs = {}
    for name, (rows, schema) in frames.items():
        con.register(name, _arrow(rows, schema))
        sdfs[name] = spark.createDataFrame(rows, schema)
    rated = OR.rate(sdfs["cleaned_cdrs"], sdfs["subscribers"], sdfs["product_catalog"], sdfs["rate_plans"])
    assert spark_rows(rated) == duck_rows(con, SQL.RATE_CDRS_SQL)
