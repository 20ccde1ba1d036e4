"""Live reports: equal to one look at the whole table, however the stream is cut and also after a restart."""

import duckdb
import pytest
from pyspark.sql import functions as F

from cdrflow import schemas
from cdrflow.operators import rating
from cdrflow.operators.mediation import clean_records
from cdrflow.plans import streams, streams_sql
from cdrflow.sources import tables
from cdrflow.sources.messages import decode_messages, read_message_files_stream
from cdrflow.streaming import alerts, traffic
from cdrflow.workspace import new_folder
from tests.oracle import assert_same

AS_OF = "2026-03-01"
ENVELOPE = ("msg_offset", "broker_ts")


def whole(spark, name, messages, with_costs=None):
    """A database in which ``name`` is what batch mediation makes of the messages."""
    rows = clean_records(decode_messages(messages, keep=ENVELOPE), AS_OF, passthrough=ENVELOPE)
    if with_costs:
        rows = rating.price_records(rating.resolve_customer(rows), with_costs)
    frame = rows.toPandas()
    database = duckdb.connect()
    database.execute("SET TimeZone = 'UTC'")
    database.execute(f"CREATE TABLE {name} AS SELECT * FROM frame")
    return database


def land(messages, folder, first, last):
    """Add the messages of some offsets to a folder as one file."""
    part = messages.where(F.col("msg_offset").between(first, last))
    part.coalesce(1).write.mode("append").parquet(folder)


def run_in_parts(spark, messages, start):
    """Run a stream over three files, one at a time, with a restart before the last."""
    folder = new_folder(spark, "landing")
    cuts = [int(x) for x in messages.approxQuantile("msg_offset", [0.3, 0.6], 0.01)]
    land(messages, folder, 0, cuts[0])
    land(messages, folder, cuts[0] + 1, cuts[1])
    start(read_message_files_stream(spark, folder, 1)).awaitTermination()
    land(messages, folder, cuts[1] + 1, 1 << 60)
    start(read_message_files_stream(spark, folder, 1)).awaitTermination()


@pytest.fixture()
def group_messages(spark, sf001):
    return spark.read.schema(schemas.MESSAGE).parquet(f"{sf001}/group_messages.parquet")


def test_call_backs(spark, sf001, group_messages):
    database = whole(spark, "mediated", group_messages)
    found = streams.call_backs(spark, sf001)
    assert found.count() > 20
    assert_same(found, database, streams_sql.CALL_BACKS_SQL)
    out, checkpoint = new_folder(spark, "out"), new_folder(spark, "checkpoint")
    run_in_parts(spark, group_messages, lambda m: traffic.start_call_backs(m, out, checkpoint, AS_OF, available_now=True))
    assert_same(traffic.read_call_backs(spark, out), database, streams_sql.CALL_BACKS_SQL)


def test_cell_load(spark, sf001, sf0001):
    assert_same(
        streams.live_cell_load(spark, sf001),
        whole(spark, "mediated", tables.read_messages(spark, sf001)),
        streams_sql.LIVE_CELL_LOAD_SQL,
    )
    messages = tables.read_messages(spark, sf0001)
    out, checkpoint = new_folder(spark, "out"), new_folder(spark, "checkpoint")
    run_in_parts(spark, messages, lambda m: traffic.start_cell_load(m, out, checkpoint, AS_OF, available_now=True))
    database = whole(spark, "mediated", messages)
    assert_same(traffic.read_cell_load(spark, out), database, streams_sql.LIVE_CELL_LOAD_SQL)


def test_spend_alerts(spark, sf001):
    messages = tables.read_messages(spark, sf001)
    lookups = rating.prepare_lookups(
        rating.resolve_customer(tables.read_cleaned(spark, sf001)),
        tables.read_subscribers(spark, sf001),
        tables.read_catalog(spark, sf001),
        tables.read_rate_plans(spark, sf001),
    )
    database = whole(spark, "priced", messages, lookups)
    found = streams.spend_alerts(spark, sf001)
    assert found.count() > 5
    assert_same(found, database, streams_sql.SPEND_ALERTS_SQL, digits=9)
    out, checkpoint = new_folder(spark, "out"), new_folder(spark, "checkpoint")
    run_in_parts(
        spark, messages, lambda m: alerts.start_spend_alerts(m, lookups, out, checkpoint, 50.0, AS_OF, available_now=True)
    )
    assert_same(spark.read.parquet(out), database, streams_sql.SPEND_ALERTS_SQL, digits=9)
