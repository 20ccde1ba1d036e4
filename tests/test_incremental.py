"""Keeping rated records current, on small tables made up for the test."""

from datetime import datetime

import pytest

from cdrflow import schemas
from cdrflow.operators import rating
from cdrflow.operators.keys import DuplicateKeyError
from cdrflow.plans import incremental
from cdrflow.plans.end_to_end import mediate_and_rate
from cdrflow.sources import store, tables
from cdrflow.workspace import new_folder

ANN, BOB = "212600000001", "212600000002"
AS_OF = "2026-03-01"


def sessions(spark, *rows):
    empty = dict.fromkeys(schemas.CLEANED_FIELDS)
    made = [
        empty
        | {"record_ID": name, "record_type": "data", "timestamp": datetime(2026, 3, 1), "user_id": user}
        | {"data_volume_mb": volume, "product_code": "D", "rating_status": "ready" if volume else "needs_review"}
        for name, user, volume in rows
    ]
    return spark.createDataFrame([tuple(row.values()) for row in made], schemas.CLEANED)


def small_lookups(spark):
    lines = [(user, None, "postpaid", "active", None, "Basic") for user in (ANN, BOB)]
    return (
        spark.createDataFrame(lines, schemas.SUBSCRIBERS),
        spark.createDataFrame([("D", "data", "MB", "flat", None)], schemas.CATALOG),
        spark.createDataFrame([("Basic", "D", "data", 2.0, 0, None, None)], schemas.RATE_PLANS),
    )


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_new_volumes_revise_the_filled_records_of_their_customers(spark):
    lookups, path, kept = small_lookups(spark), new_folder(spark, "rated"), new_folder(spark, "store")
    store.write_store(sessions(spark, ("a", ANN, 10.0), ("b", ANN, None), ("b", ANN, None)), kept)
    store.write_delivery(sessions(spark, ("c", BOB, None), ("d", "other", None)), kept, "first")
    incremental.start_rated_store(spark, kept, path, *lookups)

    def run(name, *rows):
        assert store.write_delivery(sessions(spark, *rows), kept, name)
        changed = incremental.update_rated_store(spark, kept, path, *lookups).collect()
        assert same(incremental.read_rated_store(spark, path), rating.rate(store.read_store(spark, kept), *lookups))
        return sorted((r.record_ID, r.change, r.cost, r.previous_cost) for r in changed)

    # The mean of ANN moves from 10 to 20; BOB has no known volume yet.
    assert run("second", ("e", ANN, 30.0), ("f", BOB, None)) == [
        ("b", "revised", 40, 20), ("b", "revised", 40, 20), ("e", "new", 60, None), ("f", "new", 0, None)
    ]
    assert run("third", ("g", BOB, 5.0)) == [("c", "revised", 10, 0), ("f", "revised", 10, 0), ("g", "new", 10, None)]
    assert run("huge", ("h", BOB, 1e30), ("i", BOB, -1e30)) [-1][1] == "new"
    files = spark.read.parquet(path).count()
    assert run("empty") == [] and spark.read.parquet(path).count() == files


def test_an_update_does_not_read_the_history(spark):
    lookups, path, kept = small_lookups(spark), new_folder(spark, "rated"), new_folder(spark, "store")
    store.write_store(sessions(spark, ("a", ANN, 10.0), ("b", ANN, None)), kept)
    incremental.start_rated_store(spark, kept, path, *lookups)
    # From here on, reading the history fails.
    spark.createDataFrame([("made up for the test",)], "value string").write.text(f"{kept}/writer_batch/record_type=voice")
    with pytest.raises(Exception, match="(?i)parquet"):
        store.read_store(spark, kept).collect()
    store.write_delivery(sessions(spark, ("c", ANN, 20.0)), kept, "second")
    changed = incremental.update_rated_store(spark, kept, path, *lookups).collect()
    assert sorted((r.record_ID, r.cost) for r in changed) == [("b", 30), ("c", 40)]


def test_a_failed_run_can_be_repeated(spark, sf0001, monkeypatch):
    lookups = [tables.read_subscribers(spark, sf0001), tables.read_catalog(spark, sf0001), tables.read_rate_plans(spark, sf0001)]
    kept, path, messages = new_folder(spark, "store"), new_folder(spark, "rated"), tables.read_messages(spark, sf0001)
    store.write_store(tables.read_cleaned(spark, sf0001), kept)
    incremental.start_rated_store(spark, kept, path, *lookups)
    stored = store.read_store(spark, kept).count()

    repeated = lookups[0].union(lookups[0])
    with pytest.raises(DuplicateKeyError):
        incremental.mediate_and_update(messages, kept, path, repeated, *lookups[1:], as_of=AS_OF)
    assert store.read_store(spark, kept).count() == stored

    # A run that stores the usage and then fails before it has been rated.
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(incremental, "_append", lambda *_: 1 / 0)
        incremental.mediate_and_update(messages, kept, path, *lookups, as_of=AS_OF)
    added = store.read_store(spark, kept).count() - stored
    assert added > 0
    changed = incremental.mediate_and_update(messages, kept, path, *lookups, as_of=AS_OF)
    assert changed.where("change = 'new'").count() > 0
    assert incremental.mediate_and_update(messages, kept, path, *lookups, as_of=AS_OF).isEmpty()
    assert store.read_store(spark, kept).count() == stored + added
    assert same(incremental.read_rated_store(spark, path), rating.rate(store.read_store(spark, kept), *lookups))


def test_end_to_end_rating_can_be_repeated(spark, sf0001):
    kept, bad = new_folder(spark, "store"), new_folder(spark, "subscribers")
    store.write_store(tables.read_cleaned(spark, sf0001), kept)
    stored = store.read_store(spark, kept).count()
    lines = tables.read_subscribers(spark, sf0001)
    lines.union(lines).write.parquet(bad)
    places = [f"{sf0001}/{name}.parquet" for name in ("subscribers", "product_catalog", "rate_plans")]
    with pytest.raises(DuplicateKeyError):
        mediate_and_rate(spark, f"{sf0001}/cdr_messages.parquet", kept, bad, *places[1:], as_of=AS_OF)
    assert store.read_store(spark, kept).count() == stored
    first, second = (mediate_and_rate(spark, f"{sf0001}/cdr_messages.parquet", kept, *places, as_of=AS_OF) for _ in range(2))
    assert same(first, second)
