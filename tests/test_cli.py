"""The command line runs each job end to end on small tables."""

import os

import pytest

from cdrflow.__main__ import main
from cdrflow.plans import rating as PR
from cdrflow.workspace import new_folder


def test_mediate_then_rate_from_the_command_line(spark, sf0001):
    out = new_folder(spark, "test-cli")

    def table(name):
        return os.path.join(sf0001, f"{name}.parquet")

    main(["mediate", "--messages", table("cdr_messages"), "--store", f"{out}/store", "--as-of", "2026-03-01",
          "--quarantine", f"{out}/quarantine"])
    main(["rate", "--store", f"{out}/store", "--subscribers", table("subscribers"), "--catalog",
          table("product_catalog"), "--rate-plans", table("rate_plans"), "--out", f"{out}/rated"])
    kept = spark.read.parquet(f"{out}/store").count()
    rejected = spark.read.parquet(f"{out}/quarantine").count()
    assert kept + rejected == spark.read.parquet(table("cdr_messages")).count()
    assert spark.read.parquet(f"{out}/rated").count() > 0


def test_reports_from_the_command_line(spark, sf0001):
    out = new_folder(spark, "test-cli-reports")
    main(["reports", "--tables", sf0001, "--out", out])
    main(["report", "late_arrivals", "--tables", sf0001, "--out", f"{out}/late"])
    got = spark.read.parquet(f"{out}/revenue_by_plan_product")
    rated = PR.rate_cdrs(spark, sf0001)
    assert got.agg({"records": "sum"}).first()[0] == rated.count()
    assert spark.read.parquet(f"{out}/late").count() > 0


def test_publish_from_the_command_line(spark, sf0001):
    from cdrflow.sources import store
    from cdrflow.sources import tables as T

    out = new_folder(spark, "test-cli-publish")
    store.write_store(T.read_cleaned(spark, sf0001), f"{out}/store")
    main(["publish", "--records", f"{out}/store", "--out", f"{out}/messages"])
    published = spark.read.parquet(f"{out}/messages")
    assert published.columns == ["msg_key", "value"]
    assert published.count() == T.read_cleaned(spark, sf0001).where("record_ID IS NOT NULL").count()


def test_export_subscribers_from_the_command_line(spark, sf0001):
    from cdrflow.sources import csv
    from cdrflow.sources import tables as T

    out = new_folder(spark, "test-cli-export")
    main(["export-subscribers", "--subscribers", os.path.join(sf0001, "subscribers.parquet"), "--out", out])
    back = csv.read_subscribers_csv(spark, out)
    source = T.read_subscribers(spark, sf0001)
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_results_are_never_written_over_a_folder_that_exists(spark, sf0001):
    out = new_folder(spark, "test-cli-kept")
    spark.range(5).write.parquet(out)
    subscribers = os.path.join(sf0001, "subscribers.parquet")
    with pytest.raises(FileExistsError, match="name a new folder"):
        main(["export-subscribers", "--subscribers", subscribers, "--out", out])
    with pytest.raises(FileExistsError, match="name a new folder"):
        main(["report", "late_arrivals", "--tables", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == 5


def test_stream_once_from_the_command_line(spark, sf0001):
    from cdrflow.plans import mediation as PM

    out = new_folder(spark, "test-cli-stream")
    spark.read.parquet(os.path.join(sf0001, "cdr_messages.parquet")).write.parquet(f"{out}/landing")
    main(["stream", "--landing", f"{out}/landing", "--store", f"{out}/store", "--checkpoint", f"{out}/ckpt",
          "--as-of", "2026-03-01", "--once", "--quarantine", f"{out}/quarantine",
          "--quarantine-checkpoint", f"{out}/qckpt"])
    kept = spark.read.parquet(f"{out}/store").count()
    rejected = spark.read.parquet(f"{out}/quarantine").count()
    assert kept == PM.mediated(spark, sf0001).count()
    assert kept + rejected == spark.read.parquet(f"{out}/landing").count()


def test_update_and_watch_from_the_command_line(spark, sf0001):
    from cdrflow.sources import store
    from cdrflow.sources import tables as T

    out = new_folder(spark, "test-cli-update")
    store.write_store(T.read_cleaned(spark, sf0001), f"{out}/store")
    lookups = [("--subscribers", "subscribers"), ("--catalog", "product_catalog"), ("--rate-plans", "rate_plans")]
    lookups = [part for option, name in lookups for part in (option, os.path.join(sf0001, f"{name}.parquet"))]
    messages = os.path.join(sf0001, "cdr_messages.parquet")
    stores = ["--store", f"{out}/store", "--rated", f"{out}/rated", "--out", f"{out}/changes"]
    main(["update", "--start", "--messages", messages, *stores, *lookups, "--as-of", "2026-03-01"])
    assert spark.read.parquet(f"{out}/changes").where("change = 'new'").count() > 0
    T.read_messages(spark, sf0001).write.parquet(f"{out}/landing")
    main(["watch", "nulls", "--landing", f"{out}/landing", "--checkpoint", f"{out}/c", "--out", f"{out}/nulls", "--once",
          "--as-of", "2026-03-01"])
    assert spark.read.parquet(f"{out}/nulls").count() > 0


def test_live_reports_from_the_command_line(spark, sf001):
    from cdrflow.plans import streams
    from cdrflow.sources import store
    from cdrflow.sources import tables as T

    out = new_folder(spark, "test-cli-live")

    def landed(name):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(f"{out}/{name}")
        return ["--landing", f"{out}/{name}", "--checkpoint", f"{out}/{name}-checkpoint", "--as-of", "2026-03-01", "--once"]

    def same(got, expected):
        assert expected.count() > 0
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    main(["watch", "call-backs", *landed("group_messages"), "--out", f"{out}/answers"])
    main(["snapshot", "call-backs", "--reports", f"{out}/answers", "--out", f"{out}/call-backs"])
    same(spark.read.parquet(f"{out}/call-backs"), streams.call_backs(spark, sf001))

    messages = landed("cdr_messages")
    main(["watch", "cell-load", *messages, "--out", f"{out}/load"])
    main(["snapshot", "cell-load", "--reports", f"{out}/load", "--out", f"{out}/cells"])
    same(spark.read.parquet(f"{out}/cells"), streams.live_cell_load(spark, sf001))

    store.write_store(T.read_cleaned(spark, sf001), f"{out}/store")
    lookups = [("--subscribers", "subscribers"), ("--catalog", "product_catalog"), ("--rate-plans", "rate_plans")]
    lookups = [part for option, name in lookups for part in (option, os.path.join(sf001, f"{name}.parquet"))]
    messages[3] = f"{out}/alerts-checkpoint"
    main(["alert", "--limit", "50", *messages, "--store", f"{out}/store", *lookups, "--out", f"{out}/alerts"])
    keys = ["month", "customer_id", "msg_offset"]
    same(spark.read.parquet(f"{out}/alerts").select(keys), streams.spend_alerts(spark, sf001).select(keys))
