"""Round trips: Parquet store, CSV files, bus messages; streaming equals batch."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cdrflow import schemas
from cdrflow.plans import exchange as X
from cdrflow.plans import mediation as PM
from cdrflow.plans import streams
from cdrflow.operators.mediation import clean_records
from cdrflow.sources import csv, store
from cdrflow.sources import tables as T
from cdrflow.sources.messages import decode_messages, read_message_files_stream
from cdrflow.streaming import batch_metrics, start_mediation_stream, start_publish_stream
from cdrflow.workspace import new_folder

AS_OF = date(2026, 3, 1)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_round_trip(spark, folder):
    from tests.conftest import data_root

    tables = f"{data_root()}/{folder}"
    path = new_folder(spark, "test-store")
    back = X.cleaned_store_roundtrip(spark, tables, path)
    source = T.read_cleaned(spark, tables)
    assert same_rows(back, source)
    store.write_store(source, path, mode="append")
    assert same_rows(store.read_store(spark, path), source.unionAll(source))


@pytest.mark.parametrize("layout", ["partitioned", "flat", "both"])
def test_an_append_keeps_the_records_that_another_tool_stored(spark, sf0001, layout):
    source = T.read_cleaned(spark, sf0001)
    path, earlier = new_folder(spark, "test-earlier-store"), source.limit(0)
    if layout != "flat":
        source.write.partitionBy("record_type").parquet(path)
        earlier = earlier.unionAll(source)
    if layout != "partitioned":
        source.write.mode("append").parquet(path)
        earlier = earlier.unionAll(source)
    store.write_store(source, path)
    assert same_rows(store.read_store(spark, path), earlier.unionAll(source))
    voice = store.read_store(spark, path, ["voice"])
    assert same_rows(voice, earlier.unionAll(source).where("record_type = 'voice'"))


def test_an_append_keeps_the_records_that_a_stream_stored_by_its_own_log(spark, sf0001):
    source = T.read_cleaned(spark, sf0001)
    landed, path = new_folder(spark, "test-landed"), new_folder(spark, "test-logged-store")
    source.write.parquet(landed)
    stream = spark.readStream.schema(source.schema).parquet(landed).writeStream.partitionBy("record_type")
    stream = stream.option("checkpointLocation", new_folder(spark, "test-log")).trigger(availableNow=True)
    stream.format("parquet").start(path).awaitTermination()
    store.write_store(source, path)
    assert same_rows(store.read_store(spark, path), source.unionAll(source))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subscriber_csv_round_trip(spark, folder):
    from tests.conftest import data_root

    tables = f"{data_root()}/{folder}"
    path = new_folder(spark, "test-csv")
    first = X.export_subscribers_csv(spark, tables, path)
    assert same_rows(first, T.read_subscribers(spark, tables))
    second = X.export_subscribers_csv(spark, tables, path)
    assert same_rows(second, T.read_subscribers(spark, tables))


def test_csv_export_leaves_folders_of_others_alone(spark, tmp_path):
    kept, df = str(tmp_path / "kept"), spark.range(3).selectExpr("id || '' AS a")
    csv.write_csv(df, kept)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        csv.write_csv(df.limit(1), kept)
    assert same_rows(csv.read_text_csv(spark, kept, df.schema), df)


def test_csv_keeps_empty_text_and_nulls(spark):
    # made-up rows with an empty string, edge spaces, a quote, a comma and decomposed accents
    df = spark.createDataFrame(
        [("", None, " x ", 'a,"b"'), ("Région ", "ACTIVE ", None, "")], "a string, b string, c string, d string"
    )
    path = new_folder(spark, "test-csv-edge")
    csv.write_csv(df, path)
    back = csv.read_text_csv(spark, path, df.schema)
    assert same_rows(back, df)


def test_line_breaks_in_fields_are_read_or_refused(spark):
    df = spark.createDataFrame([("1", "two\nlines", "x"), ("2", "y", "at the\nend")], "a string, b string, c string")
    for rows in (df, df.where("a = 1"), df.where("a = 2")):
        path = new_folder(spark, "test-csv-lines")
        csv.write_csv(rows, path)
        assert same_rows(csv.read_text_csv(spark, path, df.schema, line_breaks=True), rows)
        with pytest.raises(Exception, match="(?i)malformed"):
            csv.read_text_csv(spark, path, df.schema).select("a").collect()


def test_many_tasks_read_one_large_csv_file(spark):
    path = new_folder(spark, "test-csv-large")
    csv.write_csv(spark.range(20_000).selectExpr("id || '' AS a", "'text' AS b").coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        back = csv.read_text_csv(spark, path, spark.createDataFrame([], "a string, b string").schema)
        assert back.rdd.getNumPartitions() > 3 and back.distinct().count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _write_text(spark, text, purpose):
    path = new_folder(spark, purpose)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    return path


def test_rate_plan_csv_blank_lines_and_types(spark):
    # made-up tariff file
    header = "rate_plan_id,product_code,service_type,unit_price,free_units,tier_threshold,tier_price"
    text = "\n".join(
        [header, "A,VOICE_NAT,voice,0.009,100,,", "A,DATA_PLUS,data,0.014,1000,1800,0.05", "", "B,SMS_STD,sms,0.05,50,,"]
    )
    df = csv.read_rate_plans_csv(spark, _write_text(spark, text, "test-plans"))
    rows = {(r.rate_plan_id, r.product_code): r for r in df.collect()}
    assert len(rows) == 3
    assert rows[("A", "VOICE_NAT")].tier_threshold is None and rows[("A", "DATA_PLUS")].tier_price == 0.05
    assert rows[("B", "SMS_STD")].free_units == 50


def test_rate_plan_csv_rejects_malformed_field(spark):
    # made-up tariff file with a price that is not a number
    text = "rate_plan_id,product_code,service_type,unit_price,free_units,tier_threshold,tier_price\nA,X,voice,cheap,1,,"
    with pytest.raises(Exception, match="(?i)malformed|cheap"):
        csv.read_rate_plans_csv(spark, _write_text(spark, text, "test-bad-plans")).collect()


def test_catalog_csv_with_quotes_and_null(spark):
    # made-up catalog file
    text = 'product_code,service_type,unit,rate_type,description\nP1,data,MB,flat,"a, ""quoted"" « zone »"\nP2,voice,second,per_call,'
    rows = {r.product_code: r for r in csv.read_catalog_csv(spark, _write_text(spark, text, "test-cat")).collect()}
    assert rows["P1"].description == 'a, "quoted" « zone »' and rows["P2"].description is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_then_decode_returns_records(spark, folder):
    from tests.conftest import data_root

    tables = f"{data_root()}/{folder}"
    records = PM.decoded_messages(spark, tables).where(F.col("record_ID").isNotNull())
    published = X.publish_cdr_messages(spark, tables)
    assert published.columns == ["msg_key", "value"]
    back = decode_messages(published, keep=("msg_key",))
    expected = records.select(F.col("record_ID").cast("binary").alias("msg_key"), *schemas.RAW_FIELDS)
    assert same_rows(back, expected)


def _landing(spark, tables, where=None):
    path = new_folder(spark, "test-landing")
    df = T.read_messages(spark, tables)
    if where is not None:
        df = df.where(where)
    df.repartition(3).write.parquet(path)
    return path


def test_stream_equals_batch_and_restart_loses_nothing(spark, sf001):
    landing = _landing(spark, sf001, F.col("msg_offset") < 5000)
    out, ckpt = new_folder(spark, "test-stream-store"), new_folder(spark, "test-stream-ckpt")

    def run():
        q = start_mediation_stream(read_message_files_stream(spark, landing, 1), out, ckpt, AS_OF, available_now=True)
        q.awaitTermination()
        return q

    first = run()
    assert len(batch_metrics(first)) >= 2
    T.read_messages(spark, sf001).where(F.col("msg_offset") >= 5000).repartition(2).write.mode("append").parquet(landing)
    run()
    run()  # nothing new: adds nothing
    assert same_rows(store.read_store(spark, out), PM.mediated(spark, sf001, AS_OF))


def test_stream_requires_checkpoint(spark, sf0001):
    landing = _landing(spark, sf0001)
    with pytest.raises(ValueError):
        start_mediation_stream(read_message_files_stream(spark, landing), new_folder(spark, "x"), "", AS_OF)


def test_publish_stream_restart_adds_nothing(spark, sf0001):
    landing = _landing(spark, sf0001)
    out, ckpt = new_folder(spark, "test-pub"), new_folder(spark, "test-pub-ckpt")
    for _ in range(2):
        records = decode_messages(read_message_files_stream(spark, landing), keep=())
        start_publish_stream(records, ckpt, output_path=out, available_now=True).awaitTermination()
    got = spark.read.schema("msg_key binary, value binary").parquet(out)
    assert same_rows(got, X.publish_cdr_messages(spark, sf0001))


def test_console_preview_of_a_stream(spark, sf0001):
    from cdrflow.streaming import mediation_stream, start_console_preview

    landing = _landing(spark, sf0001)
    q = start_console_preview(mediation_stream(read_message_files_stream(spark, landing), AS_OF), rows=5)
    q.processAllAvailable()
    q.stop()
    assert q.exception() is None


def test_stream_batches_without_survivors_write_no_files(spark, sf0001):
    import os

    landing = _landing(spark, sf0001)
    out, ckpt = new_folder(spark, "test-empty-store"), new_folder(spark, "test-empty-ckpt")
    # every record is older than this freshness date, so nothing survives
    q = start_mediation_stream(read_message_files_stream(spark, landing), out, ckpt, "2099-01-01", available_now=True)
    q.awaitTermination()
    assert sum(m["input"] for m in batch_metrics(q)) > 0
    data_files = [f for _, _, files in os.walk(out) for f in files if f.endswith(".parquet")]
    assert data_files == []
    assert store.read_store(spark, out).count() == 0


def test_quarantine_stream_equals_batch_rejects(spark, odd):
    from cdrflow.streaming import start_quarantine_stream

    landing = _landing(spark, odd)
    out, ckpt = new_folder(spark, "test-quarantine"), new_folder(spark, "test-quarantine-ckpt")
    start_quarantine_stream(read_message_files_stream(spark, landing), out, ckpt, AS_OF, available_now=True).awaitTermination()
    got = spark.read.schema("msg_offset bigint, record_ID string, record_type string, reason string").parquet(out)
    expected = PM.classify_rejects(PM.decoded_messages(spark, odd), AS_OF)
    assert same_rows(got.select(*expected.columns), expected)


def test_kafka_options_and_missing_connector(spark):
    from cdrflow.sources.messages import kafka_sink_options, read_kafka_stream

    assert kafka_sink_options("broker:9092", "cdrs") == {"kafka.bootstrap.servers": "broker:9092", "topic": "cdrs"}
    try:
        stream = read_kafka_stream(spark, "localhost:1", "cdrs", min_partitions=8)
    except Exception as exc:  # the Kafka connector is not on this classpath
        assert "kafka" in str(exc).lower()
    else:
        assert stream.columns == ["msg_partition", "msg_offset", "msg_key", "value", "broker_ts"]


def test_table_read_as_a_stream_equals_batch(spark, sf001):
    from cdrflow.plans import streams

    assert same_rows(streams.stream_mediation(spark, sf001), PM.mediated(spark, sf001, AS_OF))
    assert same_rows(streams.stream_publish_messages(spark, sf001), X.publish_cdr_messages(spark, sf001))


def test_message_stream_reads_a_table_of_one_file_or_many(spark, sf0001):
    one = streams.stream_mediation(spark, sf0001)
    folder = new_folder(spark, "tables")
    T.read_messages(spark, sf0001).repartition(5).write.parquet(f"{folder}/cdr_messages.parquet")
    many = streams.stream_mediation(spark, folder)
    assert one.count() > 0 and same_rows(one, many) and same_rows(one, PM.mediated(spark, sf0001, AS_OF))


def test_a_store_with_batch_and_stream_writers_keeps_every_row(spark, sf0001):
    path, history = new_folder(spark, "store"), T.read_cleaned(spark, sf0001)
    store.write_store(history, path)
    streamed = streams.stream_mediation(spark, sf0001, store_path=path)
    store.write_store(history, path)
    new = PM.mediated(spark, sf0001, AS_OF)
    assert same_rows(store.read_store(spark, path), history.union(history).union(new.select(history.columns)))
    assert streamed.count() == history.count() + new.count()


def test_a_malformed_tariff_fails_even_where_it_is_not_read(spark, tmp_path):
    header = "rate_plan_id,product_code,service_type,unit_price,free_units,tier_threshold,tier_price\n"
    (tmp_path / "plans.csv").write_text(header + "Basic,SMS_STD,sms,cheap,0,,\n")
    with pytest.raises(Exception, match="(?i)malformed|cheap|FAILFAST"):
        csv.read_rate_plans_csv(spark, str(tmp_path / "plans.csv")).select("product_code").collect()


def test_fields_of_the_wrong_json_type_and_glued_objects(spark):
    payloads = [  # made up for the test
        '{"record_ID": 123, "cell_id": true, "user_id": {"a": 1}, "technology": " 4G", "duration_sec": "5"}',
        '{"timestamp": 1767225600, "record_ID": "r"}',
        '{"timestamp": "2026-03-01T10:00:00.123456"}',
        "{'record_ID': 'single'}",
        '{"record_ID": "a"} {"record_ID": "b"}',
        '{"record_ID": "a"}, {"record_ID": "b"}',
        '[{"record_ID": "a"}]',
        "",
    ]
    messages = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "msg_offset long, value binary")
    rows = {r.msg_offset: {k: v for k, v in r.asDict().items() if v is not None} for r in decode_messages(messages).collect()}
    assert rows[0] == {"msg_offset": 0, "technology": " 4G"}
    assert rows[1] == {"msg_offset": 1, "record_ID": "r"}
    assert rows[2]["timestamp"].isoformat().endswith("00.123456")
    assert all(rows[i] == {"msg_offset": i} for i in range(3, 8))


def test_records_that_a_stream_would_hide_are_refused_or_taken_over(spark, sf0001):
    history, new = T.read_cleaned(spark, sf0001), PM.mediated(spark, sf0001, AS_OF).select(*schemas.CLEANED_FIELDS)
    path, landing = new_folder(spark, "store"), _landing(spark, sf0001)
    # Both wrote straight into the store's folder, the batch job first.
    history.write.partitionBy("record_type").parquet(path)
    stream = clean_records(decode_messages(read_message_files_stream(spark, landing), keep=()), AS_OF)
    writer = stream.writeStream.format("parquet").partitionBy("record_type").option("checkpointLocation", new_folder(spark, "c"))
    writer.trigger(availableNow=True).start(path).awaitTermination()
    with pytest.raises(store.HiddenRecordsError):
        store.read_store(spark, path)
    assert store.adopt_hidden(spark, path) > 0 and store.adopt_hidden(spark, path) == 0
    assert same_rows(store.read_store(spark, path), history.union(new))
