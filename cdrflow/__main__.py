"""Command line: run mediation, rating, streaming or a report.

    python -m cdrflow mediate --messages .../landing --store .../store --as-of 2026-03-01
    python -m cdrflow rate --store ... --subscribers ... --catalog ... --rate-plans ... --out ...
    python -m cdrflow update --messages ... --store ... --rated ... --subscribers ... --catalog ... --rate-plans ... --out ...
    python -m cdrflow stream --kafka-servers host:9092 --topic cdrs --store ... --checkpoint ...
    python -m cdrflow report revenue_by_plan_product --tables ... --out ...
    python -m cdrflow reports --tables ... --out ...
    python -m cdrflow publish --records ... --kafka-servers host:9092 --topic cdrs
    python -m cdrflow export-subscribers --subscribers ... --out ...

On a cluster, submit cdrflow/__main__.py with spark-submit and the same arguments.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from cdrflow import schemas
from cdrflow.operators import rating as OR
from cdrflow.plans import incremental, mediation, rating, reports
from cdrflow.plans.end_to_end import rate_and_report
from cdrflow.session import configure
from cdrflow.sources import store
from cdrflow.sources.csv import write_csv
from cdrflow.sources.messages import encode_messages, read_kafka_stream, read_message_files_stream, write_kafka
from cdrflow.streaming import alerts, monitoring, start_mediation_stream, start_quarantine_stream, traffic
from cdrflow.workspace import require_new, temporary_steps

REPORTS = (
    "customer_usage_summary",
    "revenue_by_plan_product",
    "revenue_by_region",
    "daily_service_usage",
    "top_customers_by_cost",
    "unmatched_usage",
    "upper_tier_usage",
    "repeated_record_ids",
    "voice_destination_mix",
    "cell_technology_usage",
    "voice_call_costs",
    "late_arrivals",
    "hot_originators",
    "monthly_customer_statement",
    "monthly_bill",
)
# Commands that write a result of their own; the others add to what is there.
NEW_OUTPUT = ("rate", "update", "export-subscribers", "report", "snapshot")
WATCHED = {
    "nulls": monitoring.start_null_statistics,
    "preview": monitoring.start_service_preview,
    "cell-load": traffic.start_cell_load,
    "call-backs": traffic.start_call_backs,
}
SNAPSHOTS = {"cell-load": traffic.read_cell_load, "call-backs": traffic.read_call_backs}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cdrflow")
    sub = p.add_subparsers(dest="command", required=True)

    m = sub.add_parser("mediate", help="decode, clean and append messages to the store")
    m.add_argument("--messages", required=True, help="Parquet folder of landed messages")
    m.add_argument("--store", required=True)
    m.add_argument("--as-of", help="freshness date (default: today, UTC)")
    m.add_argument("--quarantine", help="folder receiving rejected messages with their reason")

    r = sub.add_parser("rate", help="rate the cleaned store")
    for name in ("--store", "--subscribers", "--catalog", "--rate-plans", "--out"):
        r.add_argument(name, required=True)
    r.add_argument("--csv", action="store_true", help="subscribers, catalog and rate plans are CSV files")
    r.add_argument("--line-breaks", action="store_true", help="fields of the subscriber CSV may hold line breaks")
    r.add_argument("--status-rule", choices=("final", "literal"), default="final")

    u = sub.add_parser("update", help="mediate new messages and rate only what they change")
    for name in ("--messages", "--store", "--rated", "--subscribers", "--catalog", "--rate-plans", "--out"):
        u.add_argument(name, required=True)
    u.add_argument("--as-of", help="freshness date (default: today, UTC)")
    u.add_argument("--start", action="store_true", help="first rate the whole store into a new rated store")

    s = sub.add_parser("stream", help="continuous mediation into the store")
    s.add_argument("--store", required=True)
    w = sub.add_parser("watch", help="report on the messages as they come in")
    w.add_argument(
        "what", choices=WATCHED, help="missing values, cleaned records of each service, load of each cell, or calls that answer a text"
    )
    w.add_argument("--out", required=True, help="folder that keeps the reports")
    a = sub.add_parser("alert", help="report customers as soon as their charges of a month pass a limit")
    for name in ("--store", "--subscribers", "--catalog", "--rate-plans"):
        a.add_argument(name, required=True)
    a.add_argument("--limit", type=float, required=True)
    a.add_argument("--out", required=True, help="folder that keeps the alerts")
    for stream in (s, w, a):
        stream.add_argument("--kafka-servers")
        stream.add_argument("--topic")
        stream.add_argument("--landing", help="watch a folder of Parquet message files instead of Kafka")
        stream.add_argument("--checkpoint", required=True)
        stream.add_argument("--as-of")
        stream.add_argument("--max-files", type=int, default=1000, help="files that a micro-batch takes at most")
        stream.add_argument("--max-offsets", type=int, default=50_000_000, help="Kafka messages that a micro-batch takes at most")
        stream.add_argument("--min-partitions", type=int, help="split Kafka partitions into at least this many tasks")
        stream.add_argument("--once", action="store_true", help="process what is available, then stop")
    s.add_argument("--trigger", default="1 minute")
    s.add_argument("--quarantine", help="also stream rejected messages with their reason to this folder")
    s.add_argument("--quarantine-checkpoint", help="checkpoint of the quarantine stream")

    shot = sub.add_parser("snapshot", help="write what a watched report says at present")
    shot.add_argument("what", choices=SNAPSHOTS)
    shot.add_argument("--reports", required=True, help="folder that the watch command writes to")
    shot.add_argument("--out", required=True)

    pub = sub.add_parser("publish", help="encode records as keyed JSON messages for the bus")
    pub.add_argument("--records", required=True, help="Parquet records with the 14 raw fields (extra columns ignored)")
    pub.add_argument("--kafka-servers")
    pub.add_argument("--topic")
    pub.add_argument("--out", help="write (msg_key, value) as Parquet here instead of Kafka")

    export = sub.add_parser("export-subscribers", help="write the subscriber table as a UTF-8 CSV folder")
    export.add_argument("--subscribers", required=True, help="Parquet subscriber table")
    export.add_argument("--out", required=True, help="new CSV folder")

    everything = sub.add_parser("reports", help="rate once and write every rated-store report")
    everything.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    everything.add_argument("--out", required=True)

    rep = sub.add_parser("report", help="write one report as Parquet")
    rep.add_argument("name", choices=REPORTS)
    rep.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    rep.add_argument("--out", required=True)
    return p


def _message_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.landing:
        return read_message_files_stream(spark, args.landing, args.max_files)
    return read_kafka_stream(
        spark, args.kafka_servers, args.topic, max_offsets_per_trigger=args.max_offsets, min_partitions=args.min_partitions
    )


def _lookup_tables(spark: SparkSession, args: argparse.Namespace) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Subscribers, catalog and rate plans."""
    return (
        spark.read.schema(schemas.SUBSCRIBERS).parquet(args.subscribers),
        spark.read.schema(schemas.CATALOG).parquet(args.catalog),
        spark.read.schema(schemas.RATE_PLANS).parquet(args.rate_plans),
    )


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"cdrflow-{args.command}")).getOrCreate()
    if args.command in NEW_OUTPUT:
        require_new(spark, args.out)
    with temporary_steps(spark):
        run(spark, args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a command; it has written all of its results when it ends."""
    if args.command == "mediate":
        messages = spark.read.schema(schemas.MESSAGE).parquet(args.messages)
        counts = mediation.run_mediation(messages, args.store, args.as_of, delivery=store.delivery_name(messages))
        if args.quarantine:
            mediation.write_rejects(messages, args.quarantine, args.as_of)
        print(json.dumps(counts))
    elif args.command == "rate":
        cleaned = store.read_store(spark, args.store)
        if args.csv:
            rated = rating.rate_from_csv_lookups(
                cleaned,
                args.subscribers,
                args.catalog,
                args.rate_plans,
                status_rule=args.status_rule,
                line_breaks=args.line_breaks,
            )
        else:
            rated = OR.rate(cleaned, *_lookup_tables(spark, args), status_rule=args.status_rule)
        rated.write.parquet(args.out)
    elif args.command == "update":
        lookups = _lookup_tables(spark, args)
        if args.start:
            incremental.start_rated_store(spark, args.store, args.rated, *lookups)
        messages = spark.read.schema(schemas.MESSAGE).parquet(args.messages)
        changes = incremental.mediate_and_update(messages, args.store, args.rated, *lookups, as_of=args.as_of)
        changes.write.parquet(args.out)
    elif args.command == "watch":
        report = WATCHED[args.what]
        report(_message_stream(spark, args), args.out, args.checkpoint, args.as_of, available_now=args.once).awaitTermination()
    elif args.command == "snapshot":
        SNAPSHOTS[args.what](spark, args.reports).write.parquet(args.out)
    elif args.command == "alert":
        # Unknown volumes count as the customer's mean over the store.
        lookups = OR.prepare_lookups(OR.resolve_customer(store.read_store(spark, args.store)), *_lookup_tables(spark, args))
        alerts.start_spend_alerts(
            _message_stream(spark, args), lookups, args.out, args.checkpoint, args.limit, args.as_of, available_now=args.once
        ).awaitTermination()
    elif args.command == "stream":
        source = _message_stream(spark, args)
        trigger = {"available_now": True} if args.once else {"processing_time": args.trigger}
        running = [start_mediation_stream(source, args.store, args.checkpoint, args.as_of, **trigger)]
        if args.quarantine:
            running.append(
                start_quarantine_stream(source, args.quarantine, args.quarantine_checkpoint, args.as_of, **trigger)
            )
        try:
            while any(query.isActive for query in running):
                for query in running:  # raises what ended a query, so no stream goes on without the other
                    query.awaitTermination(5)
        except KeyboardInterrupt:
            pass
        finally:
            for query in running:
                query.stop()
        for query in running:
            if query.exception():
                raise query.exception()
    elif args.command == "publish":
        records = spark.read.parquet(args.records).where("record_ID IS NOT NULL")
        messages = encode_messages(records)
        if args.kafka_servers:
            write_kafka(messages, args.kafka_servers, args.topic)
        else:
            messages.write.mode("append").parquet(args.out)
    elif args.command == "export-subscribers":
        write_csv(spark.read.schema(schemas.SUBSCRIBERS).parquet(args.subscribers), args.out)
    elif args.command == "reports":
        print(json.dumps(rate_and_report(spark, args.tables, args.out)))
    else:
        getattr(reports, args.name)(spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
