"""Command-line entry points.

    python -m barsmith ingest  --topics DIR --watchlist PATH --work DIR [--mode initial|append] [--once]
    python -m barsmith fetch   --url URL --watchlist PATH --first-month M --last-month M --landing DIR --topics DIR [--once]
    python -m barsmith publish --landing DIR --topics DIR --work DIR [--once]

``ingest`` runs the streaming consumer (a micro-batch every five seconds)
from topic folders, or from Kafka with ``--kafka HOST:PORT``. ``publish``
runs the daily publish job over a landing folder of documents. ``fetch`` requests the
documents themselves once a day, retries failures, and publishes what it landed.
``--once`` processes what is available and stops.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import time
import uuid

from pyspark.sql import functions as F

from barsmith.plans.feed import fetch_requests
from barsmith.session import build_session


def _ingest(args) -> None:
    from barsmith.sources.topics import stream_kafka, stream_topic_log
    from barsmith.streaming.ingest import IngestPaths, first_start_time, run_ingest, start_ingest

    spark = build_session(args.master)
    watchlist = spark.read.parquet(args.watchlist)
    paths = IngestPaths(args.work)
    if args.kafka:
        topics = [r["topic"] for r in watchlist.selectExpr("concat(symbol, '_topic') AS topic").distinct().collect()]
        offsets = "earliest" if args.mode == "initial" else "latest"
        query = start_ingest(spark, stream_kafka(spark, args.kafka, topics, offsets, args.batch_messages), watchlist, paths,
                             available_now=args.once)
        query.awaitTermination()
    elif args.once:
        run_ingest(spark, args.topics, watchlist, paths, mode=args.mode, first_start=args.first_start,
                   max_files_per_trigger=args.batch_files)
    else:
        since = first_start_time(spark, paths, args.mode, args.first_start)
        query = start_ingest(spark, stream_topic_log(spark, args.topics, args.batch_files), watchlist, paths, since=since)
        query.awaitTermination()


def _publish(args) -> None:
    from barsmith.streaming.publish import start_daily_publish

    spark = build_session(args.master)
    start_daily_publish(spark, args.landing, args.topics, args.work, available_now=args.once,
                        landing_format=args.landing_format).awaitTermination()


def _fetch(args) -> None:
    from barsmith.operators.market import refetch_plan
    from barsmith.operators.store import stored_bars
    from barsmith.plans.fetch import planned_requests, run_fetch, service_source

    spark = build_session(args.master)
    while True:
        day = dt.date.today()
        watchlist, months = spark.read.parquet(args.watchlist), (args.first_month, args.last_month)
        if args.store:
            requests = planned_requests(refetch_plan(stored_bars(spark, args.store), watchlist, months), watchlist, args.interval)
        else:
            requests = fetch_requests(watchlist, months, args.interval)
        report = run_fetch(spark, requests,
                           service_source(args.url, os.environ[args.key_variable], args.tasks, args.pause),
                           f"{args.landing}/{day}-{uuid.uuid4().hex}", args.topics)
        report.groupBy("status").agg(F.count("*").alias("requests"), F.sum("published").alias("published")).show()
        if args.once:
            return
        while dt.date.today() == day:
            time.sleep(60)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barsmith")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="consume the per-symbol topics into the bar store")
    ingest.add_argument("--topics", help="topic folders (one folder per topic)")
    ingest.add_argument("--kafka", help="Kafka bootstrap servers instead of topic folders")
    ingest.add_argument("--watchlist", required=True)
    ingest.add_argument("--work", required=True, help="folder for store, quarantine, audit and checkpoint")
    ingest.add_argument("--mode", choices=["initial", "append"], default="initial")
    ingest.add_argument("--first-start", default=None, help="append mode on folders: read messages from this UTC time on (default: now)")
    ingest.add_argument("--batch-files", type=int, default=1000, help="most files of a micro-batch (folders)")
    ingest.add_argument("--batch-messages", type=int, default=10_000_000, help="most messages of a micro-batch (Kafka)")
    ingest.add_argument("--once", action="store_true")
    ingest.set_defaults(run=_ingest)
    publish = sub.add_parser("publish", help="daily: validate landed documents and publish their bars")
    publish.add_argument("--landing", required=True)
    publish.add_argument("--topics", required=True)
    publish.add_argument("--work", required=True)
    publish.add_argument("--landing-format", choices=["parquet", "files"], default="parquet")
    publish.add_argument("--once", action="store_true")
    publish.set_defaults(run=_publish)
    fetch = sub.add_parser("fetch", help="daily: request every declared symbol and month, land and publish the documents")
    fetch.add_argument("--url", required=True)
    fetch.add_argument("--key-variable", default="QUOTE_API_KEY", help="environment variable that holds the service key")
    fetch.add_argument("--watchlist", required=True)
    fetch.add_argument("--first-month", required=True)
    fetch.add_argument("--last-month", required=True)
    fetch.add_argument("--interval", default="60min")
    fetch.add_argument("--store", help="request only symbols and months that this bar store lacks or holds damaged")
    fetch.add_argument("--landing", required=True)
    fetch.add_argument("--topics", required=True)
    fetch.add_argument("--tasks", type=int, default=1, help="requests made at the same time")
    fetch.add_argument("--pause", type=float, default=2.0, help="seconds between the requests of a task")
    fetch.add_argument("--once", action="store_true")
    fetch.set_defaults(run=_fetch)
    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()
