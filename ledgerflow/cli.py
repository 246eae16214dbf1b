"""Command-line entry points, for ``spark-submit`` or ``python -m ledgerflow``.

    ingest  --exports DIR [--format parquet|csv] --out DIR [--topics-folder DIR | --kafka SERVERS]
    batch   --source DIR --out DIR
    stream  (--messages PATH | --kafka SERVERS) --out DIR --checkpoints DIR [--available-now]
            [--start earliest|latest|TIME] [--topics-folder DIR | --publish-kafka SERVERS]
    query   NAME --source DIR [--show N | --out DIR]

``ingest`` loads the four exports (Parquet tables or CSV files named ``<table>.csv``) into
stored tables with reject outputs and publishes them; ``batch`` writes the three ad hoc
results; ``stream`` runs the four result streams until stopped (or drains and stops with
``--available-now``), and without checkpoints begins at ``--start``: with new messages
(``latest``, the default), with all that are held, or with those published from an ISO 8601
time on (UTC unless it has an offset); ``query`` runs one result of :mod:`ledgerflow.catalog`.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from ledgerflow import catalog
from ledgerflow.plans import ingest, jobs
from ledgerflow.schemas import RAW_SCHEMAS
from ledgerflow.session import RECOMMENDED_CONF
from ledgerflow.sources.csv import read_csv_lines
from ledgerflow.sources.messages import Topics, TopicStream
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import queries as streams


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("ledgerflow")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _topics(folder: str | None, kafka: str | None) -> Topics | None:
    if folder:
        return Topics(folder=folder)
    if kafka:
        return Topics(kafka_servers=kafka)
    return None


def _position(text: str) -> str | datetime:
    if text in ("earliest", "latest"):
        return text
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("--exports", required=True)
    p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    p.add_argument("--out", required=True)
    p.add_argument("--topics-folder")
    p.add_argument("--kafka")
    p = sub.add_parser("batch")
    p.add_argument("--source", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("stream")
    p.add_argument("--messages")
    p.add_argument("--kafka")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoints", required=True)
    p.add_argument("--available-now", action="store_true")
    p.add_argument("--start", type=_position, default="latest")
    p.add_argument("--topics-folder")
    p.add_argument("--publish-kafka")
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("--source", required=True)
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--out")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or _session()
    if args.command == "ingest":
        topics = _topics(args.topics_folder, args.kafka)
        if args.format == "csv":
            read = lambda t: read_csv_lines(spark, f"{args.exports.rstrip('/')}/{t}.csv", RAW_SCHEMAS[t])
        else:
            read = lambda t: read_table(spark, args.exports, t)
        ingest.ingest_ledger(spark, {t: read(t) for t in ingest.LEDGER_TABLES}, args.out, topics).show()
    elif args.command == "batch":
        jobs.run_batch_analytics(spark, args.source, args.out).show(truncate=False)
    elif args.command == "stream":
        source = TopicStream(kafka_servers=args.kafka, topics=("ledger.blocks", "ledger.txs"), path=args.messages)
        source = source.starting_at(spark, args.start, f"{args.checkpoints.rstrip('/')}/first_offsets")
        trigger = {"availableNow": True} if args.available_now else {"processingTime": "10 seconds"}
        settings = streams.StreamSettings(checkpoint_root=args.checkpoints, trigger=trigger)
        started = streams.start_stream_analytics(
            spark, source, args.out, settings, _topics(args.topics_folder, args.publish_kafka)
        )
        if args.available_now:
            for query in started.values():
                query.awaitTermination()
        else:
            streams.run_until_stopped(spark)
    elif args.command == "query":
        if not hasattr(catalog, args.name) or args.name.startswith("_"):
            print(f"unknown result {args.name}", file=sys.stderr)
            return 2
        result = getattr(catalog, args.name)(spark, args.source)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    return 0
