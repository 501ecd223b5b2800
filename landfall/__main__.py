"""Command line for the landing pipelines (run with ``spark-submit`` or ``python -m landfall``).

Examples::

    python -m landfall snapshot-table --path /exports/brokers.parquet --table brokers \\
        --root s3a://lake --day 20260315 --format json --splits 16
    python -m landfall snapshot-table --jdbc-url jdbc:mysql://db:3306/app --table brokers \\
        --user etl --password-env DB_PASSWORD --root s3a://lake --day 20260315
    python -m landfall merge-collections --collection installations=/exports/installations.json \\
        --collection products=/exports/products.json --root s3a://lake --day 20260315
    MONGO_URI=... python -m landfall merge-collections --database shop --collection installations \\
        --collection products --root s3a://lake --day 20260315
    python -m landfall backfill-topic --servers kafka:9092 --topic iot_data --root s3a://lake \\
        --day 20260315 --shards 64
    python -m landfall land-stream --servers kafka:9092 --topic iot_data --root s3a://lake --format json
    python -m landfall preview-csv --path /exports/data.csv
"""

from __future__ import annotations

import argparse
import os
import sys

from landfall.session import build_session
from landfall.sources import CollectionSource


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="landfall", description="Land operational data in a data lake.")
    p.add_argument("--master", help="Spark master, when not launched by spark-submit")
    p.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    sub = p.add_subparsers(dest="command", required=True)

    t = sub.add_parser("snapshot-table", help="land a relational table as a dated snapshot")
    t.add_argument("--table", required=True)
    t.add_argument("--path", help="file export of the table instead of JDBC")
    t.add_argument("--file-format", default="parquet")
    t.add_argument("--jdbc-url")
    t.add_argument("--user")
    t.add_argument("--password-env", help="environment variable holding the password")
    t.add_argument("--driver")
    t.add_argument("--split-column", default="id")
    t.add_argument("--splits", type=int, default=1)
    t.add_argument("--root", required=True)
    t.add_argument("--day", required=True)
    t.add_argument("--format", choices=["json", "parquet"], default="json")
    t.add_argument("--dataset", default="mysql_data")

    c = sub.add_parser("merge-collections", help="tag, merge and land document collections")
    c.add_argument("--collection", action="append", required=True,
                   help="name=path of a JSON Lines export, or the name alone to read it from MongoDB")
    c.add_argument("--database", help="MongoDB database of the collections named without a path")
    c.add_argument("--uri-env", default="MONGO_URI", help="environment variable holding the MongoDB URI")
    c.add_argument("--root", required=True)
    c.add_argument("--day", required=True)
    c.add_argument("--files", type=int, default=1)
    c.add_argument("--format", choices=["json", "parquet"], default="json")

    for name, helptext in (("backfill-topic", "land every retained message as JSON arrays"),
                           ("land-stream", "follow the topic and append readings")):
        s = sub.add_parser(name, help=helptext)
        s.add_argument("--topic", default="iot_data")
        s.add_argument("--servers", help="Kafka bootstrap servers")
        s.add_argument("--path", help="folder of archived envelopes instead of Kafka")
        s.add_argument("--root", required=True)
        if name == "backfill-topic":
            s.add_argument("--day", required=True)
            s.add_argument("--shards", help="number of JSON array files, or 'auto' (one per input split)")
        else:
            s.add_argument("--format", choices=["json", "parquet"], default="json")
            s.add_argument("--trigger", help="e.g. '30 seconds' or 'availableNow'")
            s.add_argument("--timeout", type=float, help="stop after this many seconds")

    v = sub.add_parser("preview-csv", help="show twenty lines of a CSV export")
    v.add_argument("--path", required=True)
    v.add_argument("-n", type=int, default=20)
    return p


def collection_sources(items: list[str], database: str | None, uri: str | None) -> dict[str, CollectionSource]:
    """Sources by name: ``name=path`` is an exported file, a bare ``name`` a MongoDB collection."""
    sources = {}
    for item in items:
        name, _, path = item.partition("=")
        sources[name] = CollectionSource(name, uri=None if path else uri, database=None if path else database,
                                         path=path or None).validate()
    return sources


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from landfall.plans import landing
    from landfall.sources import RangeSplit, TableSource, TopicSource
    from landfall.streaming.sinks import run_stream

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session("landfall-" + args.command, args.master, conf)
    if args.command == "snapshot-table":
        source = TableSource(args.table, url=args.jdbc_url, user=args.user,
                             password=os.environ.get(args.password_env or "", None), driver=args.driver,
                             path=args.path, format=args.file_format)
        split = RangeSplit(args.split_column, args.splits) if args.splits > 1 else None
        print(landing.snapshot_table(spark, source, args.root, args.day, args.format, split, args.dataset))
    elif args.command == "merge-collections":
        sources = collection_sources(args.collection, args.database, os.environ.get(args.uri_env))
        path, _ = landing.merge_collections(spark, sources, args.root, args.day, args.files, args.format)
        print(path)
    elif args.command in ("backfill-topic", "land-stream"):
        source = TopicSource(args.topic, servers=args.servers, path=args.path)
        if args.command == "backfill-topic":
            shards = int(args.shards) if args.shards and args.shards.isdigit() else args.shards
            print(landing.backfill_topic(spark, source, args.root, args.day, shards))
        else:
            q = landing.land_topic_stream(spark, source, args.root, args.format, args.trigger)
            run_stream(q, timeout=args.timeout)
    elif args.command == "preview-csv":
        landing.preview_csv(spark, args.path, args.n).show(truncate=True)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
