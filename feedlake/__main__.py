"""Command line: run a feedlake job with ``spark-submit feedlake/__main__.py`` or ``python -m feedlake``.

Examples::

    spark-submit --py-files feedlake.zip feedlake/__main__.py daily-refresh --tables s3://b/feed/tables --out s3://b/feed/clean
    python -m feedlake report popular_category_by_country --tables /data/feed --out /data/reports/by-country
    python -m feedlake stream-refresh --archive s3://b/feed/archive --out s3://b/feed/clean --checkpoint s3://b/feed/ckpt

``report`` runs any report or job of ``feedlake.plans`` by name and commits
its result under ``--out`` (see ``feedlake.commits``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from feedlake.commits import commit_write
from feedlake.plans import archive, delivery, posts, refresh, source_tables
from feedlake.tables import load

PLAN_MODULES = (posts, source_tables, archive, delivery, refresh)


def find_plan(name: str):
    """The plan function called ``name`` in one of the plan modules."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job or report named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedlake", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-refresh", help="refresh the clean pin, geo and user tables")
    daily.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    daily.add_argument("--out", required=True, help="folder for the clean tables")
    merge = sub.add_parser("merge-pins", help="merge archived pins into the clean pin table by post id")
    merge.add_argument("--tables", required=True)
    merge.add_argument("--target", required=True, help="folder of the merged pin table")
    report = sub.add_parser("report", help="run a report or job by name and commit its result")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)
    stream = sub.add_parser("stream-refresh", help="clean new pin files of a file archive, incrementally")
    stream.add_argument("--archive", required=True, help="archive root holding topics/<topic>/partition=<n>/")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--continuous", action="store_true", help="keep running, one micro-batch a minute")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"feedlake {args.command}").getOrCreate()
    if args.command == "daily-refresh":
        refresh.daily_refresh(spark, args.tables, out_root=args.out).show(truncate=False)
    elif args.command == "merge-pins":
        refresh.merge_clean_pins(load(spark, args.tables, "topic_messages"), args.target)
    elif args.command == "report":
        print(commit_write(find_plan(args.name)(spark, args.tables), args.out, label=args.name))
    elif args.command == "stream-refresh":
        from feedlake.streaming.jobs import incremental_refresh_from_files

        trigger = {"processingTime": "1 minute"} if args.continuous else None
        queries = incremental_refresh_from_files(spark, args.archive, args.out, args.checkpoint, trigger=trigger)
        if args.continuous:
            for q in queries:
                q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
