"""Command line: run the monthly refresh, a publish, or any job, as one Spark application.

    spark-submit --py-files courtside.zip courtside/cli.py refresh --src RAW --lake LAKE --serving OUT
    python -m courtside job avg_points_per_game --lake LAKE --out OUT

The session comes from the environment (``spark-submit`` settings or a local
default); nothing here changes its settings. The warehouse password is read
from a file, never taken on the command line.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from courtside.plans import jobs, publish
from courtside.plans.metrics import player_rollup
from courtside.plans.schema import TYPED_TABLE_DDL
from courtside.sources.lake import ingest_tables

JOB_NAMES = sorted(
    name
    for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
)


DECLARED_HELP = "land typed tables with their declared layouts instead of inferring types"


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courtside", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    land = sub.add_parser("land", help="land raw CSV files as lake tables")
    land.add_argument("--src", required=True, help="folder holding <table>.csv")
    land.add_argument("--lake", required=True, help="lake root for <table>.parquet")
    land.add_argument("--sources", nargs="*", help="file names to land (default: the six tables)")
    land.add_argument("--declared-types", action="store_true", help=DECLARED_HELP)

    refresh = sub.add_parser("refresh", help="land, rebuild and replace the last copy once complete")
    refresh.add_argument("--src", required=True)
    refresh.add_argument("--lake", required=True)
    refresh.add_argument("--serving", required=True, help="serving folder")
    refresh.add_argument("--declared-types", action="store_true", help=DECLARED_HELP)
    refresh.add_argument("--rollup", help="also write the per-player rollup to this folder")

    pub = sub.add_parser("publish", help="publish the serving table from the lake")
    pub.add_argument("--lake", required=True)
    pub.add_argument("--serving", required=True)
    pub.add_argument("--mode", choices=["error", "overwrite"], default="error")

    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name", choices=JOB_NAMES)
    job.add_argument("--lake", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--mode", choices=["error", "overwrite"], default="error")

    wh = sub.add_parser("load-warehouse", help="load the serving table into a new warehouse table")
    wh.add_argument("--lake", required=True)
    wh.add_argument("--host", required=True)
    wh.add_argument("--database", required=True)
    wh.add_argument("--user", required=True)
    wh.add_argument("--password-file", required=True)
    wh.add_argument("--table", default="player_boxstats")
    return parser


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run one command with an existing session."""
    args = build_parser().parse_args(list(argv))
    schemas = TYPED_TABLE_DDL if getattr(args, "declared_types", False) else None
    if args.command == "land":
        ingest_tables(spark, args.src, args.lake, args.sources or None, schemas=schemas).show(
            truncate=False
        )
    elif args.command == "refresh":
        stats = publish.monthly_refresh(spark, args.src, args.lake, args.serving, schemas=schemas)
        if args.rollup:
            player_rollup(stats).write.mode("overwrite").parquet(args.rollup)
    elif args.command == "publish":
        publish.publish_boxstats_by_team(spark, args.lake, args.serving, mode=args.mode)
    elif args.command == "job":
        getattr(jobs, args.name)(spark, args.lake).write.mode(args.mode).parquet(args.out)
    elif args.command == "load-warehouse":
        with open(args.password_file, encoding="utf-8") as f:
            password = f.read().strip()
        target = publish.WarehouseTarget(args.host, args.database, args.user, password, args.table)
        stats = jobs.player_boxstats(spark, args.lake)
        publish.load_to_warehouse(stats, target, mode="error")


def main(argv: Sequence[str] | None = None) -> None:
    import sys

    args = sys.argv[1:] if argv is None else list(argv)
    build_parser().parse_args(args)  # usage errors and --help exit before Spark starts
    spark = SparkSession.builder.appName("courtside").getOrCreate()
    run(spark, args)


if __name__ == "__main__":
    main()
