"""Command line: build or refresh the stored reporting table, or write any report.

    python -m finmart build   --sources DIR --target PATH
    python -m finmart refresh --sources DIR --target PATH [--since 2024-01-01T00:00:00+00:00] [--plain-keys]
    python -m finmart sync    --sources DIR --target PATH --log PATH [--as-of 2024-01-01T00:00:00+00:00]
    python -m finmart report NAME --sources DIR --output PATH

DIR may also be ``table:<database>`` with the four sources as tables, and the PATH of build and refresh
``table:<name>``; a refresh of a named table replaces all groups that the sources still have.
``spark-submit`` runs the same entry with ``finmart/cli.py`` as the application.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from finmart import queries
from finmart import schema as S
from finmart.plans.mart import finance_mart
from finmart.plans.refresh import refresh_mart
from finmart.plans.sums_log import sync_mart
from finmart.sources import Sources
from finmart.sources.load import load_full, replace_in_named_table, save_named_table
from finmart.sources.tables import TABLE_PREFIX

REPORTS = sorted(
    name for name in dir(queries) if not name.startswith("_") and callable(getattr(queries, name))
    and getattr(getattr(queries, name), "__module__", "") == queries.__name__
)


def _since(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="finmart", description=__doc__.splitlines()[0])
    p.add_argument("--shared-folder", help="folder that all executors reach, for staged data (spark.checkpoint.dir)")
    sub = p.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="create or replace the reporting table")
    b.add_argument("--sources", required=True)
    b.add_argument("--target", required=True)
    r = sub.add_parser("refresh", help="refresh the reporting table by delete-then-insert")
    r.add_argument("--sources", required=True)
    r.add_argument("--target", required=True)
    r.add_argument("--since", type=_since, help="recompute only key groups touched by rows loaded since then")
    r.add_argument("--plain-keys", action="store_true", help="compare load keys with plain equality")
    s = sub.add_parser("sync", help="bring the table in line with its sources through a log of sums")
    s.add_argument("--sources", required=True)
    s.add_argument("--target", required=True)
    s.add_argument("--log", required=True, help="folder of the log that belongs to the table")
    s.add_argument("--as-of", type=_since, help="take in rows loaded before then (default: now)")
    o = sub.add_parser("report", help="write one report as Parquet")
    o.add_argument("name", choices=REPORTS)
    o.add_argument("--sources", required=True)
    o.add_argument("--output", required=True)
    return p


def run(spark: SparkSession, argv: list[str]) -> str:
    args = parser().parse_args(argv)
    if args.command == "report":
        getattr(queries, args.name)(spark, args.sources).write.mode("overwrite").parquet(args.output)
        return args.name
    sources, name = Sources.from_place(spark, args.sources), args.target.removeprefix(TABLE_PREFIX)
    named = name != args.target
    if args.command == "build":
        batch = finance_mart(sources)
        save_named_table(batch, name) if named else load_full(batch, args.target)
        return S.BUILD_FULL
    if args.command == "refresh" and named:
        if args.since or args.plain_keys:
            raise SystemExit("--since and --plain-keys need a table that is given by its path")
        replace_in_named_table(finance_mart(sources, incremental=True), name)
        return S.BUILD_INCREMENTAL
    if args.command == "refresh":
        scope = "changed" if args.since else "all"
        return refresh_mart(spark, sources, args.target, scope=scope, since=args.since, null_safe_keys=not args.plain_keys)
    if named:
        raise SystemExit("sync needs a table that is given by its path")
    sync_mart(spark, sources, args.log, args.target, args.as_of or dt.datetime.now(dt.timezone.utc))
    return "synced"


def main(argv: list[str] | None = None) -> None:
    from finmart.session import build_session

    argv = sys.argv[1:] if argv is None else argv
    folder = parser().parse_args(argv).shared_folder
    spark = build_session(conf={"spark.checkpoint.dir": folder} if folder else None)
    print(run(spark, argv))


if __name__ == "__main__":
    main()
