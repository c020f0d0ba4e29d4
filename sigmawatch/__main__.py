"""Command line: run a named query into Parquet, or run the scheduled detection job.

    python -m sigmawatch query latency_alerts --tables /data/tables --out /data/out/latency
    python -m sigmawatch scheduled --tables /data/tables --alerts /data/alerts --log /data/log \
        --as-of 2024-03-31
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sigmawatch.session import build_session


def _catalogue():
    from sigmawatch.plans import (alert_reports, alerting, analytics, baselining, inspection, latency_events, monitoring,
                                  runs)
    from sigmawatch.streaming import replay

    found = {}
    for module in (alerting, baselining, inspection, alert_reports, analytics, latency_events, monitoring, runs, replay):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sigmawatch")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a named query and write its rows as Parquet")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    q.add_argument("--out", required=True, help="output folder (must not exist)")
    q.add_argument("--as-of", default=None)
    s = sub.add_parser("scheduled", help="latency then throughput detection, appended and logged")
    s.add_argument("--tables", required=True)
    s.add_argument("--alerts", required=True, help="narrow alerts table to read and append to")
    s.add_argument("--log", required=True, help="folder for JSON-lines log records")
    s.add_argument("--as-of", default=None, help="run date, default today (UTC)")
    sub.add_parser("list", help="list the named queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_catalogue())))
        return 0
    spark = build_session()
    if args.command == "query":
        fn = _catalogue()[args.name]
        kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
        fn(spark, args.tables, **kwargs).write.mode("errorifexists").parquet(args.out)
    else:
        from sigmawatch.plans.jobs import scheduled_alert_job
        from sigmawatch.session import join_path

        rows = scheduled_alert_job(spark, join_path(args.tables, "raw_samples.parquet"),
                                   join_path(args.tables, "latency_baselines.parquet"),
                                   join_path(args.tables, "throughput_baselines.parquet"), args.alerts, args.log,
                                   as_of=args.as_of)
        print(f"{rows.count()} new alerts")
    return 0


if __name__ == "__main__":
    sys.exit(main())
