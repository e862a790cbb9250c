"""Run one job from the command line.

    spark-submit --py-files feedpulse.zip -m feedpulse app_daily_report \\
        --tables hdfs:///warehouse/app_logs --out hdfs:///reports/app_daily --run-date 2025-03-20

``python -m feedpulse --list`` prints the job names. Without ``--out`` the result
is shown on the console.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from feedpulse.plans import (
    activity_jobs,
    alert_jobs,
    daily_etl,
    ingest_jobs,
    kpi_jobs,
    report_jobs,
    streaming_jobs,
)
from feedpulse.session import get_session

MODULES = (activity_jobs, daily_etl, kpi_jobs, report_jobs, alert_jobs, ingest_jobs, streaming_jobs)


def jobs() -> dict:
    """Every ``run_<name>(spark, tables_dir)`` function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedpulse", description="Run a feedpulse job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--tables", help="folder holding feed_actions, message_actions, metric_points")
    parser.add_argument("--out", help="write the result as Parquet to this new path (an existing path is an error)")
    parser.add_argument("--run-date", help="run date of the daily jobs, YYYY-MM-DD")
    parser.add_argument("--alert-clock", help="clock of an alert run, 'YYYY-MM-DD HH:MM:SS' UTC")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables:
        parser.error("give a job name from --list and --tables")
    spark = get_session(args.master)
    if args.run_date:
        spark.conf.set("feedpulse.run_date", args.run_date)
    if args.alert_clock:
        spark.conf.set("feedpulse.alert_clock", args.alert_clock)
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
