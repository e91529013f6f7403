"""Command line for the publishing jobs, for ``spark-submit`` or ``python -m``.

    python -m daily_rollup file  --source s3a://weather/daily --target s3a://weather/daily-average --date 20240115
    python -m daily_rollup table --source weather.readings --target weather.daily_average --date 20240115 [--format iceberg]
    python -m daily_rollup backfill-files --requests s3a://ops/date_requests --source ... --target ...
    python -m daily_rollup backfill-table --requests ops.date_requests --source ... --target ...

``--requests`` is a table name or a Parquet path of job requests
(``request_id, job, date_arg``); each backfill takes the valid dates
requested for its job, skips finished days and reports rejected arguments.

The session comes from the submit environment (master, catalogs, object-store
credentials); nothing is configured here. A skipped day exits with status 0
and says so; an invalid date or missing input exits non-zero.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from daily_rollup.plans import file_job, table_job


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="daily_rollup", description="Publish daily per-station weather averages.")
    sub = p.add_subparsers(dest="job", required=True)
    f = sub.add_parser("file", help="average one day's folder into the day's output folder")
    f.add_argument("--source", required=True, help="root of the year=/month=/day= reading folders")
    f.add_argument("--target", required=True, help="root of the year=/month=/day= average folders")
    f.add_argument("--date", required=True, help="day to publish, YYYYMMDD")
    f.add_argument("--file-name", default=None, help="read only this file of the day's folder")
    t = sub.add_parser("table", help="append one day's averages to a day-partitioned table")
    t.add_argument("--source", required=True, help="observation table name")
    t.add_argument("--target", required=True, help="average table name (created when missing)")
    t.add_argument("--date", required=True, help="day to publish, YYYYMMDD")
    t.add_argument("--format", default="parquet", help="table format of a new target (parquet, iceberg, delta)")
    for name, what in (("backfill-files", "file"), ("backfill-table", "table")):
        b = sub.add_parser(name, help=f"run the {what} job for every valid date requested for it")
        b.add_argument("--requests", required=True, help="job requests: a table name or a Parquet path")
        b.add_argument("--source", required=True, help="readings: day-folder root (file) or table name (table)")
        b.add_argument("--target", required=True, help="average folder root (file) or table name (table)")
        if what == "table":
            b.add_argument("--format", default="parquet", help="table format of a new target")
    return p


def _frame(spark: SparkSession, name_or_path: str):
    return spark.read.parquet(name_or_path) if "/" in name_or_path else spark.table(name_or_path)


def _backfill(spark: SparkSession, args) -> int:
    requests = _frame(spark, args.requests)
    if args.job == "backfill-files":
        run = file_job.backfill_files(spark, requests, args.source, args.target)
        file_job.log_report(run)
        done, extra = run.published, f", {len(run.missing)} without input"
    else:
        run = table_job.backfill_table(spark, requests, spark.table(args.source), args.target, format=args.format)
        done, extra = run.appended, ""
    rejected = run.rejected.count() if run.rejected is not None else 0
    print(f"published {len(done)} days, skipped {len(run.skipped)}{extra}, rejected {rejected} requests")
    return 0


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"daily-rollup-{args.job}").getOrCreate()
    if args.job.startswith("backfill"):
        return _backfill(spark, args)
    try:
        if args.job == "file":
            done = file_job.publish_day_files(spark, args.source, args.target, args.date, file_name=args.file_name)
        else:
            done = table_job.publish_day_table(spark, spark.table(args.source), args.target, args.date, format=args.format)
    except (ValueError, FileNotFoundError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 2
    print(f"{args.date}: {'published' if done else 'already published, skipped'}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
