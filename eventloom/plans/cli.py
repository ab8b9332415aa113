"""Command-line entry for the daily, historic and backfill jobs, for spark-submit.

    spark-submit eventloom/plans/cli.py daily --run-date 2024-01-15 \\
        --feed s3a://source/events_live --warehouse s3a://datawarehouse --staging s3a://datacache/daily

The feed or source is a Parquet dataset of source events; with ``--jdbc-url`` the source
table is read over JDBC instead (credentials from ``--jdbc-user`` and the
``EVENTLOOM_JDBC_PASSWORD`` environment variable), in parallel ranges of event_time when
``--ranges`` is given. ``--s3-endpoint`` sets up an object store, whose keys come from
``EVENTLOOM_S3_ACCESS_KEY`` and ``EVENTLOOM_S3_SECRET_KEY``.
"""

import argparse
import os
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from eventloom.plans.daily import run_daily
from eventloom.plans.historic import run_historic
from eventloom.plans.upkeep import backfill_warehouse
from eventloom.plans.warehouse import Warehouse
from eventloom.plans.workspace import cluster_settings, ensure_utc
from eventloom.schemas import EVENT_SCHEMA
from eventloom.sources import jdbc
from eventloom.sources.objectstore import s3a_settings


def _source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.jdbc_url:
        options = jdbc.jdbc_options(
            args.jdbc_url, args.table, user=args.jdbc_user, password=os.environ.get("EVENTLOOM_JDBC_PASSWORD")
        )
        if args.ranges > 1:
            return jdbc.read_source_ranges(spark, options, "event_time", args.range_from, args.range_to, args.ranges)
        return jdbc.read_source_table(spark, options)
    return spark.read.schema(EVENT_SCHEMA).parquet(args.feed)


def session_settings(args: argparse.Namespace) -> dict[str, str]:
    """Settings of the job's session: those for large clusters, and the object store's."""
    settings = cluster_settings()
    if args.s3_endpoint:
        keys = os.environ["EVENTLOOM_S3_ACCESS_KEY"], os.environ["EVENTLOOM_S3_SECRET_KEY"]
        settings |= s3a_settings(args.s3_endpoint, *keys)
    return settings


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="eventloom")
    parser.add_argument("job", choices=["daily", "historic", "backfill"])
    parser.add_argument("--run-date", type=date.fromisoformat, required=True, help="run date; backfill: last date")
    parser.add_argument("--first-date", type=date.fromisoformat, help="backfill: first run date")
    parser.add_argument("--feed", help="Parquet dataset of source events")
    parser.add_argument("--jdbc-url", help="read the source table over JDBC instead")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--table", default="events_live", help="JDBC source table")
    parser.add_argument("--ranges", type=int, default=1, help="JDBC: ranges of event_time that are read in parallel")
    parser.add_argument("--range-from", type=datetime.fromisoformat, help="JDBC: about the first event_time")
    parser.add_argument("--range-to", type=datetime.fromisoformat, help="JDBC: about the last event_time")
    parser.add_argument("--s3-endpoint", help="address of an S3-compatible object store")
    parser.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
    parser.add_argument("--staging", required=True, help="root folder of the staged tables")
    args = parser.parse_args(argv)
    if not args.feed and not args.jdbc_url:
        parser.error("give --feed or --jdbc-url")
    if args.ranges > 1 and not (args.range_from and args.range_to):
        parser.error("--ranges needs --range-from and --range-to")
    if args.job == "backfill" and not args.first_date:
        parser.error("backfill needs --first-date")
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"eventloom-{args.job}").config(map=session_settings(args)).getOrCreate()
    ensure_utc(spark)
    source = _source(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    if args.job == "daily":
        result = run_daily(spark, source, warehouse, args.staging, args.run_date)
    elif args.job == "historic":
        result = run_historic(spark, source, warehouse, args.staging, args.run_date)
    else:
        result = backfill_warehouse(spark, source, warehouse, args.staging, args.first_date, args.run_date)
    result.show(truncate=False)


if __name__ == "__main__":
    main()
