"""The daily job: yesterday's events from the live feed, merged into the warehouse."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.operators.extract import daily_extract
from eventloom.plans.staging import Staging
from eventloom.plans.warehouse import ML_TABLE, PUBLISHED_TABLES, Warehouse
from eventloom.sources.tables import read_optional

RUN_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_added", T.LongType(), True),
        T.StructField("rows_total", T.LongType(), True),
    ]
)


def load_daily(warehouse: Warehouse, staging: Staging, tables: list[str] = PUBLISHED_TABLES) -> dict[str, int]:
    """Merge each staged table of the run date into its warehouse table.

    A staged table that is missing is skipped; a missing warehouse table is a first load.
    Returns the rows each table gained.
    """
    added = {}
    for table in tables:
        batch = staging.read_if_present(table)
        if batch is None:
            continue
        added[table] = warehouse.merge(table, batch).rows_added
    return added


def run_daily(
    spark: SparkSession,
    feed: DataFrame,
    warehouse: Warehouse,
    staging_root: str,
    run_date: date,
    tables: list[str] = PUBLISHED_TABLES,
    rebuild_ml: bool = True,
) -> DataFrame:
    """Run the daily job for ``run_date`` and report what it did per warehouse table.

    Extracts the distinct rows of the day before ``run_date`` from ``feed``, stages them
    as the dated snapshot of ``run_date`` with the core, revenue, free-product and error
    tables derived from them, writes the free-product report, merges the staged tables
    into the warehouse (adding only rows not stored yet, so a rerun adds nothing) and
    rebuilds ``ml_data`` in full. ``tables`` limits the merge to some tables.

    Returns one row per warehouse table: ``table_name``, ``rows_added`` (for ``ml_data``
    all its rows) and ``rows_total`` after the run.
    """
    staging = Staging(spark, staging_root, run_date)
    staging.stage_all(daily_extract(feed, run_date))
    staging.write_free_product_report()
    added = load_daily(warehouse, staging, tables)
    if rebuild_ml:
        added[ML_TABLE] = warehouse.rebuild_ml().rows_added
    rows = [
        (table, added.get(table, 0), warehouse.count(table))
        for table in PUBLISHED_TABLES + [ML_TABLE]
    ]
    return spark.createDataFrame(rows, RUN_RESULT_SCHEMA)


BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType(), False),
        T.StructField("rows_extracted", T.LongType(), True),
        T.StructField("rows_added", T.LongType(), True),
    ]
)


def backfill_core(
    spark: SparkSession,
    feed: DataFrame,
    warehouse: Warehouse,
    staging_root: str,
    first: date,
    last: date,
) -> DataFrame:
    """Catch up missed daily runs: the core load for each run date, in date order.

    Each run stages its own dated snapshot and merges its core rows. Finished dates are
    recorded in a log beside the staging tables, so a stopped backfill resumes at the
    first date not completed. Returns the log: ``run_date``, ``rows_extracted`` and
    ``rows_added`` per date.
    """
    log_path = f"{staging_root.rstrip('/')}/backfill_log"
    done_log = read_optional(spark, log_path, BACKFILL_SCHEMA)
    done = set() if done_log is None else {r.run_date for r in done_log.select("run_date").collect()}
    day = first
    while day <= last:
        if day not in done:
            staging = Staging(spark, staging_root, day)
            extract = staging.stage_extract(daily_extract(feed, day))
            staging.stage_core()
            added = load_daily(warehouse, staging, ["core_data"]).get("core_data", 0)
            spark.createDataFrame([(day, extract.count(), added)], BACKFILL_SCHEMA).write.mode("append").parquet(log_path)
        day += timedelta(days=1)
    log = spark.read.schema(BACKFILL_SCHEMA).parquet(log_path)
    return log.where(F.col("run_date").between(F.lit(first), F.lit(last)))
