"""Jobs that keep the warehouse right after the daily runs: catching up missed dates,
cleaning the core table and loading files that were staged but never published.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.dates import utc_date
from eventloom.functions.predicates import price_key
from eventloom.operators.extract import daily_extract
from eventloom.operators.merge import DATE_PARTITION, narrow_to_batch_dates
from eventloom.operators.retention import is_expired
from eventloom.operators.transforms import category_split
from eventloom.plans.staging import Staging
from eventloom.plans.warehouse import ML_TABLE, PUBLISHED_TABLES, Warehouse
from eventloom.schemas import CORE_COLUMNS
from eventloom.sources.tables import read_optional

_TOTALS = "run_date date, table_name string, rows_total long"


def _totals_log(spark: SparkSession, path: str) -> dict[tuple, int]:
    """The logged totals: one short row per run date and table."""
    log = read_optional(spark, path, spark.createDataFrame([], _TOTALS).schema)
    return {} if log is None else {(r.run_date, r.table_name): r.rows_total for r in log.collect()}


def backfill_warehouse(
    spark: SparkSession, feed: DataFrame, warehouse: Warehouse, staging_root: str, first: date, last: date
) -> DataFrame:
    """Catch up missed daily runs for every warehouse table, in date order, then ``ml_data``.

    Each date stages its own snapshot and merges its four tables. The tables' sizes are
    logged beside the staging tables once a date is done, so a stopped backfill resumes at
    the first date not done, and what a stopped date had already added still counts as its
    own. Returns ``run_date``, ``table_name``, ``rows_added`` and ``rows_total``.
    """
    log_path = f"{staging_root.rstrip('/')}/backfill_totals"

    def record(day: date, totals: dict[str, int]) -> None:
        rows = [(day, table, total) for table, total in totals.items()]
        spark.createDataFrame(rows, _TOTALS).coalesce(1).write.mode("append").parquet(log_path)

    log = _totals_log(spark, log_path)
    before_first = first - timedelta(days=1)
    if (before_first, PUBLISHED_TABLES[0]) not in log:
        record(before_first, {table: warehouse.count(table) or 0 for table in PUBLISHED_TABLES})
    days = [first + timedelta(days=n) for n in range((last - first).days + 1)]
    for day in days:
        if (day, PUBLISHED_TABLES[0]) in log:
            continue
        staging = Staging(spark, staging_root, day)
        staging.stage_all(daily_extract(feed, day))
        for table in PUBLISHED_TABLES:
            warehouse.merge(table, staging.read(table))
        record(day, {table: warehouse.count(table) for table in PUBLISHED_TABLES})
    if (last, ML_TABLE) not in log:
        record(last, {ML_TABLE: warehouse.rebuild_ml().rows_added})

    log = _totals_log(spark, log_path)
    rows = [
        (day, table, log[day, table] - log[day - timedelta(days=1), table], log[day, table])
        for day in days
        for table in PUBLISHED_TABLES
    ]
    rows.append((last, ML_TABLE, log[last, ML_TABLE], log[last, ML_TABLE]))
    return spark.createDataFrame(rows, "run_date date, table_name string, rows_added long, rows_total long")


def maintain_core(warehouse: Warehouse, run_date: date, days_old: int) -> DataFrame:
    """Remove expired dates and surplus copies from ``core_data``; account for every row.

    The old table stays complete until the new one is. Returns per UTC date (NULL is one)
    ``rows_before``, ``expired_rows``, ``copies_removed`` and ``rows_after``.
    """
    day = utc_date(F.col("event_time")).alias("event_date")
    core = warehouse.read("core_data")
    before = core.groupBy(day).agg(F.count(F.lit(1)).alias("rows_before")).checkpoint()
    fresh = core.where(~is_expired(utc_date(F.col("event_time")), run_date, days_old))
    keys = [c for c in CORE_COLUMNS if c != "price"] + ["__price_key"]
    distinct = fresh.withColumn("__price_key", price_key(F.col("price"))).dropDuplicates(keys).drop("__price_key")
    warehouse.replace("core_data", distinct)

    after = warehouse.read("core_data").groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    expired = is_expired(F.col("event_date"), run_date, days_old)
    return (
        before.join(after, F.col("event_date").eqNullSafe(F.col("day")), "left")
        .withColumn("rows_after", F.coalesce("n", F.lit(0)))
        .withColumn("expired_rows", F.when(expired, F.col("rows_before")).otherwise(F.lit(0)))
        .withColumn("copies_removed", F.col("rows_before") - F.col("expired_rows") - F.col("rows_after"))
        .select("event_date", "rows_before", "expired_rows", "copies_removed", "rows_after")
    )


def load_staged_records(warehouse: Warehouse, lines: DataFrame, parsed: DataFrame, work_dir: str) -> DataFrame:
    """Add the well-formed staged records that ``core_data`` lacks; one audit row per file.

    ``parsed`` holds the checked records of ``lines``. A row found in several files is
    credited to the first by name. Returns ``object_name``, ``records``, ``malformed`` and
    ``rows_added``. The new rows are saved in ``work_dir`` before they are added.
    """
    spark = warehouse.spark
    rows = category_split(parsed.where("well_formed")).select(*CORE_COLUMNS, "object_name")
    stored = narrow_to_batch_dates(warehouse.read_stored("core_data"), rows).drop(DATE_PARTITION)
    # Grouping by all columns takes NULLs, NaNs and both zeros as equal.
    either = rows.withColumn("known", F.lit(False)).unionByName(
        stored.withColumns({"object_name": F.lit(None).cast("string"), "known": F.lit(True)})
    )
    new = either.groupBy(*CORE_COLUMNS).agg(F.min("object_name").alias("object_name"), F.max("known").alias("known"))
    new.where("NOT known").drop("known").write.parquet(f"{work_dir}/new_rows")
    new = spark.read.parquet(f"{work_dir}/new_rows")
    warehouse.append("core_data", new.drop("object_name"))

    records = lines.groupBy("object_name").agg(F.count(F.when(F.col("line_no") > 0, 1)).alias("records"))
    malformed = parsed.where("NOT well_formed").groupBy("object_name").agg(F.count(F.lit(1)).alias("malformed"))
    added = new.groupBy("object_name").agg(F.count(F.lit(1)).alias("rows_added"))
    return (
        records.join(malformed, "object_name", "left")
        .join(added, "object_name", "left")
        .select("object_name", "records", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("malformed", "rows_added")])
    )
