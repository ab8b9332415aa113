"""The extract, transform and load steps run over a folder of tables.

Every function takes ``(spark, tables_dir)``: ``tables_dir`` holds the source tables as
``<name>.parquet`` (``store_events``, ``store_events_live``, ``core_store``,
``staged_lines``, ``cache_objects``). Steps that write (staging snapshots, warehouse
loads) write into a fresh run folder inside the cluster's shared folder and return what
they wrote, read back. The run date of the tables is ``RUN_DATE``.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.dates import utc_date
from eventloom.functions.predicates import blank_to_null
from eventloom.operators import extract as ex
from eventloom.operators import asof, merge, retention, transforms
from eventloom.plans.daily import backfill_core, run_daily
from eventloom.plans.erasure import erase_users
from eventloom.plans.historic import load_historic, run_historic
from eventloom.plans.product_history import ProductHistory
from eventloom.plans.staging import Staging
from eventloom.plans.upkeep import backfill_warehouse, load_staged_records, maintain_core
from eventloom.plans.warehouse import Warehouse, publish_tables as publish
from eventloom.plans.workspace import ensure_utc, new_run_dir
from eventloom.schemas import EVENT_SCHEMA
from eventloom.sources import csv, objectstore, ranges, snapshots
from eventloom.sources.jdbc import typed_events
from eventloom.sources.tables import TABLE_SCHEMAS, read_table

# The date the tables were taken for: the daily run of this date reads the day before.
RUN_DATE = date(2024, 1, 15)
# Age in days at which a staging object expires in the daily cleanup.
STAGING_DAYS_OLD = 0
# Age in days at which a warehouse date expires.
WAREHOUSE_DAYS_OLD = 30
# Number of disjoint ranges a large source table is read in.
SOURCE_RANGES = 16
# Folders of the historic staging tables that the historic job removes after its load.
HISTORIC_STAGING_PREFIXES = [
    "h_core_data.csv",
    "h_extracted_data.csv",
    "h_revenue_data.csv",
    "h_free_product_data.csv",
    "h_error_values.csv",
]


def _events(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def _staging(spark: SparkSession, job: str, run_date: date = RUN_DATE) -> Staging:
    return Staging(spark, new_run_dir(spark, job) + "/staging", run_date)


def _daily_staging(spark: SparkSession, tables_dir: str, job: str) -> Staging:
    staging = _staging(spark, job)
    staging.stage_extract(ex.daily_extract(_events(spark, tables_dir, "store_events_live"), RUN_DATE))
    return staging


# Row selection --------------------------------------------------------------------------


def previous_day_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live-feed rows of the day before the run date, by a half-open UTC range."""
    return ex.previous_day(_events(spark, tables_dir, "store_events_live"), RUN_DATE)


def previous_day_filter_whole_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day before the run date with both bounds inclusive at whole seconds."""
    return ex.previous_day_whole_seconds(_events(spark, tables_dir, "store_events_live"), RUN_DATE)


def historic_cutoff_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows up to and including the midnight that starts the day before the run."""
    return ex.up_to_cutoff(_events(spark, tables_dir, "store_events"), RUN_DATE)


def zero_price_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose price is exactly zero."""
    return transforms.zero_price(_events(spark, tables_dir, "store_events"))


def distinct_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct row of the history once."""
    return _events(spark, tables_dir, "store_events").distinct()


def category_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct category path of the history with its three levels."""
    codes = _events(spark, tables_dir, "store_events").select("category_code").distinct()
    return codes.transform(transforms.category_split)


# Extracts and staged tables -------------------------------------------------------------


def daily_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yesterday's distinct live-feed events, written as the dated staging snapshot."""
    return _daily_staging(spark, tables_dir, "daily-extract").read("extracted_data")


def historic_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct history rows up to the cutoff, read in parallel splits and staged.

    A Parquet source is read as disjoint file splits in parallel; a database source
    would be read as disjoint ranges (``sources.jdbc.read_source_ranges``).
    """
    source = _events(spark, tables_dir, "store_events")
    staging = _staging(spark, "historic-extract")
    return staging.stage_extract(ex.historic_extract(source, RUN_DATE))


def core_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged core table of the daily extract."""
    return _daily_staging(spark, tables_dir, "core").stage_core()


def revenue_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged revenue table of the daily extract."""
    staging = _daily_staging(spark, tables_dir, "revenue")
    staging.stage_core()
    return staging.stage_revenue()


def free_product_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged free-product table of the daily extract; its report is written too."""
    staging = _daily_staging(spark, tables_dir, "free-products")
    free = staging.stage_free_products()
    staging.write_free_product_report()
    return free


def free_products_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each free product of the daily extract once per brand spelling."""
    extract = ex.daily_extract(_events(spark, tables_dir, "store_events_live"), RUN_DATE)
    return transforms.free_products(extract, unique=True)


def free_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The free-product report lines of the daily extract, written as text and read back."""
    staging = _daily_staging(spark, tables_dir, "free-product-report")
    staging.stage_free_products()
    return staging.write_free_product_report()


def error_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged error table of the daily extract."""
    return _daily_staging(spark, tables_dir, "errors").stage_errors()


def nan_key_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse core rows without a NaN category key; NULL keys stay."""
    return transforms.nan_key_filter(_events(spark, tables_dir, "core_store"))


def ml_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ml_data`` rebuilt in full from the warehouse core table, read back."""
    warehouse = Warehouse(spark, new_run_dir(spark, "ml-rebuild") + "/warehouse")
    warehouse.replace("ml_data", transforms.ml_dataset(_events(spark, tables_dir, "core_store")))
    return warehouse.read("ml_data")


def ml_dataset_drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ML table without rows whose main_category or product_id is NULL."""
    return transforms.ml_dataset(_events(spark, tables_dir, "core_store"), drop_nulls=True)


def union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set union of the stored core table and the day's core batch."""
    stored = _events(spark, tables_dir, "core_store")
    batch = transforms.core_events(ex.daily_extract(_events(spark, tables_dir, "store_events_live"), RUN_DATE))
    return merge.union_distinct(stored, batch)


# Warehouse loads and whole runs ---------------------------------------------------------


def _seeded_warehouse(spark: SparkSession, tables_dir: str, job: str) -> Warehouse:
    """A warehouse whose core_data holds the stored core table, as earlier loads left it."""
    warehouse = Warehouse(spark, new_run_dir(spark, job) + "/warehouse")
    warehouse.replace("core_data", _events(spark, tables_dir, "core_store"))
    return warehouse


def daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse core table after merging the day's staged core batch."""
    warehouse = _seeded_warehouse(spark, tables_dir, "daily-load")
    staging = _daily_staging(spark, tables_dir, "daily-load")
    warehouse.merge("core_data", staging.stage_core())
    return warehouse.read("core_data")


def first_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first load: the day's core batch copied into a warehouse that has no core table."""
    warehouse = Warehouse(spark, new_run_dir(spark, "first-load") + "/warehouse")
    staging = _daily_staging(spark, tables_dir, "first-load")
    warehouse.merge("core_data", staging.stage_core())
    return warehouse.read("core_data")


def publish_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily publish step: per warehouse table, whether it was merged, created or
    skipped and how many rows it gained.

    The core table exists and is merged; the other three don't and are created.
    """
    warehouse = _seeded_warehouse(spark, tables_dir, "publish")
    staging = _staging(spark, "publish")
    staging.stage_all(ex.daily_extract(_events(spark, tables_dir, "store_events_live"), RUN_DATE))
    return publish(warehouse, staging, "merge")


def historic_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse core table after the historic load replaced it."""
    warehouse = _seeded_warehouse(spark, tables_dir, "historic-load")
    staging = _staging(spark, "historic-load")
    staging.stage_all(ex.historic_extract(_events(spark, tables_dir, "store_events"), RUN_DATE))
    load_historic(warehouse, staging)
    return warehouse.read("core_data")


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job for the run date over a warehouse holding the stored core table."""
    root = new_run_dir(spark, "daily-run")
    warehouse = Warehouse(spark, root + "/warehouse")
    warehouse.replace("core_data", _events(spark, tables_dir, "core_store"))
    feed = _events(spark, tables_dir, "store_events_live")
    return run_daily(spark, feed, warehouse, root + "/staging", RUN_DATE)


def historic_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The historic job for the run date, reading the history in parallel splits."""
    root = new_run_dir(spark, "historic-run")
    warehouse = Warehouse(spark, root + "/warehouse")
    return run_historic(spark, _events(spark, tables_dir, "store_events"), warehouse, root + "/staging", RUN_DATE)


def daily_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The core loads of the seven run dates up to the run date, in date order."""
    root = new_run_dir(spark, "daily-backfill")
    warehouse = Warehouse(spark, root + "/warehouse")
    warehouse.replace("core_data", _events(spark, tables_dir, "core_store"))
    feed = _events(spark, tables_dir, "store_events_live")
    return backfill_core(spark, feed, warehouse, root + "/staging", RUN_DATE - timedelta(days=6), RUN_DATE)


def warehouse_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All warehouse tables caught up over the seven run dates up to the run date."""
    warehouse = _seeded_warehouse(spark, tables_dir, "warehouse-backfill")
    feed, root = _events(spark, tables_dir, "store_events_live"), new_run_dir(spark, "warehouse-backfill")
    return backfill_warehouse(spark, feed, warehouse, root + "/staging", RUN_DATE - timedelta(days=6), RUN_DATE)


def warehouse_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The core table without expired dates and surplus copies, accounted for per date."""
    return maintain_core(_seeded_warehouse(spark, tables_dir, "maintenance"), RUN_DATE, WAREHOUSE_DAYS_OLD)


# Sources and file formats ---------------------------------------------------------------


def source_table_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source event table under its own column names and declared types."""
    return typed_events(_events(spark, tables_dir, "store_events"))


def _ranged_source(spark: SparkSession, tables_dir: str, n: int = SOURCE_RANGES) -> DataFrame:
    source = _events(spark, tables_dir, "store_events")
    bounds = source.agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi")).first()
    if bounds.lo is None:
        return source
    return ranges.read_ranges(source, "event_time", bounds.lo, bounds.hi, n)


def partitioned_history_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history read as 16 disjoint ranges of event_time whose union is the table."""
    return typed_events(_ranged_source(spark, tables_dir))


def staged_csv_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged CSV lines parsed into typed events; malformed lines go to a quarantine."""
    parsed = _parsed_lines(_events(spark, tables_dir, "staged_lines"), new_run_dir(spark, "staged-csv"))
    return parsed.where("well_formed").select("object_name", "line_no", *EVENT_SCHEMA.fieldNames())


def _parsed_lines(lines: DataFrame, root: str) -> DataFrame:
    """Staged lines parsed once and saved; malformed ones are written to a quarantine too."""
    csv.parse_staged_lines(lines).write.parquet(root + "/parsed")
    parsed = lines.sparkSession.read.parquet(root + "/parsed")
    parsed.where("NOT well_formed").select("object_name", "line_no", "line").write.parquet(root + "/quarantine")
    return parsed


def staged_files_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All staged CSV files loaded into the warehouse core table, with an audit row per file."""
    warehouse = _seeded_warehouse(spark, tables_dir, "staged-files")
    lines, root = _events(spark, tables_dir, "staged_lines"), new_run_dir(spark, "staged-files")
    return load_staged_records(warehouse, lines, _parsed_lines(lines, root), root)


def staged_csv_inferred_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged CSV files read with types inferred from their values."""
    lines = _events(spark, tables_dir, "staged_lines")
    root = new_run_dir(spark, "staged-csv-inferred")
    return csv.read_lines_inferred(spark, lines, root + "/files")


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily extract written as headered CSV and read back with the declared schema."""
    extract = ex.daily_extract(_events(spark, tables_dir, "store_events_live"), RUN_DATE)
    path = new_run_dir(spark, "csv-roundtrip") + "/extracted_data.csv"
    csv.write_csv(extract, path)
    return csv.read_csv(spark, path, EVENT_SCHEMA)


def csv_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two daily extracts written into one CSV dataset, the second appended, read back."""
    feed = _events(spark, tables_dir, "store_events_live")
    path = new_run_dir(spark, "csv-append") + "/extracted_data.csv"
    csv.write_csv(ex.daily_extract(feed, RUN_DATE - timedelta(days=1)), path)
    csv.write_csv(ex.daily_extract(feed, RUN_DATE), path, mode="append")
    return csv.read_csv(spark, path, EVENT_SCHEMA)


def object_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily extract written to a bucket location and read back.

    The bucket root here is a folder of the shared file system; an ``s3a://`` root with
    ``objectstore.s3a_settings`` on the session runs the same code on an object store.
    """
    extract = ex.daily_extract(_events(spark, tables_dir, "store_events_live"), RUN_DATE)
    uri = objectstore.dataset_uri(new_run_dir(spark, "object-store"), "datacache", "extracted_data")
    objectstore.write_dataset(extract, uri)
    return objectstore.read_dataset(spark, uri)


def dated_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two run dates staged, then the later one staged again; the table read back."""
    feed = _events(spark, tables_dir, "store_events_live")
    path = new_run_dir(spark, "dated-snapshot") + "/extracted_data"
    for run_date in (RUN_DATE - timedelta(days=1), RUN_DATE, RUN_DATE):
        snapshots.write_snapshot(ex.daily_extract(feed, run_date), path, run_date)
    return snapshots.read_snapshot(spark, path, EVENT_SCHEMA)


# Retention ------------------------------------------------------------------------------


def path_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date written in each staging object's name."""
    objects = _events(spark, tables_dir, "cache_objects")
    return retention.with_name_date(objects).select("object_name", "object_date")


def staging_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which staging objects have expired by the date in their names."""
    objects = _events(spark, tables_dir, "cache_objects")
    return retention.expire_by_name_date(objects, RUN_DATE, STAGING_DAYS_OLD)


def historic_staging_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging objects of the historic tables, which the historic job removes."""
    objects = _events(spark, tables_dir, "cache_objects")
    return retention.with_prefix(objects, HISTORIC_STAGING_PREFIXES).select("object_name", "size_bytes")


def dated_partition_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per event date of the warehouse core table, after its expired dates were dropped."""
    warehouse = Warehouse(spark, new_run_dir(spark, "retention") + "/warehouse")
    warehouse.replace("core_data", _events(spark, tables_dir, "core_store"))
    dropped = warehouse.drop_expired_dates("core_data", RUN_DATE, WAREHOUSE_DAYS_OLD)
    kept = retention.date_retention(warehouse.read("core_data"), RUN_DATE, WAREHOUSE_DAYS_OLD)
    return kept.unionByName(dropped.select("event_date", "rows", F.lit(True).alias("expired")))


# Repairs and histories ------------------------------------------------------------------


def error_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily extract's error rows, filled with what was known about the product by then."""
    errors = error_transform(spark, tables_dir)
    events = _events(spark, tables_dir, "store_events").unionByName(_events(spark, tables_dir, "store_events_live"))
    return asof.repair_errors(errors, blank_to_null(events))


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each product's attributes: the history first, then the feed day by day."""
    feed = _events(spark, tables_dir, "store_events_live")
    day = utc_date(F.col("event_time"))
    days = [r.day for r in feed.select(day.alias("day")).where("day IS NOT NULL").distinct().orderBy("day").collect()]
    history = ProductHistory(spark, new_run_dir(spark, "product-history"))
    history.load(_events(spark, tables_dir, "store_events"), 0, None)
    for number, one in enumerate(days, 1):
        history.load(feed.where(day == F.lit(one)), number, number - 1)
    return history.read(len(days))


# Shoppers who asked to be forgotten.
ERASED_USERS = [499999999, 500000000]


def user_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored table before and after the shoppers who asked for it were erased."""
    schemas = {name: TABLE_SCHEMAS[name] for name in ("core_store", "store_events", "store_events_live")}
    root = new_run_dir(spark, "erasure")
    stored = Warehouse(spark, root + "/tables", schemas)
    for name in schemas:
        stored.replace(name, _events(spark, tables_dir, name))
    return erase_users(stored, ERASED_USERS, root + "/request")
