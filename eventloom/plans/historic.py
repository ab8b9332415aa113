"""The historic job: the whole history up to a cutoff, replacing the warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventloom.operators.extract import historic_extract
from eventloom.plans.staging import STAGED_SCHEMAS, Staging
from eventloom.plans.warehouse import ML_TABLE, PUBLISHED_TABLES, Warehouse
from eventloom.sources.snapshots import snapshot_path

HISTORIC_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_total", T.LongType(), True),
    ]
)


def load_historic(warehouse: Warehouse, staging: Staging, tables: list[str] = PUBLISHED_TABLES) -> dict[str, int]:
    """Replace each warehouse table with its staged counterpart; staged data stays.

    A missing staged table leaves its warehouse table unchanged. Replacing discards
    whatever earlier daily loads added. The historic extract is staged by time, so no table is
    shuffled again.
    """
    written = {}
    for table in tables:
        batch = staging.read_if_present(table)
        if batch is None:
            continue
        written[table] = warehouse.replace(table, batch, by_time=True).rows_added
    return written


def purge_staging(spark: SparkSession, staging: Staging) -> list[str]:
    """Remove the run date's part of each staged table, which this run wrote.

    Other dates of the staged tables are left alone. Returns the removed folders.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = []
    for table in STAGED_SCHEMAS:
        folder = snapshot_path(staging.path(table), staging.run_date)
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
            removed.append(folder)
    return removed


def run_historic(
    spark: SparkSession,
    source: DataFrame,
    warehouse: Warehouse,
    staging_root: str,
    run_date: date,
    purge: bool = True,
) -> DataFrame:
    """Run the historic job for ``run_date`` and report the warehouse row counts.

    Extracts the distinct rows up to the single cutoff (midnight starting the day before
    ``run_date``) from ``source``, which may be a range-partitioned read, stages the four
    derived tables, replaces the warehouse tables with them, rebuilds ``ml_data`` and
    finally removes the staging folder this run wrote under ``staging_root``.

    Returns one row per warehouse table: ``table_name`` and ``rows_total``.
    """
    staging = Staging(spark, staging_root, run_date)
    staging.stage_all(historic_extract(source, run_date))
    load_historic(warehouse, staging)
    warehouse.rebuild_ml()
    rows = [(table, warehouse.count(table)) for table in PUBLISHED_TABLES + [ML_TABLE]]
    if purge:
        purge_staging(spark, staging)
    return spark.createDataFrame(rows, HISTORIC_RESULT_SCHEMA)
