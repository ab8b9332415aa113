"""Dated snapshots: one run's data stored under its run date.

A snapshot table is a Parquet folder partitioned by ``run_date``. Writing a run replaces
that date's folder only; reading one date prunes the others' files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def snapshot_path(table_path: str, run_date: date) -> str:
    return f"{table_path.rstrip('/')}/run_date={run_date.isoformat()}"


def write_snapshot(df: DataFrame, table_path: str, run_date: date) -> None:
    """Replace the run date's part of a snapshot table with ``df``.

    The write goes to the date's own folder, so other dates stay untouched and an empty
    ``df`` leaves that date empty but typed.
    """
    df.write.mode("overwrite").parquet(snapshot_path(table_path, run_date))


def read_snapshot(spark: SparkSession, table_path: str, schema: T.StructType, run_date: date | None = None) -> DataFrame:
    """The snapshot table with its ``run_date`` column, or one date of it.

    Filtering on the partition column lets Spark list and read only that date's files.
    """
    full = T.StructType(schema.fields + [T.StructField("run_date", T.DateType(), True)])
    df = spark.read.schema(full).option("basePath", table_path).parquet(table_path)
    if run_date is not None:
        df = df.where(F.col("run_date") == F.lit(run_date))
    return df
