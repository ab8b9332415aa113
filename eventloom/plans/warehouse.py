"""The warehouse: published tables that runs merge into or replace.

Tables with an ``event_time`` are Parquet folders partitioned by ``event_date`` (its UTC
date), so a daily merge reads only the dates of its batch. ``free_product_data`` has no
time and is one folder.

Expired dates are dropped by a commit that names the first date still kept. Readers leave out
all partitions before it, which never reach a scan, and no file of any date is rewritten or
removed; whoever owns the storage may delete the dropped partitions' files at any later time.

A table has two places. Replacing it writes the one not in use, and readers take the place
completed last, so the old rows stay readable until the new ones are complete.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.functions.dates import utc_date
from eventloom.operators.extract import dealt_by_time
from eventloom.operators.merge import DATE_PARTITION, align_columns, rows_not_stored
from eventloom.operators.retention import is_expired
from eventloom.operators.transforms import ml_dataset
from eventloom.schemas import WAREHOUSE_SCHEMAS
from eventloom.sources.tables import completed_at, read_optional

PUBLISHED_TABLES = ["core_data", "revenue_data", "free_product_data", "error_values"]
ML_TABLE = "ml_data"


DROP_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("kept_from", T.DateType()),
    ]
)


@dataclass
class LoadResult:
    table_name: str
    rows_added: int
    status: str


class Warehouse:
    """Published tables under one root folder (any Hadoop URI)."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] = WAREHOUSE_SCHEMAS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def _places(self, table: str) -> list[str]:
        """Both places of a table, the one in use first."""
        places = [f"{self.root}/{table}", f"{self.root}/{table}.other"]
        return sorted(places, key=lambda place: -(completed_at(self.spark, place) or 0))

    def path(self, table: str) -> str:
        """Where the table's rows are now."""
        return self._places(table)[0]

    def is_dated(self, table: str) -> bool:
        return "event_time" in self.schemas[table].fieldNames()

    def read_stored(self, table: str) -> DataFrame | None:
        """The stored table with its partition column, or None if it does not exist."""
        path = self.path(table)
        if completed_at(self.spark, path) is None:
            return None
        schema = self.schemas[table]
        if not self.is_dated(table):
            return read_optional(self.spark, path, schema)
        schema = T.StructType(schema.fields + [T.StructField(DATE_PARTITION, T.DateType(), True)])
        return self._kept(read_optional(self.spark, path, schema), self.kept_from(table), F.col(DATE_PARTITION))

    @staticmethod
    def _kept(rows: DataFrame, first: date | None, day: Column) -> DataFrame:
        return rows if first is None else rows.where(day.isNull() | (day >= F.lit(first)))

    def _drops(self, table: str) -> str:
        # Inside the table's place, so the commits end with the rows they speak of; Spark skips the name in scans.
        return f"{self.path(table)}/_dropped_dates"

    def kept_from(self, table: str) -> date | None:
        """The first date that the table still holds, or None if no date was ever dropped."""
        commits = read_optional(self.spark, self._drops(table), DROP_SCHEMA)
        return None if commits is None else commits.agg(F.max("kept_from")).first()[0]

    def drop_expired_dates(self, table: str, run_date: date, days_old: int) -> DataFrame:
        """Drop the dates that are ``days_old`` days old or older from a dated table.

        Only a commit of a few bytes is written. Until it is complete the table is as before, and
        dropping the same dates again changes nothing. Returns all commits so far: what was dropped
        (``event_date``, ``rows``), in which run, and the first date kept since.
        """
        first = run_date - timedelta(days=days_old - 1)
        stored = self.read_stored(table)
        # Counting by partition reads no column of the files.
        expired = stored.where(is_expired(F.col(DATE_PARTITION), run_date, days_old)).groupBy(F.col(DATE_PARTITION).alias("event_date"))
        dropped = expired.agg(F.count(F.lit(1)).alias("rows")).withColumns({"run_date": F.lit(run_date), "kept_from": F.lit(first)})
        before = self.kept_from(table)
        if before is None or before < first:
            dropped.select(*DROP_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self._drops(table))
        return self.spark.read.schema(DROP_SCHEMA).parquet(self._drops(table))

    def read(self, table: str) -> DataFrame | None:
        """The table's columns, or None if it does not exist."""
        df = self.read_stored(table)
        if df is None:
            return None
        return df.select(*self.schemas[table].fieldNames())

    def _write(self, table: str, df: DataFrame, mode: str, by_time: bool = False) -> int:
        """Write rows and return how many were written, counted while writing.

        ``by_time`` says that each partition of ``df`` holds few dates already.

        They are counted behind the last shuffle, so a map task that runs again after an
        executor is lost counts nothing twice.
        """
        columns = self.schemas[table].fieldNames()
        df = align_columns(df, columns)
        current, spare = self._places(table)
        path = spare if mode == "overwrite" and completed_at(self.spark, current) is not None else current
        obs = Observation(f"rows_{table}")
        rows = F.count(F.lit(1)).alias("rows")
        if self.is_dated(table):
            # Rebalancing by date lets adaptive execution cut a busy date into several
            # files and merge quiet ones, instead of one file per date and task.
            df = df.withColumn(DATE_PARTITION, utc_date(F.col("event_time")))
            df = df if by_time else df.hint("rebalance", DATE_PARTITION)
            df.observe(obs, rows).write.mode(mode).partitionBy(DATE_PARTITION).parquet(path)
        else:
            df.observe(obs, rows).write.mode(mode).parquet(path)
        # A plan without partitions (an empty batch) reports no metrics.
        return int(obs.get.get("rows", 0))

    def merge(self, table: str, batch: DataFrame) -> LoadResult:
        """Append the distinct batch rows that the table does not hold yet.

        Stored rows and their copies stay; loading the same batch again adds nothing. A
        missing table is a first load and receives the batch as it is. A column mismatch
        raises ``SchemaMismatch``.
        """
        stored = self.read_stored(table)
        if stored is None:
            return LoadResult(table, self._write(table, batch, "overwrite"), "created")
        time_col = "event_time" if self.is_dated(table) else None
        if time_col is not None:
            # Late rows of dropped dates would not be seen as stored next time.
            batch = self._kept(batch, self.kept_from(table), utc_date(F.col(time_col)))
        new_rows = rows_not_stored(batch, stored, time_col)
        # The new rows are computed from the stored files before the append lists them.
        return LoadResult(table, self.append(table, new_rows), "merged")

    def append(self, table: str, rows: DataFrame) -> int:
        """Add ``rows`` as they are to an existing table and return how many they were."""
        return self._write(table, rows, "append")

    def replace(self, table: str, batch: DataFrame, by_time: bool = False) -> LoadResult:
        """Replace the table with ``batch``; earlier loads are discarded.

        A batch whose partitions hold few dates each (``by_time``) is written without a shuffle.
        """
        return LoadResult(table, self._write(table, batch, "overwrite", by_time), "replaced")

    def rebuild_ml(self, drop_nulls: bool = False) -> LoadResult:
        """Replace ``ml_data`` with the distinct, NaN-key-free rows of ``core_data``."""
        core = self.read(table="core_data")
        if core is None:
            return LoadResult(ML_TABLE, 0, "skipped")
        # Dealt by time first, the rows need no shuffle to become distinct, nor to be written by date.
        return LoadResult(ML_TABLE, self._write(ML_TABLE, ml_dataset(dealt_by_time(core), drop_nulls), "overwrite", by_time=True), "replaced")

    def count(self, table: str) -> int | None:
        df = self.read_stored(table)
        return None if df is None else df.count()


PUBLISH_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
    ]
)


def publish_tables(warehouse: Warehouse, staging, mode: str, tables: list[str] = PUBLISHED_TABLES) -> DataFrame:
    """Load each staged table of the run date into the warehouse under its own name.

    ``mode`` is ``"merge"`` (append rows not stored yet) or ``"replace"``. A staged table
    that is missing is reported as ``skipped``. Returns one row per table with its
    ``status`` and the ``rows`` written.
    """
    if mode not in ("merge", "replace"):
        raise ValueError(f"unknown load mode {mode!r}")
    rows = []
    for table in tables:
        batch = staging.read_if_present(table)
        if batch is None:
            rows.append((table, "skipped", 0))
            continue
        result = warehouse.merge(table, batch) if mode == "merge" else warehouse.replace(table, batch)
        rows.append((table, result.status, result.rows_added))
    return warehouse.spark.createDataFrame(rows, PUBLISH_SCHEMA)
