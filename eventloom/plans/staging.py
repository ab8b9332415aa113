"""The staging area: each run's extract and derived tables, stored under the run date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventloom.operators.transforms import core_events, error_rows, free_product_report, free_products, revenue_facts
from eventloom.schemas import CORE_SCHEMA, EVENT_SCHEMA, FREE_PRODUCT_SCHEMA, REVENUE_SCHEMA
from eventloom.sources.snapshots import read_snapshot, snapshot_path, write_snapshot
from eventloom.sources.tables import read_optional

# Staged tables and their schemas, in the order a run writes them.
STAGED_SCHEMAS = {
    "extracted_data": EVENT_SCHEMA,
    "core_data": CORE_SCHEMA,
    "revenue_data": REVENUE_SCHEMA,
    "free_product_data": FREE_PRODUCT_SCHEMA,
    "error_values": EVENT_SCHEMA,
}


class Staging:
    """Dated snapshot tables under one root folder, one run date at a time.

    Every step writes its result and the next step reads the written files, so each
    step restarts from stored data and no plan grows across steps.
    """

    def __init__(self, spark: SparkSession, root: str, run_date: date):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_date = run_date

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        write_snapshot(df, self.path(table), self.run_date)
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return read_snapshot(self.spark, self.path(table), STAGED_SCHEMAS[table], self.run_date).drop("run_date")

    def read_if_present(self, table: str) -> DataFrame | None:
        """The run date's part of a staged table, or None when it was never written."""
        df = read_optional(self.spark, snapshot_path(self.path(table), self.run_date), STAGED_SCHEMAS[table])
        return df

    def stage_extract(self, extract: DataFrame) -> DataFrame:
        return self.write("extracted_data", extract)

    def stage_core(self) -> DataFrame:
        return self.write("core_data", core_events(self.read("extracted_data")))

    def stage_revenue(self) -> DataFrame:
        return self.write("revenue_data", revenue_facts(self.read("core_data")))

    def stage_free_products(self) -> DataFrame:
        return self.write("free_product_data", free_products(self.read("extracted_data")))

    def stage_errors(self) -> DataFrame:
        return self.write("error_values", error_rows(self.read("extracted_data")))

    def write_free_product_report(self) -> DataFrame:
        """Write the free-product report lines as text and return them as read back."""
        target = snapshot_path(f"{self.root}/free_product_report", self.run_date)
        free_product_report(self.read("free_product_data")).write.mode("overwrite").text(target)
        return self.spark.read.text(target).withColumnRenamed("value", "line")

    def stage_all(self, extract: DataFrame) -> None:
        """Stage the extract and the four tables derived from it."""
        self.stage_extract(extract)
        self.stage_core()
        self.stage_revenue()
        self.stage_free_products()
        self.stage_errors()
