"""Reading the source event table over JDBC.

Executors read the database directly: nothing passes through the Python driver. The
address and credentials are arguments; no host or password is written into a job.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.schemas import EVENT_SCHEMA


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, fetchsize: int = 10_000) -> dict[str, str]:
    """Reader options for one table; ``fetchsize`` bounds the rows held per round trip.

    MySQL heeds it only if the address sets ``useCursorFetch=true``; without that, a task
    holds all the rows that it reads.
    """
    options = {"url": url, "dbtable": table, "fetchsize": str(fetchsize)}
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    if driver is not None:
        options["driver"] = driver
    return options


def typed_events(df: DataFrame) -> DataFrame:
    """The nine source columns under their own names, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields])


def read_source_table(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The whole source table as a typed DataFrame, one row per stored row.

    An empty table gives an empty typed result, and a column that is NULL throughout
    keeps its declared type, because types come from the schema and not from values.
    """
    return spark.read.format("jdbc").options(**options).load().transform(typed_events)


def range_partition_options(column: str, lower: datetime, upper: datetime, partitions: int) -> dict[str, str]:
    """Options that split a JDBC read into ``partitions`` disjoint ranges of ``column``.

    Spark gives the first range everything below its upper bound plus the NULLs, and the
    last range everything from its lower bound up, so no row is lost or read twice.
    """
    return {
        "partitionColumn": column,
        "lowerBound": lower.strftime("%Y-%m-%d %H:%M:%S.%f"),
        "upperBound": upper.strftime("%Y-%m-%d %H:%M:%S.%f"),
        "numPartitions": str(partitions),
    }


def read_source_ranges(spark: SparkSession, options: dict[str, str], column: str,
                       lower: datetime, upper: datetime, partitions: int) -> DataFrame:
    """The source table read as ``partitions`` parallel disjoint ranges of ``column``.

    Each range is one task with its own connection; a failed range fails the read.
    """
    merged = {**options, **range_partition_options(column, lower, upper, partitions)}
    return read_source_table(spark, merged)

