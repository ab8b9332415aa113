"""Erasing shoppers from every stored table of events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.plans.warehouse import Warehouse
from eventloom.sources.tables import completed_at


def erase_users(stored: Warehouse, users: list[int], request: str) -> DataFrame:
    """Remove all rows of ``users`` from all tables of ``stored``; one row per table with its counts.

    A row without a shopper is theirs when its session stands in a row of theirs in any table.
    These sessions and the tables' sizes are saved in the folder ``request`` before any table
    changes. A run that stopped is repeated with the same folder: tables erased by then no longer
    tell which sessions were theirs, but the folder does. Each table is complete at any time.
    """
    spark, tables = stored.spark, list(stored.schemas)
    theirs = F.coalesce(F.col("user_id").isin(users), F.lit(False))
    if completed_at(spark, f"{request}/sessions") is None:
        sizes = [(name, stored.count(name)) for name in tables]
        spark.createDataFrame(sizes, "table_name string, rows_before long").coalesce(1).write.mode("overwrite").parquet(f"{request}/sizes")
        sessions = None
        for name in tables:
            own = stored.read(name).where(theirs & F.col("user_session").isNotNull()).select("user_session")
            sessions = own if sessions is None else sessions.unionByName(own)
        sessions.distinct().write.mode("overwrite").parquet(f"{request}/sessions")
    sessions = spark.read.parquet(f"{request}/sessions")

    after = []
    for name in tables:
        rows = stored.read(name)
        # Only rows without a shopper need their session looked up.
        others = rows.where(F.col("user_id").isNotNull() & ~theirs)
        unnamed = rows.where("user_id IS NULL").join(sessions, "user_session", "left_anti").select(rows.columns)
        after.append((name, stored.replace(name, others.unionByName(unnamed)).rows_added))
    counts = spark.createDataFrame(after, "table_name string, rows_after long")
    return spark.read.parquet(f"{request}/sizes").join(F.broadcast(counts), "table_name").select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("erased_rows"), "rows_after"
    )
