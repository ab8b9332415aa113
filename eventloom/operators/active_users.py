"""Distinct shoppers over any range of dates from one small sketch per date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.dates import utc_date

# Registers of a sketch, as a power of two: a standard error of about 0.8 %.
SKETCH_BITS = 14


def daily_sketches(events: DataFrame) -> DataFrame:
    """``event_date`` and a ``users`` sketch; rows without a time or a shopper don't count."""
    known = events.dropna(subset=["event_time", "user_id"])
    return known.groupBy(utc_date(F.col("event_time")).alias("event_date")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def active_users(sketches: DataFrame, days: dict[str, int]) -> DataFrame:
    """For each date from the first to the last the shoppers of the dates that end with it.

    ``days`` names each result column and its number of dates. Events are not read again.
    """
    longest = max(days.values())
    last = sketches.agg(F.max("event_date").alias("last"))
    ahead = F.expr(f"explode(sequence(0, least({longest - 1}, datediff(last, event_date))))")
    # The last date is one row.
    reached = sketches.join(F.broadcast(last)).select("event_date", "users", ahead.alias("ahead"))
    within = {name: F.when(F.col("ahead") < n, F.col("users")) for name, n in days.items()}
    ranges = reached.groupBy(F.date_add("event_date", F.col("ahead")).alias("event_date")).agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(users)).alias(name) for name, users in within.items()]
    )
    dates = sketches.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).where("first IS NOT NULL")
    dates = dates.select(F.explode(F.sequence("first", "last")).alias("event_date"))
    return dates.join(ranges, "event_date", "left").select("event_date", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in days])
