"""The history of each product's brand, category and price as validity intervals.

The job keeps two datasets. ``told`` holds what each loaded batch said about a product at an
instant, which is what a late row needs to correct intervals that are already stored.
``intervals`` holds one version of the intervals per batch. A batch recomputes only the
products that it mentions, each from the first instant that it speaks of: the interval stored
before that instant says what was known by then. Loading a batch again replaces what it said
with the same.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions.predicates import blank_to_null
from eventloom.operators.analytics import normal_brand
from eventloom.operators.asof import carried_forward, known_at_instants
from eventloom.operators.sequence import with_previous
from eventloom.sources.tables import completed_at

ATTRIBUTES = ["brand", "category_code", "price"]


def validity_intervals(told: DataFrame) -> DataFrame:
    """``product_id``, ``valid_from``, ``valid_to`` and the attributes, one row per interval.

    ``told`` has one row per product and instant. The last interval of a product has no end.
    """
    known = carried_forward(told, ["product_id"], "event_time", ATTRIBUTES)
    seen = with_previous(known, ["product_id"], "event_time", [], [*ATTRIBUTES, "event_time"])
    changed = F.col("prev_event_time").isNull()
    for name in ATTRIBUTES:
        changed = changed | ~F.col(name).eqNullSafe(F.col(f"prev_{name}"))
    starts = seen.where(changed).select("product_id", F.col("event_time").alias("valid_from"), *ATTRIBUTES)
    # Only changes are left here, far fewer than a popular product's events.
    end = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return starts.select("product_id", "valid_from", end.alias("valid_to"), *ATTRIBUTES)


class ProductHistory:
    """The stored history under one root folder (any Hadoop URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _told_since(self, touched: DataFrame) -> DataFrame:
        """What all batches said about the touched products from ``since`` on."""
        first = touched.agg(F.min(F.unix_micros("since"))).first()[0]
        told = self.spark.read.option("basePath", f"{self.root}/told").parquet(f"{self.root}/told/batch=*")
        if first is not None:
            told = told.where(F.col("event_time") >= F.timestamp_micros(F.lit(first)))
        recent = told.join(touched, "product_id").where("event_time >= since")
        return recent.groupBy("product_id", "event_time").agg(*[F.min(name).alias(name) for name in ATTRIBUTES])

    def load(self, events: DataFrame, batch: int, previous: int | None) -> None:
        """Bring the history up to date with a numbered batch of events.

        ``previous`` is the batch loaded before it, None for the first. A run that stopped
        partway is repeated as a whole.
        """
        named = blank_to_null(events).withColumn("brand", normal_brand(F.col("brand")))
        told = known_at_instants(named, ["product_id"], "event_time", ATTRIBUTES)
        told.write.mode("overwrite").parquet(f"{self.root}/told/batch={batch}")
        told = self.spark.read.parquet(f"{self.root}/told/batch={batch}")
        if previous is None:
            intervals = validity_intervals(told)
        else:
            touched = told.groupBy("product_id").agg(F.min("event_time").alias("since"))
            stored = self.read(previous).join(touched, "product_id", "left")
            # The interval that reaches into the changed time is computed again, from its start.
            ended = F.col("since").isNull() | F.coalesce(F.col("valid_to") < F.col("since"), F.lit(False))
            reaching = stored.where(~ended & (F.col("valid_from") < F.col("since")))
            known = reaching.select("product_id", F.col("valid_from").alias("event_time"), *ATTRIBUTES)
            changed = validity_intervals(known.unionByName(self._told_since(touched)))
            intervals = stored.where(ended).drop("since").unionByName(changed)
        intervals.write.mode("overwrite").parquet(f"{self.root}/intervals/{batch}")

    def is_loaded(self, batch: int) -> bool:
        return completed_at(self.spark, f"{self.root}/intervals/{batch}") is not None

    def read(self, batch: int) -> DataFrame:
        """The intervals as they were after ``batch``."""
        return self.spark.read.parquet(f"{self.root}/intervals/{batch}")
