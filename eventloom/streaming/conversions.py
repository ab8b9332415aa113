"""Views that lead to a purchase of the same product within a day, from the live feed.

Views and purchases are two streams, joined on shopper, product and time. Rows that arrive
more than two days late are ignored, so both streams have a watermark behind which Spark
forgets views that can't be followed by a purchase any more, purchases that no view
can precede, and the rows kept to recognise copies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATEST_ARRIVAL, LEADS_WITHIN = "48 hours", "24 hours"
# An hour more than the latest arrival: a row exactly at the watermark counts as late.
WATERMARK = "49 hours"


def view_conversions(feed: DataFrame) -> DataFrame:
    """``user_id``, ``product_id``, ``viewed_at`` and ``purchased_at``, once for each such pair.

    ``feed`` has the columns of the events and ``arrived_at``.
    """
    on_time = feed.dropna(subset=["user_id", "product_id", "event_time"]).where(
        F.expr(f"arrived_at <= event_time + INTERVAL {LATEST_ARRIVAL}")
    )

    def distinct(event_type: str, time_col: str, prefix: str) -> DataFrame:
        rows = on_time.where(F.col("event_type") == event_type).select(
            F.col("user_id").alias(f"{prefix}_user"), F.col("product_id").alias(f"{prefix}_product"), F.col("event_time").alias(time_col)
        )
        return rows.withWatermark(time_col, WATERMARK).dropDuplicates()

    views, purchases = distinct("view", "viewed_at", "view"), distinct("purchase", "purchased_at", "purchase")
    follows = f"""view_user = purchase_user AND view_product = purchase_product
        AND purchased_at >= viewed_at AND purchased_at <= viewed_at + INTERVAL {LEADS_WITHIN}"""
    return views.join(purchases, F.expr(follows)).select(
        F.col("view_user").alias("user_id"), F.col("view_product").alias("product_id"), "viewed_at", "purchased_at"
    )


def first_purchases(pairs: DataFrame) -> DataFrame:
    """Each view once, with the earliest purchase it led to so far."""
    return pairs.groupBy("user_id", "product_id", "viewed_at").agg(F.min("purchased_at").alias("purchased_at"))
