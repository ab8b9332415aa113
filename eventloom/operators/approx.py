"""Approximate reports: sketches where exact answers would need a full distinct shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.categories import category_levels
from eventloom.functions.dates import utc_date
from eventloom.functions.predicates import is_valid_price

# Relative standard deviation of the HyperLogLog++ distinct counts: 1 %, so an estimate
# stays within 5 % of the exact count with a wide margin.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches: rank error at most 1/10000 of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_daily_users(events: DataFrame) -> DataFrame:
    """Estimated distinct users per UTC date, from one HyperLogLog sketch per date."""
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("event_date"))
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users_estimate"))
    )


def approx_distinct_sessions_by_brand(events: DataFrame) -> DataFrame:
    """Estimated distinct sessions per brand as stored, NULL brand being one group."""
    return (
        events.where(F.col("user_session").isNotNull())
        .groupBy("brand")
        .agg(F.approx_count_distinct("user_session", DISTINCT_RSD).alias("sessions_estimate"))
    )


def approx_price_quantiles(events: DataFrame) -> DataFrame:
    """Exact row count and approximate 50th, 90th and 99th percentile price per category."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        events.where(is_valid_price(F.col("price")))
        .groupBy(category_levels(F.col("category_code"))[0].alias("main_category"))
        .agg(F.count(F.lit(1)).alias("prices"), q.alias("q"))
        .select(
            "main_category",
            "prices",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def top_viewed_products(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products whose views are at least ``min_share`` of all views, with their views.

    Views are counted per product with a partial aggregate before the shuffle, so even a
    product with a tenth of all rows costs one counter per task. The counts are exact,
    which is within any error bound an estimate would be held to; the total comes from the
    per-product counts and joins back as one broadcast row.
    """
    per_product = (
        events.where((F.col("event_type") == F.lit("view")) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("views_estimate"))
    )
    total = per_product.agg(F.sum("views_estimate").alias("__views")).withColumn("__one", F.lit(1))
    joined = per_product.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
    return joined.where(F.col("views_estimate") >= F.col("__views") * F.lit(min_share)).select(
        "product_id", "views_estimate"
    )
