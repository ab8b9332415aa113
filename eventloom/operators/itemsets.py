"""Product pairs often carted together in one session.

Only products carted in enough baskets on their own can be part of a frequent pair, so
rare products are dropped first (the Apriori rule). Each basket then becomes one sorted
array of its frequent products, cut into chunks of at most ``CHUNK`` products. One row per
pair of chunks of a basket carries the work of pairing those two chunks; the rows are
spread over tasks by a hash of (basket, chunk pair), so a long basket (a crawler session)
is paired by many tasks, none doing more than ``CHUNK`` squared pairs per row. Pairs go
straight into the partial aggregate, so a task ships each distinct pair once with its
count instead of once per basket.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("product_a", T.LongType(), False),
        T.StructField("product_b", T.LongType(), False),
        T.StructField("baskets", T.LongType(), False),
        T.StructField("support", T.DoubleType(), False),
    ]
)

# Products per chunk of a basket: a row pairs at most CHUNK * CHUNK products.
CHUNK = 256

# Pairs (x[i], b) of the sorted chunk x with b after x[i].
_PAIRS_WITHIN = (
    "flatten(transform(sequence(1, size(x) - 1), i -> "
    "transform(slice(x, i + 1, size(x) - i), b -> named_struct('a', x[i - 1], 'b', b))))"
)
# Every (a, b) with a in chunk x and b in the later chunk y; both are sorted, so a < b.
_PAIRS_ACROSS = "flatten(transform(x, a -> transform(y, b -> named_struct('a', a, 'b', b))))"


def frequent_pairs(events: DataFrame, min_baskets: int = 2, min_support: float = 0.0005) -> DataFrame:
    """Product pairs carted together in at least ``min_baskets`` baskets and in at least
    ``min_support`` of all baskets, with their basket count and support.

    A basket is the set of products carted in one session. The number of baskets is one
    aggregate action before the pair count.
    """
    carts = (
        events.where(
            F.coalesce(F.col("event_type") == F.lit("cart"), F.lit(False))
            & F.col("user_session").isNotNull()
            & F.col("product_id").isNotNull()
        )
        .select("user_session", "product_id")
        .distinct()
    )
    baskets_total = carts.select("user_session").distinct().count()
    if baskets_total == 0:
        return events.sparkSession.createDataFrame([], PAIR_SCHEMA)
    need = max(min_baskets, math.ceil(min_support * baskets_total - 1e-9))
    frequent_items = carts.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= need)
    baskets = (
        carts.join(frequent_items.select("product_id"), "product_id", "left_semi")
        .groupBy("user_session")
        .agg(F.sort_array(F.collect_list("product_id")).alias("items"))
        .where(F.size("items") >= 2)
    )
    chunks = baskets.select(
        "user_session",
        "items",
        F.sequence(F.lit(0), F.floor((F.size("items") - 1) / F.lit(CHUNK)).cast("int")).alias("ids"),
    )
    chunk_pairs = (
        chunks.select("user_session", "items", F.explode("ids").alias("i"), "ids")
        .select("user_session", "items", "i", F.explode(F.filter("ids", lambda j: j >= F.col("i"))).alias("j"))
        .select(
            "user_session",
            "i",
            "j",
            F.slice("items", F.col("i") * CHUNK + 1, CHUNK).alias("x"),
            F.slice("items", F.col("j") * CHUNK + 1, CHUNK).alias("y"),
        )
        .repartition("user_session", "i", "j")
        .select("x", "y", (F.col("i") == F.col("j")).alias("same"))
    )
    pairs = chunk_pairs.select(
        F.explode(F.when(F.col("same"), F.expr(_PAIRS_WITHIN)).otherwise(F.expr(_PAIRS_ACROSS))).alias("p")
    )
    return (
        pairs.groupBy(F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= F.lit(need))
        .withColumn("support", F.col("baskets") / F.lit(float(baskets_total)))
    )
