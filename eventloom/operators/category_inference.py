"""Predicting a category path for products that never carry one.

A product without a category code gets the code with the best weighted vote from three
kinds of evidence: the codes of products viewed in the same sessions, the codes of other
products of the same brand, and the codes of products in the same price band. Votes are
counted with joins and grouped sums; a session contributes each of its codes once, so the
work per session is bounded by the number of codes, not by pairs of products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.categories import category_levels
from eventloom.functions.predicates import blank_to_null, is_valid_price
from eventloom.operators.extract import dealt_by

# Weight of each kind of evidence in a product's vote.
COVIEW_WEIGHT = 1.0
BRAND_WEIGHT = 0.6
PRICE_WEIGHT = 0.2


def _normal_brand(c: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def _shares(df: DataFrame, key: str) -> DataFrame:
    """(key, code, share): each code's share of the products with one key."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key, "code").agg(F.count(F.lit(1)).cast("double").alias("products"))
    totals = counts.groupBy(key).agg(F.sum("products").alias("total"))
    return counts.join(totals, key).select(key, "code", (F.col("products") / F.col("total")).alias("share"))


def product_facts(products: DataFrame) -> DataFrame:
    """(product_id, code, brand, band, events): what is usual for each product.

    The most frequent category code and brand in normal form, the power of two at or below
    the median price, and the number of events. One pass counts the values of all three.
    """
    price = F.when(is_valid_price(F.col("price")) & (F.col("price") > 0), F.col("price"))
    values = products.select("product_id", F.col("category_code").alias("code"), _normal_brand(F.col("brand")).alias("brand"), price.alias("price"))
    counts = values.groupingSets(
        [["product_id"], ["product_id", "code"], ["product_id", "brand"], ["product_id", "price"]], "product_id", "code", "brand", "price"
    ).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("kind"))
    priced = F.when(F.col("price").isNotNull(), F.col("n"))
    own = Window.partitionBy("product_id")
    counts = counts.withColumns({"up_to": F.sum(priced).over(own.orderBy("price")), "priced": F.sum(priced).over(own)})
    usual = [F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("n", c))).alias(c) for c in ("code", "brand")]
    median = F.min(F.when(F.col("price").isNotNull() & (2 * F.col("up_to") >= F.col("priced")), F.col("price")))
    # Without a code, brand and price in its key, a row counts all events of the product.
    events = F.max(F.when(F.col("kind") == 7, F.col("n")))
    return counts.groupBy("product_id").agg(*usual, F.floor(F.log2(median)).cast("int").alias("band"), events.alias("events"))


def infer_missing_categories(events: DataFrame) -> DataFrame:
    """Predicted category path for each product whose category code is always NULL.

    Returns ``product_id``, ``predicted_code``, its three levels, ``confidence`` (the
    winning code's share of the product's weighted votes) and ``coview_sessions`` (the
    sessions that voted). Empty strings count as NULL. What the votes need of the history,
    a row per product and one per product viewed in a session, is saved once and read from there.
    """
    products = blank_to_null(events).where(F.col("product_id").isNotNull())
    facts = product_facts(products).checkpoint()
    known = facts.where(F.col("code").isNotNull())
    unknown = facts.where(F.col("code").isNull())
    size = facts.agg(F.coalesce(F.sum("events"), F.lit(0))).first()[0]

    viewed = products.where(
        F.coalesce(F.col("event_type") == F.lit("view"), F.lit(False)) & F.col("user_session").isNotNull()
    ).select("user_session", "product_id")
    views = dealt_by(viewed, size, "product_id").distinct().join(facts.select("product_id", "code"), "product_id").checkpoint()
    by_session = dealt_by(views, size, "user_session")
    session_codes = by_session.where(F.col("code").isNotNull()).select("user_session", "code").distinct()
    unknown_views = by_session.where(F.col("code").isNull()).select("user_session", "product_id")
    coview = unknown_views.join(session_codes, "user_session").select("product_id", "code", F.lit(1.0).alias("coview"))
    coview_sessions = views.where(F.col("code").isNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("coview_sessions"))

    def votes_by(key: str) -> DataFrame:
        return unknown.select("product_id", key).join(_shares(known, key), key).select("product_id", "code", F.col("share").alias(key))

    cast = coview.unionByName(votes_by("brand"), True).unionByName(votes_by("band"), True)
    # A product has one share of each code by its brand and one by its price.
    votes = dealt_by(cast, size, "product_id").groupBy("product_id", "code").agg(*[F.sum(c).alias(c) for c in ("coview", "brand", "band")])
    coview_share = F.col("coview") / F.sum("coview").over(Window.partitionBy("product_id"))
    weighted = [(coview_share, COVIEW_WEIGHT), (F.col("brand"), BRAND_WEIGHT), (F.col("band"), PRICE_WEIGHT)]
    score = sum((F.coalesce(share, F.lit(0.0)) * F.lit(weight) for share, weight in weighted), F.lit(0.0))
    best = votes.select("product_id", "code", score.alias("score")).groupBy("product_id").agg(
        F.max_by("code", F.struct("score", "code")).alias("predicted_code"),
        F.max("score").alias("best"),
        F.sum("score").alias("total"),
    )
    return (
        unknown.join(best, "product_id", "left")
        .join(coview_sessions, "product_id", "left")
        .select(
            "product_id",
            "predicted_code",
            *category_levels(F.col("predicted_code")),
            (F.col("best") / F.col("total")).alias("confidence"),
            F.coalesce(F.col("coview_sessions"), F.lit(0)).cast("long").alias("coview_sessions"),
        )
    )
