"""How shoppers come to buy: times from view to cart and purchase, and views per purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.categories import category_levels
from eventloom.operators.sequence import with_running_count


def _is(event_type: str) -> F.Column:
    return F.coalesce(F.col("event_type") == F.lit(event_type), F.lit(False))


def exact_median(rows: DataFrame, key: str, micros: str, out: str) -> DataFrame:
    """(``key``, ``out``): the exact median of ``micros`` per non-NULL key, in seconds.

    Values are first counted per whole second. Only the one or two seconds that hold the
    middle values are then looked into, so no task sorts all values of a large group.
    """
    counts = rows.where(F.col(micros).isNotNull()).groupBy(key, F.col(micros).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("second", F.floor(F.col("value") / F.lit(1_000_000)))
    upto = Window.partitionBy(key).orderBy("second")
    seconds = (
        counts.groupBy(key, "second").agg(F.sum("n").alias("n"))
        .withColumn("before", F.sum("n").over(upto) - F.col("n"))
        .withColumn("total", F.sum("n").over(Window.partitionBy(key)))
        # Ranks of the middle values, counted from 0; they are equal for an odd total.
        .withColumn("low", F.expr("(total - 1) DIV 2"))
        .withColumn("high", F.expr("total DIV 2"))
        .where("before <= high AND before + n > low")
        .drop("n")
    )
    within = Window.partitionBy(key, "second").orderBy("value")
    ranked = counts.join(seconds, [key, "second"]).withColumn("end", F.col("before") + F.sum("n").over(within))
    holds = "end > {0} AND end - n <= {0}"
    return ranked.groupBy(key).agg(
        (
            (F.max(F.when(F.expr(holds.format("low")), F.col("value"))) + F.max(F.when(F.expr(holds.format("high")), F.col("value"))))
            / F.lit(2e6)
        ).alias(out)
    )


def session_funnel_timing(events: DataFrame) -> DataFrame:
    """Median time per main category from a session's first view to its first cart and purchase.

    Only carts and purchases at or after the first view in the same category and session
    count. Copies of events change nothing.
    """
    main_category = category_levels(F.col("category_code"))[0]
    rows = events.where(F.col("user_session").isNotNull() & F.col("event_time").isNotNull()).select(
        # A key that is never NULL: '=' and the category, or nothing for the NULL category.
        F.coalesce(F.concat(F.lit("="), main_category), F.lit("")).alias("category"),
        "user_session",
        "event_type",
        F.unix_micros("event_time").alias("at"),
    )
    keys = ["category", "user_session"]
    viewed = rows.where(_is("view")).groupBy(*keys).agg(F.min("at").alias("viewed"))
    later = (
        rows.where(_is("cart") | _is("purchase"))
        .join(viewed, keys)
        .where("at >= viewed")
        .groupBy(*keys)
        .agg(F.min(F.when(_is("cart"), F.col("at"))).alias("carted"), F.min(F.when(_is("purchase"), F.col("at"))).alias("bought"))
    )
    sessions = viewed.join(later, keys, "left").select(
        "category", (F.col("carted") - F.col("viewed")).alias("to_cart"), (F.col("bought") - F.col("viewed")).alias("to_purchase")
    )
    counts = sessions.groupBy("category").agg(
        F.count(F.lit(1)).alias("view_sessions"),
        F.count("to_cart").alias("cart_sessions"),
        F.count("to_purchase").alias("purchase_sessions"),
    )
    return (
        counts.join(exact_median(sessions, "category", "to_cart", "seconds_to_cart"), "category", "left")
        .join(exact_median(sessions, "category", "to_purchase", "seconds_to_purchase"), "category", "left")
        .withColumn("main_category", F.when(F.col("category") != "", F.expr("substr(category, 2)")))
        .select("main_category", "view_sessions", "cart_sessions", "purchase_sessions", "seconds_to_cart", "seconds_to_purchase")
    )


def purchase_journeys(events: DataFrame) -> DataFrame:
    """The views that led to each purchase, over distinct ``events``.

    A view belongs to the user's next purchase of the product, at the same instant or
    later. A purchase without views has 0 views, 0 sessions and no first view.
    """
    keys = ["user_id", "product_id"]
    rows = events.where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_time").isNotNull() & (_is("view") | _is("purchase"))
    )
    moments = rows.groupBy(*keys, "event_time", "user_session").agg(
        F.max(_is("purchase")).alias("bought"), F.sum(_is("view").cast("long")).alias("views")
    )
    # One row of an instant carries its purchase; numbering journeys needs it once.
    purchases = moments.where("bought").select(*keys, "event_time").distinct().withColumns(
        {"user_session": F.lit(None).cast("string"), "views": F.lit(0).cast("long"), "bought": F.lit(True)}
    )
    views = moments.where("views > 0").withColumn("bought", F.lit(False))
    # At equal times views come first, and the purchase that ends a journey last.
    numbered = with_running_count(views.unionByName(purchases), keys, "event_time", ["bought"], "bought", "past")
    journey = (F.col("past") - F.col("bought").cast("long")).alias("journey")
    return (
        numbered.groupBy(*keys, journey)
        .agg(
            F.max(F.when(F.col("bought"), F.col("event_time"))).alias("purchased_at"),
            F.sum("views").alias("views"),
            F.count_distinct(F.when(~F.col("bought"), F.col("user_session"))).alias("sessions"),
            F.min(F.when(~F.col("bought"), F.col("event_time"))).alias("first_view"),
        )
        .where(F.col("purchased_at").isNotNull())
        .drop("journey")
    )
