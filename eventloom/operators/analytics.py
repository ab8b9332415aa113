"""Reports over the event history: sales, funnels, sessions, users and products.

Most reports start from the distinct events (``df.distinct()``), so repeated copies of a
row count once. Every aggregate is a plain ``groupBy`` with a partial aggregate before its
shuffle, so a hot key (one product with a tenth of the rows, one crawler user) is reduced
on the map side instead of landing whole in one task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.categories import category_levels
from eventloom.functions.dates import hour_of_day, hour_start, utc_date, week_start
from eventloom.functions.predicates import has_missing_value, is_valid_price
from eventloom.operators.sequence import with_previous, with_running_count


def _main_category() -> F.Column:
    return category_levels(F.col("category_code"))[0].alias("main_category")


def _is(event_type: str) -> F.Column:
    return F.coalesce(F.col("event_type") == F.lit(event_type), F.lit(False))


def _count_if(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _valid_price_sum(cond: F.Column | None = None) -> F.Column:
    ok = is_valid_price(F.col("price"))
    if cond is not None:
        ok = ok & cond
    return F.sum(F.when(ok, F.col("price")))


def daily_sales_by_category(events: DataFrame) -> DataFrame:
    """Purchases and revenue per UTC date and main category."""
    purchases = events.where(_is("purchase") & F.col("event_time").isNotNull())
    return purchases.groupBy(utc_date(F.col("event_time")).alias("event_date"), _main_category()).agg(
        F.count(F.lit(1)).alias("purchases"), _valid_price_sum().alias("revenue")
    )


def conversion_funnel_by_category(events: DataFrame) -> DataFrame:
    """Sessions that viewed, carted and purchased per main category, and the conversion.

    Each (category, session, step) is made distinct first, so the counts are plain sums,
    no distinct aggregate has to expand the rows and copies of events don't matter. A
    category without any of the three steps has zeros and no conversion.
    """
    steps = (
        events.where(F.col("user_session").isNotNull())
        .select(_main_category(), "user_session", "event_type")
        .distinct()
    )
    funnel = steps.groupBy("main_category").agg(
        _count_if(_is("view")).alias("view_sessions"),
        _count_if(_is("cart")).alias("cart_sessions"),
        _count_if(_is("purchase")).alias("purchase_sessions"),
    )
    return funnel.withColumn(
        "conversion",
        F.when(F.col("view_sessions") > 0, F.col("purchase_sessions") / F.col("view_sessions")),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: its user, first and last event, event counts and revenue."""
    return (
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count(F.lit(1)).alias("events"),
            _count_if(_is("view")).alias("views"),
            _count_if(_is("cart")).alias("carts"),
            _count_if(_is("purchase")).alias("purchases"),
            F.coalesce(_valid_price_sum(_is("purchase")), F.lit(0.0)).alias("revenue"),
        )
    )


def sessionize_by_inactivity(events: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessions rebuilt per user: a new one starts after ``gap`` or more without events.

    Rows at equal times share a session. Works on (user, time) pairs with their row
    counts, and finds each pair's previous time and its running session number with
    windows per user and hour, so a crawler user's rows never gather in one task.
    """
    times = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id", "event_time")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    gap_micros = int(gap.total_seconds() * 1_000_000)
    flagged = with_previous(times, ["user_id"], "event_time", [], ["event_time"]).withColumn(
        "is_start",
        F.col("prev_event_time").isNull()
        | ((F.unix_micros("event_time") - F.unix_micros("prev_event_time")) >= F.lit(gap_micros)),
    )
    numbered = with_running_count(flagged, ["user_id"], "event_time", [], "is_start", "session_index")
    return numbered.groupBy("user_id", F.col("session_index").cast("int").alias("session_index")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.sum("n").cast("long").alias("events"),
    )


def top_products_per_day(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed products of each UTC date, ties to the smaller product id.

    The rank filter lets Spark keep only the top rows per date before the window's
    shuffle.
    """
    views = (
        events.where(_is("view") & F.col("product_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("event_date"), "product_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    w = Window.partitionBy("event_date").orderBy(F.col("views").desc(), F.col("product_id").asc())
    ranked = views.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("event_date", "rank", "product_id", "views")


def _with_share(df: DataFrame, value: str, share: str) -> DataFrame:
    """Add ``share``: ``value`` divided by its total over all rows.

    The total is one row, joined through a broadcast, so the rows stay where they are.
    """
    total = df.agg(F.sum(value).alias("__total")).withColumn("__one", F.lit(1))
    joined = df.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one", "left")
    return joined.withColumn(share, F.col(value) / F.col("__total")).drop("__one", "__total")


def brand_revenue_share(events: DataFrame) -> DataFrame:
    """Purchase revenue per brand as stored, and its share of all purchase revenue."""
    per_brand = (
        events.where(_is("purchase") & is_valid_price(F.col("price")))
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
    )
    return _with_share(per_brand, "revenue", "share")


def cart_abandonment(events: DataFrame) -> DataFrame:
    """(session, product) pairs carted and not purchased in that session."""
    pairs = (
        events.where(F.col("user_session").isNotNull() & F.col("product_id").isNotNull() & (_is("cart") | _is("purchase")))
        .groupBy("user_session", "product_id")
        .agg(
            F.min(F.when(_is("cart"), F.col("user_id"))).alias("user_id"),
            _count_if(_is("cart")).alias("carts"),
            _count_if(_is("purchase")).alias("__purchases"),
            F.max(F.when(_is("cart"), F.col("event_time"))).alias("last_cart_time"),
        )
    )
    return pairs.where((F.col("carts") > 0) & (F.col("__purchases") == 0)).drop("__purchases")


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users, sessions and rows per UTC date."""
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("event_date"))
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("user_session").alias("sessions"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Users by the Monday-started week of their first event, active per later week."""
    active = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("user_id", week_start(utc_date(F.col("event_time"))).alias("week"))
        .distinct()
    )
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    return (
        active.join(cohorts, "user_id")
        .select("cohort_week", (F.datediff("week", "cohort_week") / F.lit(7)).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def user_purchase_totals(events: DataFrame) -> DataFrame:
    """Purchase count, spend and first and last purchase per user."""
    return (
        events.where(_is("purchase") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(_valid_price_sum(), F.lit(0.0)).alias("spend"),
            F.min("event_time").alias("first_purchase"),
            F.max("event_time").alias("last_purchase"),
        )
    )


def category_hierarchy(events: DataFrame) -> DataFrame:
    """The category tree: rows, products and category ids per three-level path."""
    return (
        events.select(*category_levels(F.col("category_code")), "product_id", "category_id")
        .groupBy("main_category", "sub_category", "subsub_category")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("category_id").alias("category_ids"),
        )
    )


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    """Rows per UTC hour of day and event type, with each type's share of the hour."""
    counts = (
        events.where(F.col("event_time").isNotNull())
        .groupBy(hour_of_day(F.col("event_time")).alias("hour"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    per_hour = Window.partitionBy("hour")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(per_hour))


def high_rate_users(events: DataFrame, threshold: int = 300) -> DataFrame:
    """Users with more than ``threshold`` rows in one UTC clock hour."""
    return (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id", hour_start(F.col("event_time")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("events"))
        .where(F.col("events") > F.lit(threshold))
    )


def daily_error_rate(events: DataFrame) -> DataFrame:
    """Rows and error rows per UTC date; NULL times form one undated group."""
    return (
        events.groupBy(utc_date(F.col("event_time")).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("rows"), _count_if(has_missing_value(events.schema)).alias("error_rows"))
        .withColumn("error_share", F.col("error_rows") / F.col("rows"))
    )


def duplicate_report(events: DataFrame) -> DataFrame:
    """For each number of copies, how many distinct rows have it and how many rows that is."""
    copies = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy("copies")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("stored_rows", F.col("copies") * F.col("distinct_rows"))
    )


def product_price_changes(events: DataFrame) -> DataFrame:
    """Every change of a product's price: rows whose price differs from the previous one.

    Per product, rows are ordered by time, then by price at equal times; 0 and -0.0 are
    equal. The previous row is found per product and hour, so a hot product is spread
    over many tasks.
    """
    rows = events.where(
        F.col("product_id").isNotNull() & F.col("event_time").isNotNull() & is_valid_price(F.col("price"))
    ).select("product_id", "event_time", (F.col("price") + F.lit(0.0)).alias("price")).distinct()
    with_prev = with_previous(rows, ["product_id"], "event_time", ["price"], ["price"])
    return with_prev.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price"))).select(
        "product_id",
        F.col("event_time").alias("changed_at"),
        F.col("price").alias("new_price"),
        F.col("prev_price").alias("old_price"),
    )


# Outer white space in any script, for brand normal forms.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def normal_brand(brand: Column) -> Column:
    """A brand's text in lower case, without outer white space."""
    return F.lower(F.regexp_replace(brand, _OUTER_SPACE, ""))


def brand_name_variants(events: DataFrame) -> DataFrame:
    """Brands stored under spellings that differ only in letter case or outer white space."""
    spellings = events.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("rows"))
    grouped = spellings.groupBy(normal_brand(F.col("brand")).alias("normalized_brand")).agg(
        F.sort_array(F.collect_list("brand")).alias("variants"), F.sum("rows").alias("rows")
    )
    return grouped.where(F.size("variants") >= 2)


def unusual_revenue_hours(events: DataFrame, times: float = 5.0) -> DataFrame:
    """Each hour's revenue next to what is usual for its weekday and hour of day.

    ``expected`` is the median revenue of these hours and ``deviation`` the median distance from
    it, so single peaks don't shift what counts as usual. Takes distinct events; hours without
    purchases count with a revenue of 0.
    """
    purchases = events.where((F.col("event_type") == "purchase") & F.col("event_time").isNotNull())
    sold = purchases.groupBy(hour_start(F.col("event_time")).alias("hour_start")).agg(F.sum(F.when(is_valid_price(F.col("price")), F.col("price"))).alias("sum"))
    span = sold.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).where("first IS NOT NULL")
    hours = span.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 HOUR)")).alias("hour_start"))
    # Whole cents keep medians and their distances exact.
    cents = F.round(100 * F.round(F.coalesce("sum", F.lit(0.0)), 2))
    all_hours = hours.join(sold, "hour_start", "left").select(
        "hour_start", cents.alias("cents"), F.pmod(F.unix_micros("hour_start") / F.lit(3_600_000_000), F.lit(168)).cast("int").alias("slot")
    )
    slot = Window.partitionBy("slot")
    usual = all_hours.withColumn("usual", F.percentile("cents", F.lit(0.5)).over(slot)).withColumn("off", F.abs(F.col("cents") - F.col("usual")))
    return usual.withColumn("spread", F.percentile("off", F.lit(0.5)).over(slot)).select(
        "hour_start",
        (F.col("cents") / 100).alias("revenue"),
        (F.col("usual") / 100).alias("expected"),
        (F.col("spread") / 100).alias("deviation"),
        (F.col("off") > F.lit(times) * F.col("spread")).alias("unusual"),
    )
