"""Reports over a folder of tables, each as ``(spark, tables_dir) -> DataFrame``.

The history reports read ``store_events``; the quality reports compare it with the live
feed and the warehouse core table.
"""

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.predicates import blank_to_null
from eventloom.operators import active_users, analytics, approx, browsing, category_inference, graph, itemsets, journeys, learning, quality
from eventloom.operators.extract import dealt_by
from eventloom.operators.transforms import core_events
from eventloom.plans.etl import RUN_DATE
from eventloom.plans.workspace import ensure_utc, new_run_dir
from eventloom.sources.tables import read_table


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "store_events")


def _distinct_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = _history(spark, tables_dir)
    return dealt_by(history, history.count(), "user_id", "user_session").distinct()


def daily_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per day and main category, from distinct events."""
    return analytics.daily_sales_by_category(_distinct_history(spark, tables_dir))


def conversion_funnel_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing, carting and purchasing sessions per main category, and the conversion."""
    return analytics.conversion_funnel_by_category(_history(spark, tables_dir))


def session_funnel_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median time per main category from a session's first view to cart and purchase."""
    return journeys.session_funnel_timing(_history(spark, tables_dir))


def purchase_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The views and sessions that led to each purchase on the marketplace."""
    ensure_utc(spark)
    return journeys.purchase_journeys(read_table(spark, tables_dir, "market_events").distinct())


def warehouse_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, where the marketplace's core table and its event history disagree."""
    ensure_utc(spark)
    history = core_events(blank_to_null(read_table(spark, tables_dir, "market_events")))
    cutoff = datetime.combine(RUN_DATE - timedelta(days=1), time(0), tzinfo=timezone.utc)
    return quality.reconcile(history, read_table(spark, tables_dir, "market_core"), cutoff)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per shopping session."""
    return analytics.session_summary(_distinct_history(spark, tables_dir))


def sessionize_by_inactivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions rebuilt per user, split after 30 minutes without events."""
    return analytics.sessionize_by_inactivity(_distinct_history(spark, tables_dir))


def top_products_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed products of each day."""
    return analytics.top_products_per_day(_distinct_history(spark, tables_dir))


def brand_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's purchase revenue and its share of the whole."""
    return analytics.brand_revenue_share(_distinct_history(spark, tables_dir))


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products carted in a session and not purchased in it."""
    return analytics.cart_abandonment(_distinct_history(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct shoppers, sessions and events per day."""
    return analytics.daily_active_users(_distinct_history(spark, tables_dir))


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by the week of their first event and their activity in later weeks."""
    return analytics.weekly_retention_cohorts(_history(spark, tables_dir))


def user_purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase count and spend per user."""
    return analytics.user_purchase_totals(_distinct_history(spark, tables_dir))


def category_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category tree with rows, products and category ids per path."""
    return analytics.category_hierarchy(_distinct_history(spark, tables_dir))


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per hour of day and event type, with each type's share of the hour."""
    return analytics.hourly_traffic_profile(_distinct_history(spark, tables_dir))


def high_rate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with more than 300 rows in one clock hour."""
    return analytics.high_rate_users(_distinct_history(spark, tables_dir))


def daily_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of error rows per day among the distinct rows."""
    return analytics.daily_error_rate(_distinct_history(spark, tables_dir))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of the history have each number of copies."""
    return analytics.duplicate_report(_history(spark, tables_dir))


def product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a product's price over time."""
    return analytics.product_price_changes(_distinct_history(spark, tables_dir))


def brand_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands stored under spellings that differ only in case or outer white space."""
    return analytics.brand_name_variants(_history(spark, tables_dir))


def column_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, invalid and distinct value counts for every column of the history."""
    return quality.column_quality(_history(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date, the live-feed rows that the warehouse core table does not hold."""
    ensure_utc(spark)
    feed = read_table(spark, tables_dir, "store_events_live")
    stored = read_table(spark, tables_dir, "core_store")
    rows = core_events(blank_to_null(feed.where(F.col("event_time").isNotNull()))).distinct()
    return quality.late_arrivals(rows, stored, RUN_DATE - timedelta(days=1))


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per day."""
    return approx.approx_daily_users(_history(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per main category."""
    return approx.approx_price_quantiles(_distinct_history(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least 1 % of all views, with their view counts."""
    return approx.top_viewed_products(_history(spark, tables_dir))


def approx_distinct_sessions_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sessions per brand."""
    return approx.approx_distinct_sessions_by_brand(_history(spark, tables_dir))



def coview_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products grouped into clusters linked by being viewed in the same session."""
    return graph.coview_components(_history(spark, tables_dir))


def session_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs carted together in at least 2 baskets and 0.05 % of all baskets."""
    return itemsets.frequent_pairs(_history(spark, tables_dir))


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers clustered into segments by activity, spend and category mix."""
    return learning.user_segments(_distinct_history(spark, tables_dir))


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase probability of each session of the last week before the run date."""
    return learning.purchase_propensity(_distinct_history(spark, tables_dir), RUN_DATE)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten recommended products per user from implicit feedback."""
    return learning.recommend_products(_distinct_history(spark, tables_dir))


def missing_category_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A predicted category path for products that never carry one."""
    return category_inference.infer_missing_categories(_distinct_history(spark, tables_dir))


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated weekly and monthly active users of each date, from stored daily sketches."""
    path = new_run_dir(spark, "active-users") + "/sketches"
    active_users.daily_sketches(_history(spark, tables_dir)).write.parquet(path)
    return active_users.active_users(spark.read.parquet(path), {"users_7d": 7, "users_30d": 30})


def unusual_revenue_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per hour, and whether it is far from what is usual for that hour of the week."""
    return analytics.unusual_revenue_hours(_distinct_history(spark, tables_dir))


def _market(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "market_events")


def next_view_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked by how much browsing leads to them."""
    return browsing.next_view_rank(_market(spark, tables_dir))


def category_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the chance to buy is lost without each main category."""
    return browsing.category_attribution(_market(spark, tables_dir))


def frequent_session_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths through event types and categories that at least 1 % of the sessions follow."""
    return browsing.session_paths(_market(spark, tables_dir))
