"""Jobs that follow a feed over time: restarts, late rows, copies and borders. All events are made up."""

from datetime import date, datetime, timedelta, timezone
from random import Random

from pyspark.sql import functions as F

from eventloom.operators import active_users
from eventloom.plans.product_history import ProductHistory, validity_intervals
from eventloom.schemas import EVENT_SCHEMA

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(hours):
    return None if hours is None else START + timedelta(hours=hours)


def events(spark, rows):
    """Rows of (hours since the start, type, product, user) and further columns by name."""
    full = [{"event_time": at(h), "event_type": kind, "product_id": p, "user_id": u, **(more[0] if more else {})} for h, kind, p, u, *more in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in EVENT_SCHEMA.fields) for r in full], EVENT_SCHEMA)


def test_late_rows_correct_stored_intervals(spark, tmp_path):
    history = ProductHistory(spark, str(tmp_path))
    price = lambda h, p, value, **more: (h, "view", p, 1, {"price": value, **more})

    def intervals(batch):
        hours = lambda t: None if t is None else (t - START.replace(tzinfo=None)).total_seconds() / 3600
        rows = history.read(batch).where("product_id = 1").orderBy("valid_from").collect()
        return [(hours(r.valid_from), hours(r.valid_to), r.brand, r.price) for r in rows]

    history.load(events(spark, [price(1, 1, 5.0, brand=" Acme "), price(9, 1, 5.0), price(1, 2, 1.0), (None, "view", 1, 1)]), 0, None)
    assert intervals(0) == [(1, None, "acme", 5.0)]
    # A late price between two rows that agree: the old price holds again from the second one on.
    late = events(spark, [price(4, 1, 6.0), price(4, 1, 8.0), price(4, 1, float("nan"), brand="")])
    for _ in range(2):
        history.load(late, 1, 0)
        assert intervals(1) == [(1, 4, "acme", 5.0), (4, 9, "acme", 6.0), (9, None, "acme", 5.0)]
    assert history.read(1).where("product_id = 2").count() == 1 and history.is_loaded(1) and not history.is_loaded(2)


def test_a_batch_reads_only_what_was_told_since_its_first_instant(spark, tmp_path):
    history, chance = ProductHistory(spark, str(tmp_path)), Random(3)
    for batch, hours in enumerate([(0, 60), (40, 70), (10, 70), (69, 80)]):
        rows = [(chance.randint(*hours), "view", chance.randint(1, 6), 1, {"price": chance.choice([1.0, 2.0, None])}) for _ in range(60)]
        history.load(events(spark, rows), batch, batch - 1 if batch else None)
    told = spark.read.parquet(*[f"{tmp_path}/told/batch={batch}" for batch in range(4)])
    whole = validity_intervals(told.groupBy("product_id", "event_time").agg(*[F.min(c).alias(c) for c in ("brand", "category_code", "price")]))
    assert sorted(history.read(3).collect(), key=str) == sorted(whole.collect(), key=str)
    touched = spark.createDataFrame([(1, at(50)), (2, at(60))], "product_id long, since timestamp")
    recent = told.where("product_id = 1 AND event_time >= '2024-01-03 02:00' OR product_id = 2 AND event_time >= '2024-01-03 12:00'")
    assert history._told_since(touched).count() == recent.select("product_id", "event_time").distinct().count()


def test_active_users_stay_within_five_percent(spark):
    # Every user comes back every third day; the second week has no events.
    days = [d for d in range(40) if not 7 <= d < 14]
    rows = spark.range(20_000).select(F.col("id").alias("user_id"), F.explode(F.array(*map(F.lit, days))).alias("d")).where("(user_id + d) % 30 < 2")
    visits = rows.select("user_id", F.timestamp_seconds(F.lit(START.timestamp()) + 86400 * F.col("d")).alias("event_time"))
    visits = visits.unionByName(visits.limit(50)).unionByName(spark.createDataFrame([(None, at(0)), (1, None)], "user_id long, event_time timestamp"))
    found = active_users.active_users(active_users.daily_sketches(visits), {"week": 7, "month": 30}).collect()
    first = date(2024, 1, 1)
    own = {d: {u for u in range(20_000) if (u + d) % 30 < 2} for d in days}
    assert sorted(r.event_date for r in found) == [first + timedelta(days=d) for d in range(40)]
    for r in found:
        d = (r.event_date - first).days
        for n, estimate in ((7, r.week), (30, r.month)):
            exact = len(set().union(*(own.get(i, set()) for i in range(d - n + 1, d + 1))))
            assert abs(estimate - exact) <= 0.05 * exact
