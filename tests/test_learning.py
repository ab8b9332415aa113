"""Models judged on held-out data, and category inference against a brute-force vote."""

import os
import random
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventloom.operators import category_inference, extract, learning
from eventloom.sources.tables import read_table


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "store_events").distinct().cache()


def test_purchase_propensity_ranks_held_out_sessions(history):
    scored = learning.purchase_propensity(history, date(2024, 1, 15))
    assert scored.count() == scored.select("user_session").distinct().count()
    bounds = scored.agg(F.min("purchase_probability"), F.max("purchase_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="purchase_probability", labelCol="label")
    labelled = scored.select("purchase_probability", F.col("purchased").cast("double").alias("label")).checkpoint()
    auc = evaluator.evaluate(labelled)
    rows = labelled.collect()
    draw = random.Random(1)
    # Behaviour before a purchase says little here, but more than chance does in 19 of 20 draws.
    by_chance = []
    for _ in range(40):
        labels = draw.sample([r.label for r in rows], len(rows))
        by_chance.append(rank_auc([r.purchase_probability for r in rows], labels))
    assert auc == pytest.approx(rank_auc([r.purchase_probability for r in rows], [r.label for r in rows]), abs=0.01)
    assert auc > sorted(by_chance)[37]


def rank_auc(scores, labels):
    order = np.argsort(np.argsort(scores, kind="stable"), kind="stable") + 1
    hits = np.array(labels) == 1
    return (order[hits].sum() - hits.sum() * (hits.sum() + 1) / 2) / (hits.sum() * (~hits).sum())


def test_nothing_after_the_first_purchase_tells_of_it(history):
    features = ["views", "carts", "removals", "products", "duration_s", "mean_price"]
    own = Window.partitionBy("user_session")
    bought_at = F.min(F.when(F.col("event_type") == "purchase", F.col("event_time"))).over(own)
    known = history.where("event_time IS NOT NULL")
    until = known.withColumn("bought_at", bought_at).where("bought_at IS NULL OR event_time <= bought_at").drop("bought_at")
    one, two = (learning.session_features(rows).select("user_session", "purchased", *[F.round(c, 6).alias(c) for c in features]) for rows in (known, until))
    assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


def test_recommendations_hit_later_carts_more_than_chance(history):
    cut = datetime(2024, 1, 1, tzinfo=timezone.utc)
    train = history.where(F.col("event_time") < F.lit(cut))
    later = (
        history.where((F.col("event_time") >= F.lit(cut)) & F.col("event_type").isin("cart", "purchase"))
        .select("user_id", "product_id")
        .distinct()
    )
    recs = learning.recommend_products(train, k=10)
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("product_id").alias("d"))
    assert per_user.where((F.col("n") > 10) | (F.col("n") != F.col("d"))).count() == 0
    judged = later.join(recs.select("user_id").distinct(), "user_id", "left_semi")
    hits = judged.join(recs, ["user_id", "product_id"], "left_semi").count()
    products = train.select("product_id").distinct().count()
    chance = 10 / products
    assert hits / judged.count() > 3 * chance


def test_recommendations_hit_later_carts_more_than_popular_products(spark, data_dir):
    history = read_table(spark, os.path.join(data_dir, "sf0.01"), "market_events").distinct().checkpoint()
    cut = datetime(2024, 1, 1, tzinfo=timezone.utc)
    train = history.where(F.col("event_time") < F.lit(cut))
    later = (
        history.where((F.col("event_time") >= F.lit(cut)) & F.col("event_type").isin("cart", "purchase"))
        .select("user_id", "product_id")
        .distinct()
    )
    recs = learning.recommend_products(train, k=10)
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("product_id").alias("d"))
    assert per_user.where((F.col("n") > 10) | (F.col("n") != F.col("d"))).count() == 0
    judged = later.join(recs.select("user_id").distinct(), "user_id", "left_semi")
    hits = judged.join(recs, ["user_id", "product_id"], "left_semi").count()
    strength = learning.implicit_feedback(train).groupBy("product_id").agg(F.sum("strength").alias("strength"))
    popular = judged.join(strength.orderBy(F.desc("strength")).limit(10), "product_id", "left_semi").count()
    assert hits > popular > 0


def test_user_segments_cover_every_user_once(history):
    segments = learning.user_segments(history, k=4)
    users = history.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert segments.count() == users == segments.select("user_id").distinct().count()
    assert segments.agg(F.min("segment"), F.max("segment")).first() == (0, 3)


def test_segments_separate_clusters(spark):
    # Two made-up kinds of shoppers: many-view browsers and one-visit buyers.
    rows = []
    for u in range(30):
        for i in range(40):
            rows.append((datetime(2024, 1, 1, 10, i, tzinfo=timezone.utc), "view", 1 + i % 5, 1, "a.b", "x", 5.0, u, f"s{u}"))
    for u in range(100, 130):
        rows.append((datetime(2024, 1, 2, 10, 0, tzinfo=timezone.utc), "purchase", 9, 2, "c.d", "y", 50.0, u, f"t{u}"))
    from eventloom.schemas import EVENT_SCHEMA

    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    segments = learning.user_segments(df, k=2)
    by_kind = segments.withColumn("buyer", F.col("user_id") >= 100).groupBy("buyer").agg(F.count_distinct("segment").alias("n"))
    assert sorted(r.n for r in by_kind.collect()) == [1, 1]
    assert segments.select("segment").distinct().count() == 2


def brute_force_votes(rows):
    """Plain-Python version of the weighted category vote."""
    import collections

    known_counts = collections.defaultdict(collections.Counter)
    for r in rows:
        if r["product_id"] is not None and r["category_code"] is not None:
            known_counts[r["product_id"]][r["category_code"]] += 1
    known = {p: max(c.items(), key=lambda kv: (kv[1], kv[0]))[0] for p, c in known_counts.items()}
    products = {r["product_id"] for r in rows if r["product_id"] is not None}
    unknown = products - set(known)
    views = {(r["user_session"], r["product_id"]) for r in rows if r["event_type"] == "view" and r["user_session"] is not None and r["product_id"] is not None}
    session_codes = collections.defaultdict(set)
    for s, p in views:
        if p in known:
            session_codes[s].add(known[p])
    scores = collections.defaultdict(collections.Counter)
    coview = collections.defaultdict(collections.Counter)
    for s, p in views:
        if p in unknown:
            for c in session_codes[s]:
                coview[p][c] += 1
    for p, c in coview.items():
        total = sum(c.values())
        for code, n in c.items():
            scores[p][code] += category_inference.COVIEW_WEIGHT * n / total
    brand_counts = collections.defaultdict(collections.Counter)
    for r in rows:
        if r["product_id"] is not None and r["brand"] is not None:
            brand_counts[r["product_id"]][r["brand"].strip().lower()] += 1
    brand = {p: max(c.items(), key=lambda kv: (kv[1], kv[0]))[0] for p, c in brand_counts.items()}
    per_brand = collections.defaultdict(collections.Counter)
    for p, code in known.items():
        if p in brand:
            per_brand[brand[p]][code] += 1
    for p in unknown:
        if p in brand and per_brand[brand[p]]:
            total = sum(per_brand[brand[p]].values())
            for code, n in per_brand[brand[p]].items():
                scores[p][code] += category_inference.BRAND_WEIGHT * n / total
    return {p: (max(scores[p].items(), key=lambda kv: (kv[1], kv[0]))[0] if scores[p] else None) for p in unknown}


def test_category_inference_matches_brute_force(spark):
    from eventloom.schemas import EVENT_SCHEMA

    t = datetime(2024, 1, 3, tzinfo=timezone.utc)
    raw = [
        # Made-up rows: (event_type, product, code, brand, price, session); prices are left
        # out so that only co-view and brand evidence decide.
        ("view", 1, "home.lamp", "Acme", None, "s1"),
        ("view", 2, None, "acme ", None, "s1"),
        ("view", 3, "garden.hose", "Bolt", None, "s2"),
        ("view", 2, None, "acme", None, "s2"),
        ("view", 4, "home.lamp", "acme", None, "s3"),
        ("view", 5, None, None, None, "s3"),
        ("view", 5, None, None, None, "s4"),
        ("view", 6, "garden.hose", "Bolt", None, "s4"),
        ("view", 6, "garden.hose", "Bolt", None, "s5"),
        ("cart", 7, None, "Bolt", None, "s5"),
        ("view", 8, None, "Zed", None, None),
        ("view", None, "x.y", "Zed", None, "s6"),
    ]
    rows = [
        {"event_time": t, "event_type": e, "product_id": p, "category_id": 1, "category_code": c,
         "brand": b, "price": pr, "user_id": 1, "user_session": s}
        for e, p, c, b, pr, s in raw
    ]
    df = spark.createDataFrame([tuple(r[c] for c in EVENT_SCHEMA.fieldNames()) for r in rows], EVENT_SCHEMA)
    got = {r.product_id: r.predicted_code for r in category_inference.infer_missing_categories(df).collect()}
    assert got == brute_force_votes(rows)
    assert got[2] == "home.lamp" and got[7] == "garden.hose" and got[8] is None


def test_more_rows_are_dealt_into_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(extract, "ROWS_PER_PART", 10)
    rows = spark.range(2000).select((F.col("id") % 1000).alias("user_id"), F.lit("s").alias("user_session"))
    dealt = extract.dealt_by(rows, 2000, "user_id")
    assert dealt.rdd.getNumPartitions() == 200 and dealt.distinct().count() == 1000
    assert dealt.distinct()._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_facts_of_products_are_their_usual_values(spark):
    from eventloom.schemas import EVENT_SCHEMA

    # Made-up rows: (product, code, brand, price).
    raw = [(1, "a.b", "Acme ", 3.0), (1, "a.c", "acme", 4.0), (1, None, "Zed", 70.0), (1, None, None, 90.0), (1, "a.c", None, -1.0), (2, None, None, None)]
    rows = [(None, "view", p, None, c, b, price, None, None) for p, c, b, price in raw]
    facts = category_inference.product_facts(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert sorted(tuple(r) for r in facts) == [(1, "a.c", "acme", 2, 5), (2, None, None, None, 1)]


def test_counting_distinct_values_copies_no_sums(spark):
    from eventloom.schemas import EVENT_SCHEMA

    # Made-up rows: (user, session, product, day).
    raw = [(1, "s", 1, 1), (1, "s", 2, 1), (1, None, 1, 2), (1, "t", None, None), (2, None, None, None)]
    rows = [(d and datetime(2024, 1, d, tzinfo=timezone.utc), "view", p, None, "a.b", None, 1.0, u, s) for u, s, p, d in raw]
    features = learning.user_features(spark.createDataFrame(rows, EVENT_SCHEMA))
    counts = features.select("user_id", "events", "sessions", "products", "active_days").collect()
    assert sorted(tuple(r) for r in counts) == [(1, 4, 2, 2, 2), (2, 1, 0, 0, 0)]
    copies = [x for x in features._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in x]
    assert copies and not any("slot" in x or "price" in x for x in copies)


def test_recommendations_are_ranked_where_they_are_made(spark):
    from eventloom.schemas import EVENT_SCHEMA

    # Made-up rows: (user, product, category, event type).
    raw = [(1, 1, "a.b", "view"), (1, 1, "a.b", "view"), (1, 2, "a.c", "cart"), (2, 3, "d.e", "purchase"), (2, 4, None, "view"), (None, 4, "d.e", "view")]
    rows = [(None, e, p, None, c, None, None, u, None) for u, p, c, e in raw]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    counts = events.groupBy("user_id", "product_id", "event_type").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(learning.implicit_feedback(counts, "n").collect()) == sorted(learning.implicit_feedback(events).collect())
    recs = learning.recommend_products(events, k=2)
    assert recs._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(user_id") == 1
    # Worked out by hand: a cart and views by one user weigh less than a purchase by another.
    assert sorted((r.user_id, r["rank"], r.product_id) for r in recs.collect()) == [(1, 1, 3), (1, 2, 2), (2, 1, 3), (2, 2, 2)]
