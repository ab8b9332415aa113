"""Models of the event history: shopper segments, purchase propensity and product
recommendations. Features are built with DataFrame aggregates, and Spark ML fits the models.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.categories import category_levels
from eventloom.functions.dates import utc_date
from eventloom.functions.predicates import is_valid_price
from eventloom.operators.extract import dealt_by
from eventloom.operators.sequence import with_running_count


def _is(event_type: str) -> F.Column:
    return F.coalesce(F.col("event_type") == F.lit(event_type), F.lit(False))


def _count_if(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("double")


# Shopper segments -----------------------------------------------------------------------


def user_features(events: DataFrame, category_slots: int = 32) -> DataFrame:
    """Activity, spend and category-mix features per user, over the given rows.

    The category mix is each user's share of events by main category. Categories are
    hashed into ``category_slots`` features, so all of them count, however many there are.
    """
    rows = events.where(F.col("user_id").isNotNull()).select(
        "user_id", "user_session", "product_id", "event_type", "price", "event_time",
        F.pmod(F.xxhash64(category_levels(F.col("category_code"))[0]), F.lit(category_slots)).alias("slot"),
    )
    sums = [
        F.count(F.lit(1)).cast("double").alias("events"),
        _count_if(_is("view")).alias("views"),
        _count_if(_is("cart")).alias("carts"),
        _count_if(_is("purchase")).alias("purchases"),
        F.coalesce(F.sum(F.when(_is("purchase") & is_valid_price(F.col("price")), F.col("price"))), F.lit(0.0)).alias("spend"),
    ]
    slots = [f"cat_{i}" for i in range(category_slots)]
    sums += [_count_if(F.col("slot") == i).alias(c) for i, c in enumerate(slots)]
    # Sums per session first: counting distinct values beside them would copy each row for each kind of value.
    totals = rows.groupBy("user_id", "user_session").agg(*sums).groupBy("user_id").agg(
        F.count("user_session").cast("double").alias("sessions"),
        *[F.sum(c).alias(c) for c in ["events", "views", "carts", "purchases", "spend", *slots]],
    )
    distinct = rows.groupBy("user_id").agg(
        F.count_distinct("product_id").cast("double").alias("products"),
        F.count_distinct(utc_date(F.col("event_time"))).cast("double").alias("active_days"),
    )
    features = totals.join(distinct, "user_id").select(
        "user_id", "events", "sessions", "products", "views", "carts", "purchases", "spend", "active_days", *slots
    )
    features = features.withColumns({f"cat_{i}": F.col(f"cat_{i}") / F.col("events") for i in range(category_slots)})
    for c in ["events", "sessions", "products", "views", "carts", "purchases", "spend", "active_days"]:
        features = features.withColumn(f"log_{c}", F.log1p(F.greatest(F.col(c), F.lit(0.0))))
    return features


def user_segments(events: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Each shopper's segment from k-means over scaled activity, spend and category mix.

    Returns ``user_id``, ``segment`` and the main features, so segments can be read.
    """
    # Fitting and scoring read the features several times; checkpointing them to the
    # shared folder computes the aggregate once.
    features = user_features(events).checkpoint()
    inputs = [c for c in features.columns if c.startswith("log_") or c.startswith("cat_")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=20, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "user_id",
        F.col("segment").cast("int").alias("segment"),
        F.col("events").cast("long").alias("events"),
        F.col("sessions").cast("long").alias("sessions"),
        F.col("purchases").cast("long").alias("purchases"),
        "spend",
    )


# Purchase propensity --------------------------------------------------------------------


def session_features(events: DataFrame) -> DataFrame:
    """Per session: behaviour before its first purchase, and the label.

    ``purchased`` is 1.0 when the session holds a purchase row. Only rows before the first one
    count as behaviour: what follows a purchase would give the label away.
    """
    rows = events.where(F.col("user_session").isNotNull())
    bought = rows.where(_is("purchase")).groupBy("user_session").agg(F.min("event_time").alias("bought_at"), F.lit(1.0).alias("bought"))
    rows = rows.join(bought, "user_session", "left")
    before = ~_is("purchase") & (F.col("bought").isNull() | F.coalesce(F.col("event_time") < F.col("bought_at"), F.lit(False)))
    return rows.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.min("event_time").alias("session_start"),
        F.coalesce(F.max("bought"), F.lit(0.0)).alias("purchased"),
        _count_if(before & _is("view")).alias("views"),
        _count_if(before & _is("cart")).alias("carts"),
        _count_if(before & _is("remove_from_cart")).alias("removals"),
        F.count_distinct(F.when(before, F.col("product_id"))).cast("double").alias("products"),
        F.coalesce(
            (F.max(F.when(before, F.unix_micros("event_time"))) - F.min(F.when(before, F.unix_micros("event_time"))))
            / F.lit(1e6),
            F.lit(0.0),
        ).alias("duration_s"),
        F.coalesce(F.avg(F.when(before & is_valid_price(F.col("price")), F.col("price"))), F.lit(0.0)).alias("mean_price"),
    )


_PROPENSITY_INPUTS = [
    "log_views", "log_carts", "log_removals", "log_products", "log_duration", "log_price", "has_cart", "log_past", "past_share"
]
# Sessions that stand for a shopper's unknown past, at the average share of purchases.
_PAST_WEIGHT = 5.0


def with_past_purchases(sessions: DataFrame) -> DataFrame:
    """Add ``past`` and ``past_bought``: the shopper's earlier sessions, and those with a purchase.

    Sessions without a shopper or a start have no past.
    """
    known = F.col("user_id").isNotNull() & F.col("session_start").isNotNull()
    dated = sessions.where(known).withColumns({"__any": F.lit(1), "__bought": F.col("purchased").cast("int")})
    for flag, name in (("__any", "past"), ("__bought", "past_bought")):
        dated = with_running_count(dated, ["user_id"], "session_start", ["user_session"], flag, name)
        dated = dated.withColumn(name, (F.col(name) - F.col(flag)).cast("double"))
    others = sessions.where(~known).withColumns({"past": F.lit(0.0), "past_bought": F.lit(0.0)})
    return dated.drop("__any", "__bought").unionByName(others)


def _propensity_inputs(sessions: DataFrame) -> DataFrame:
    usual = sessions.agg(F.coalesce(F.avg("purchased"), F.lit(0.0)).alias("usual"))
    share = (F.col("past_bought") + F.lit(_PAST_WEIGHT) * F.col("usual")) / (F.col("past") + F.lit(_PAST_WEIGHT))
    return (
        with_past_purchases(sessions)
        .join(F.broadcast(usual))  # one row
        .withColumn("past_share", share)
        .withColumn("log_past", F.log1p("past"))
        .withColumn("log_views", F.log1p("views"))
        .withColumn("log_carts", F.log1p("carts"))
        .withColumn("log_removals", F.log1p("removals"))
        .withColumn("log_products", F.log1p("products"))
        .withColumn("log_duration", F.log1p(F.greatest("duration_s", F.lit(0.0))))
        .withColumn("log_price", F.log1p(F.greatest("mean_price", F.lit(0.0))))
        .withColumn("has_cart", (F.col("carts") > 0).cast("double"))
    )


def purchase_propensity(events: DataFrame, as_of: date, recent_days: int = 7) -> DataFrame:
    """Score each recent session with its probability of ending in a purchase.

    Sessions starting in the ``recent_days`` days before ``as_of`` are scored; earlier
    sessions, labelled by whether they hold a purchase, train a logistic regression over
    their browsing behaviour. Returns ``user_session``, ``user_id``, ``session_start``,
    ``purchase_probability`` and the observed ``purchased`` flag.
    """
    split = datetime.combine(as_of - timedelta(days=recent_days), time(0), tzinfo=timezone.utc)
    end = datetime.combine(as_of, time(0), tzinfo=timezone.utc)
    sessions = _propensity_inputs(session_features(events).checkpoint()).where(F.col("session_start").isNotNull()).checkpoint()
    train = sessions.where(F.col("session_start") < F.lit(split))
    recent = sessions.where((F.col("session_start") >= F.lit(split)) & (F.col("session_start") < F.lit(end)))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=_PROPENSITY_INPUTS, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="purchased", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    return recent.select(
        "user_session",
        "user_id",
        "session_start",
        _logistic_score(model).alias("purchase_probability"),
        F.col("purchased").cast("boolean").alias("purchased"),
    )


def _logistic_score(model) -> F.Column:
    """The fitted pipeline's purchase probability as a column expression.

    The scaler's means and deviations and the regression's weights are a few numbers per
    input, so scoring becomes plain arithmetic in generated code, with no model object
    shipped to the tasks.
    """
    scaler, regression = model.stages[1], model.stages[2]
    means, stds = scaler.mean.toArray(), scaler.std.toArray()
    weights = regression.coefficients.toArray()
    logit = F.lit(float(regression.intercept))
    for name, mean, std, weight in zip(_PROPENSITY_INPUTS, means, stds, weights):
        if std > 0:
            logit = logit + F.lit(float(weight / std)) * (F.col(name) - F.lit(float(mean)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))


# Recommendations ------------------------------------------------------------------------

# Implicit feedback weight of each event type.
FEEDBACK_WEIGHTS = {"view": 1.0, "cart": 3.0, "remove_from_cart": 0.0, "purchase": 5.0}


def implicit_feedback(events: DataFrame, times: str | None = None) -> DataFrame:
    """(user_id, product_id, strength): weighted view, cart and purchase counts.

    ``times`` names a column that says how many events a row stands for.
    """
    weight = F.lit(0.0)
    for event_type, w in FEEDBACK_WEIGHTS.items():
        weight = F.when(_is(event_type), F.lit(w)).otherwise(weight)
    return (
        events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .agg(F.sum(weight if times is None else weight * F.col(times)).alias("strength"))
        .where(F.col("strength") > 0)
    )


# Events after which a user's own mix of categories weighs as much as everybody's.
PRIOR_EVENTS = 50.0


def recommend_products(events: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products per user, by popularity and the user's taste in categories.

    Candidates are the ``k`` most popular products of all and of each main category that
    the user's feedback touches, so their number doesn't grow with the catalogue. A
    product's score is its popularity, times how much more often than others the user picks
    its category. Returns ``user_id``, ``rank`` (1 is the best), ``product_id`` and ``score``.
    """
    category = F.coalesce(category_levels(F.col("category_code"))[0], F.lit(""))
    kinds = events.where(F.col("product_id").isNotNull()).groupBy("user_id", "product_id", "event_type", category.alias("category"))
    counts = kinds.agg(F.count(F.lit(1)).alias("n")).checkpoint()
    feedback = implicit_feedback(counts, "n")
    # The most frequent category, of equally frequent ones the first.
    categories = counts.groupBy("product_id", "category").agg(F.sum("n").alias("n")).groupBy("product_id").agg(
        F.min_by("category", F.struct(-F.col("n"), "category")).alias("category")
    )
    products = (
        feedback.groupBy("product_id").agg(F.sum("strength").alias("popularity")).join(categories, "product_id").checkpoint()
    )
    best_first = [F.col("popularity").desc(), F.col("product_id")]
    # At most k rows.
    overall = products.orderBy(*best_first).limit(k).collect()
    if not overall:
        return events.sparkSession.createDataFrame([], "user_id long, rank int, product_id long, score double")
    shares = products.groupBy("category").agg(F.sum("popularity").alias("weight"))
    total = products.agg(F.sum("popularity")).first()[0]
    # The best products of all are also among the best of their categories.
    best = (
        products.withColumn("n", F.row_number().over(Window.partitionBy("category").orderBy(*best_first)))
        .where(F.col("n") <= k)
        .join(shares, "category")
        .select("category", "product_id", "popularity", "weight", F.col("product_id").isin([r.product_id for r in overall]).alias("overall"))
    )

    tastes = feedback.join(products.select("product_id", "category"), "product_id").groupBy("user_id", "category").agg(
        F.sum("strength").alias("taste")
    ).checkpoint()
    # Each taste brings up to k candidates. With a user's tastes in one row, they are ranked where they are made.
    users = dealt_by(tastes, k * tastes.count(), "user_id").groupBy("user_id").agg(
        F.sum("taste").alias("all_taste"), F.map_from_entries(F.collect_list(F.struct("category", "taste"))).alias("tastes")
    )
    touched = F.array_union(F.map_keys("tastes"), F.array(*[F.lit(c) for c in sorted({r.category for r in overall})]))
    candidates = (
        users.select("user_id", "all_taste", "tastes", F.explode(touched).alias("category"))
        .withColumn("taste", F.try_element_at("tastes", F.col("category")))
        .join(F.broadcast(best), "category")  # k rows per main category
        .where(F.col("taste").isNotNull() | F.col("overall"))
    )
    share = F.col("weight") / F.lit(total)
    lift = (F.coalesce("taste", F.lit(0.0)) + F.lit(PRIOR_EVENTS) * share) / (F.col("all_taste") + F.lit(PRIOR_EVENTS)) / share
    scored = candidates.select("user_id", "product_id", (F.col("popularity") * lift).alias("score"))
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "product_id", "score")
