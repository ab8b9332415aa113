"""Where browsing leads: frequent paths of sessions, product ranks and categories that sell."""

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.categories import category_levels
from eventloom.operators.sequence import with_previous, with_running_count

# Chance that a shopper follows a link instead of starting anywhere.
FOLLOWS = 0.85
# Steps of the rank between two checkpoints, and the relative change that ends it.
STEPS_AT_ONCE, SMALLEST_CHANGE = 4, 1e-5


def next_view_rank(events: DataFrame) -> DataFrame:
    """``product_id`` and ``rank``: where a shopper ends up who follows the links between views.

    A view directly followed by one of another product in its session is a link. Products
    without links pass their rank to all products. That part and the random starts are the
    same for every product, so they only scale the result and the ranks are scaled at the end.
    """
    views = events.where(F.col("event_type") == "view").select("user_session", "event_time", "product_id").dropna().distinct()
    steps = with_previous(views, ["user_session"], "event_time", ["product_id"], ["product_id"])
    links = steps.where("prev_product_id != product_id").groupBy(F.col("prev_product_id").alias("source"), "product_id").agg(F.count(F.lit(1)).alias("n"))
    totals = links.groupBy("source").agg(F.sum("n").alias("total"))
    links = links.join(totals, "source").select("source", "product_id", (FOLLOWS * F.col("n") / F.col("total")).alias("share")).checkpoint()
    ranks = views.select("product_id").distinct().withColumn("rank", F.lit(1.0)).checkpoint()
    while True:
        before = ranks
        for _ in range(STEPS_AT_ONCE):
            led = links.join(ranks.withColumnRenamed("product_id", "source"), "source").groupBy("product_id").agg(F.sum(F.col("share") * F.col("rank")).alias("led"))
            last, ranks = ranks, before.select("product_id").join(led, "product_id", "left").select("product_id", (1 + F.coalesce("led", F.lit(0.0))).alias("rank"))
        both = ranks.join(last.withColumnRenamed("rank", "last"), "product_id").checkpoint()
        ranks = both.select("product_id", "rank")
        total, change = both.agg(F.sum("rank"), F.max(F.col("rank") / F.col("last") - 1)).first()
        if change is None or change < SMALLEST_CHANGE:
            return ranks.select("product_id", (F.col("rank") / F.lit(total)).alias("rank"))


def session_paths(events: DataFrame, share: float = 0.01) -> DataFrame:
    """``path``, ``sessions`` and ``support`` of all paths that at least ``share`` of the sessions follow.

    A step is an event type and a main category. A session follows a path when it has the steps
    in this order at increasing times, whatever lies between. Neighbours in a path differ.
    """
    steps = events.where("category_code != ''").dropna(subset=["event_type", "user_session", "event_time"]).select(
        "user_session", "event_time", F.concat_ws(" ", "event_type", F.substring_index("category_code", ".", 1)).alias("step")
    )
    instants = steps.groupBy("user_session", "event_time").agg(F.sort_array(F.collect_set("step")).alias("steps"))
    # A step that repeats without another between adds no path, so only its first instant stays.
    changes = with_previous(instants, ["user_session"], "event_time", [], ["steps"]).where("size(steps) > 1 OR prev_steps IS NULL OR steps != prev_steps")
    sessions = changes.groupBy("user_session").agg(F.sort_array(F.collect_list(F.struct("event_time", "steps"))).alias("s"))
    sequences = sessions.select(F.col("s.steps").alias("sequence")).checkpoint()
    total = sequences.count()
    if not total:
        return sequences.select(F.lit(None).cast("array<string>").alias("path"), F.lit(0).cast("long").alias("sessions"), F.lit(0.0).alias("support")).limit(0)
    # Half a session less than the share, so that rounding can't lose a path that just reaches it.
    mining = PrefixSpan(minSupport=max(0.0, share - 0.5 / total), maxPatternLength=2**31 - 1, sequenceCol="sequence")
    path = F.flatten("sequence")
    differ = F.forall(F.sequence(F.lit(2), F.size("path")), lambda i: F.element_at("path", i) != F.element_at("path", i - 1))
    return (
        mining.findFrequentSequentialPatterns(sequences)
        .where((F.size("sequence") > 1) & F.forall("sequence", lambda steps: F.size(steps) == 1))
        .select(path.alias("path"), F.col("freq").alias("sessions"), (F.col("freq") / F.lit(total)).alias("support"))
        .where(differ & (F.col("sessions") >= F.lit(share) * F.lit(total)))
    )


def category_attribution(events: DataFrame) -> DataFrame:
    """``main_category``, ``journeys`` and ``removal_effect`` of each viewed main category.

    A journey is a shopper's run of views up to a purchase or the last row. The steps between
    categories form an absorbing Markov chain; the removal effect is the part of the chance to
    buy that is lost when every step into the category ends the journey. Only the counts of
    steps between categories reach the driver.
    """
    rows = events.where(F.col("event_type").isin("view", "purchase")).dropna(subset=["user_id", "event_time"]).select(
        "user_id", "event_time", (F.col("event_type") == "purchase").alias("bought"), category_levels(F.col("category_code"))[0].alias("category")
    )
    order = ["bought", "category"]
    seen = with_previous(rows, ["user_id"], "event_time", order, order)
    START, BOUGHT, NOTHING = "start", "bought", "nothing"
    place = lambda kind, name: F.struct(F.lit(kind).alias("kind"), name.alias("name"))
    none = F.lit(None).cast("string")
    begins = F.coalesce(F.col("prev_bought"), F.lit(True))
    steps = seen.where(~(F.col("bought") & begins)).select(
        F.when(begins, place(START, none)).otherwise(place("view", F.col("prev_category"))).alias("source"),
        F.when(F.col("bought"), place(BOUGHT, none)).otherwise(place("view", F.col("category"))).alias("target"),
    )
    last = rows.groupBy("user_id").agg(F.max(F.struct("event_time", *order)).alias("last")).where("NOT last.bought")
    ends = last.select(place("view", F.col("last.category")).alias("source"), place(NOTHING, none).alias("target"))
    counted = steps.unionByName(ends).groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")).collect()

    categories = sorted({r.target.name for r in counted if r.target.kind == "view"}, key=lambda c: (c is not None, c or ""))
    at = {("view", c): i for i, c in enumerate(categories)} | {(START, None): len(categories)}
    chances, buys = np.zeros((len(at), len(at))), np.zeros(len(at))
    totals = np.zeros(len(at))
    for source, target, n in counted:
        i = at[tuple(source)]
        totals[i] += n
        if target.kind == "view":
            chances[i, at[tuple(target)]] += n
        elif target.kind == BOUGHT:
            buys[i] += n
    totals = np.maximum(totals, 1)
    visits = np.linalg.inv(np.eye(len(at)) - chances / totals[:, None])
    buying = visits @ (buys / totals)
    # The chance to come by a category at all, times the chance to buy from there on.
    lost = visits[-1] / visits.diagonal() * buying
    effects = [(c, float(lost[i] / buying[-1]) if buying[-1] > 0 else None) for i, c in enumerate(categories)]

    numbered = with_running_count(rows, ["user_id"], "event_time", order, "bought", "journey")
    journeys = numbered.where("NOT bought").select("user_id", "journey", "category").distinct().groupBy("category").agg(F.count(F.lit(1)).alias("journeys"))
    effect = events.sparkSession.createDataFrame(effects, "main_category string, removal_effect double")
    return effect.join(journeys, F.col("main_category").eqNullSafe(F.col("category"))).select("main_category", "journeys", "removal_effect")
