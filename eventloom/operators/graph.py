"""Connected components of the product co-view graph.

Two products are linked when one session viewed both. Listing every pair of products of
a session would grow with the square of the session's length, so each session instead
links its products to its smallest product (a star), which yields the same components
with one edge per viewed product. Components are then found by minimum-label
propagation with pointer jumping: every round each node, and the node it is labelled with,
takes the smallest label among its neighbours, then the label of its label. Even long
chains settle in a number of rounds that grows with the logarithm of their length. Each
round is checkpointed to the shared folder so the plan stays one round deep and survives
lost executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def session_star_edges(pairs: DataFrame, group_col: str, node_col: str) -> tuple[DataFrame, DataFrame]:
    """Nodes and undirected edges (``src``, ``dst``) linking each group's nodes to its minimum.

    ``pairs`` holds (group, node) rows; the result links every node of a group to the
    group's smallest node, so nodes sharing a group end up in one component.
    """
    pairs = pairs.select(F.col(group_col).alias("g"), F.col(node_col).alias("node")).distinct()
    hubs = pairs.groupBy("g").agg(F.min("node").alias("hub"))
    star = pairs.join(hubs, "g").where(F.col("node") != F.col("hub")).select(
        F.col("hub").alias("src"), F.col("node").alias("dst")
    )
    edges = star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    nodes = pairs.select("node").distinct()
    return nodes, edges


def connected_components(nodes: DataFrame | None, edges: DataFrame) -> DataFrame:
    """(``node``, ``component``): each node with the smallest node of its component.

    ``edges`` must hold both directions of every link. ``nodes`` may repeat; without it, only
    nodes with an edge are listed. Runs until a round changes no label.
    """
    edges = edges.select("src", "dst").checkpoint()
    # Every node starts with the smallest of itself and its neighbours.
    near = edges.select(F.col("src").alias("node"), F.least("src", "dst").alias("label"))
    if nodes is not None:
        near = near.unionByName(nodes.select("node", F.col("node").alias("label")))
    labels = near.groupBy("node").agg(F.min("label").alias("label")).checkpoint()
    while True:
        offers = (
            edges.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("offer")), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("offer").alias("offer"))
            .join(labels, "node")
            .where("offer < label")
        )
        # The node takes the smaller label, and so does the node it was labelled with.
        taken = offers.select(F.explode(F.array("node", "label")).alias("node"), "offer")
        hooked = (
            labels.join(taken.groupBy("node").agg(F.min("offer").alias("offer")), "node", "left")
            .select("node", F.least("label", "offer").alias("label"), F.col("label").alias("old"))
        )
        parents = hooked.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        jumped = hooked.join(parents, "label").select("node", F.col("parent").alias("label"), "old").checkpoint()
        labels = jumped.select("node", "label")
        if jumped.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")


def coview_components(events: DataFrame) -> DataFrame:
    """Each viewed product with the smallest product id of its co-view component."""
    views = events.where(
        F.coalesce(F.col("event_type") == F.lit("view"), F.lit(False))
        & F.col("user_session").isNotNull()
        & F.col("product_id").isNotNull()
    )
    nodes, edges = session_star_edges(views, "user_session", "product_id")
    components = connected_components(nodes, edges)
    return components.select(F.col("node").alias("product_id"), F.col("component").alias("component_id"))
