"""Co-view components against a union-find over every pair of co-viewed products."""

import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from eventloom.operators.graph import connected_components, coview_components, session_star_edges
from eventloom.plans import reports
from tests.compare import duckdb_rows


def union_find_components(groups):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups.values():
        for m in members:
            parent.setdefault(m, m)
        first = members[0]
        for m in members[1:]:
            a, b = find(first), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {node: find(node) for node in parent}


def expected_components(pairs):
    groups = {}
    for g, node in pairs:
        groups.setdefault(g, []).append(node)
    roots = union_find_components(groups)
    members = {}
    for node, root in roots.items():
        members.setdefault(root, []).append(node)
    return {node: min(members[root]) for node, root in roots.items()}


def test_chain_needs_many_hops(spark):
    # A long chain of sessions, each linking two neighbouring products, plus an isolated
    # product and a repeated link.
    rows = [Row(g=f"s{i}", node=i) for i in range(40)] + [Row(g=f"s{i}", node=i + 1) for i in range(40)]
    rows += [Row(g="alone", node=1000), Row(g="dup", node=3), Row(g="dup", node=4)]
    df = spark.createDataFrame(rows)
    nodes, edges = session_star_edges(df, "g", "node")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == expected_components([(r.g, r.node) for r in rows])


def test_coview_skips_non_views_and_nulls(spark):
    rows = [
        Row(event_type="view", user_session="a", product_id=5),
        Row(event_type="view", user_session="a", product_id=9),
        Row(event_type="cart", user_session="b", product_id=9),
        Row(event_type="cart", user_session="b", product_id=11),
        Row(event_type="view", user_session=None, product_id=11),
        Row(event_type="view", user_session="c", product_id=None),
        Row(event_type="view", user_session="c", product_id=12),
        Row(event_type=None, user_session="c", product_id=5),
    ]
    df = spark.createDataFrame(rows, "event_type string, user_session string, product_id long")
    got = {r.product_id: r.component_id for r in coview_components(df).collect()}
    assert got == {5: 5, 9: 5, 12: 12}


def test_coview_components_on_tables(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    pairs = duckdb_rows(
        tables_dir,
        "SELECT DISTINCT user_session, product_id FROM store_events "
        "WHERE event_type = 'view' AND user_session IS NOT NULL AND product_id IS NOT NULL",
    )
    got = {r.product_id: r.component_id for r in reports.coview_components(spark, tables_dir).collect()}
    assert got == expected_components(pairs)


def test_long_baskets_are_paired_in_chunks(spark):
    from itertools import combinations

    from eventloom.operators import itemsets

    # Two made-up crawler sessions carting the same 700 products (three chunks each), plus
    # small baskets.
    rows = [(s, p) for s in ("crawler", "crawler2") for p in range(700)]
    rows += [(f"s{i}", p) for i in range(20) for p in (3, 5, 600)]
    rows += [("t", 3), ("t", 5), ("u", 5), ("u", 699)]
    df = spark.createDataFrame([("cart", s, p) for s, p in rows], "event_type string, user_session string, product_id long")
    got = {(r.product_a, r.product_b): r.baskets for r in itemsets.frequent_pairs(df, min_baskets=2, min_support=0.0).collect()}
    baskets = {}
    for s, p in rows:
        baskets.setdefault(s, set()).add(p)
    counts = {}
    for items in baskets.values():
        for pair in combinations(sorted(items), 2):
            counts[pair] = counts.get(pair, 0) + 1
    assert got == {pair: n for pair, n in counts.items() if n >= 2}


def test_long_chains_are_one_component(spark):
    import random

    falling = list(range(200, 0, -1))
    shuffled = random.Random(3).sample(range(1000, 1200), 200)
    links = [pair for chain in (falling, shuffled) for pair in zip(chain, chain[1:])]
    edges = spark.createDataFrame(links + [(b, a) for a, b in links], "src long, dst long")
    found = connected_components(edges.select(F.col("src").alias("node")).distinct(), edges)
    assert {(r.node, r.component) for r in found.collect()} == {(n, 1) for n in falling} | {(n, 1000) for n in shuffled}


def test_funnel_keeps_categories_without_steps(spark):
    from eventloom.operators.analytics import conversion_funnel_by_category

    rows = [("toys.cars", "s", "remove_from_cart"), ("home.lamps", "s", "view"), ("home.lamps", "s", "view")]
    events = spark.createDataFrame(rows, "category_code string, user_session string, event_type string")
    found = {tuple(r) for r in conversion_funnel_by_category(events).collect()}
    assert found == {("toys", 0, 0, 0, None), ("home", 1, 0, 0, 0.0)}
