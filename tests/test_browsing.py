"""Paths, ranks and attribution against plain Python versions over whole small tables."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventloom.plans import reports
from eventloom.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def market(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, read_table(spark, folder, "market_events").collect()


def test_ranks_solve_their_equations(spark, market):
    folder, rows = market
    views = {(r.user_session, r.event_time, r.product_id) for r in rows if r.event_type == "view"}
    views = sorted(v for v in views if None not in v)
    products = sorted({v[2] for v in views})
    at = {p: i for i, p in enumerate(products)}
    links = np.zeros((len(at), len(at)))
    for one, two in zip(views, views[1:]):
        if one[0] == two[0] and one[2] != two[2]:
            links[at[one[2]], at[two[2]]] += 1
    totals = links.sum(1)
    shares = np.where(totals[:, None] > 0, links / np.maximum(totals, 1)[:, None], 1 / len(at))
    exact = np.linalg.solve(np.eye(len(at)) - 0.85 * shares.T, np.full(len(at), 0.15 / len(at)))
    found = {r.product_id: r.rank for r in reports.next_view_rank(spark, folder).collect()}
    assert list(found) and sorted(found) == products
    assert np.allclose([found[p] for p in products], exact, rtol=1e-3, atol=0)




def test_removed_categories_lose_their_purchases(spark, market):
    folder, rows = market
    found = {r.main_category: (r.journeys, r.removal_effect) for r in reports.category_attribution(spark, folder).collect()}
    levels = {r.category_code: r.main_category for r in read_levels(spark, folder)}
    users = defaultdict(list)
    for r in rows:
        if r.event_type in ("view", "purchase") and r.user_id is not None and r.event_time is not None:
            category = levels[r.category_code]
            users[r.user_id].append((r.event_time, r.event_type == "purchase", category is not None, (category or "").encode(), category))
    steps, journeys = Counter(), Counter()
    for own in users.values():
        path = []
        for _, bought, *_, category in [*sorted(own, key=lambda x: x[:4]), (None, None, None)]:
            if bought is False:
                path.append(("view", category))
            elif path:
                full = ["start", *path, "bought" if bought else "nothing"]
                steps.update(zip(full, full[1:]))
                journeys.update(c for _, c in set(path))
                path = []
    states = list({a for a, _ in steps})
    at = {s: i for i, s in enumerate(states)}

    def chance(without=None):
        matrix, buys = np.zeros((len(at), len(at))), np.zeros(len(at))
        for (a, b), n in steps.items():
            if b in at and b != without:
                matrix[at[a], at[b]] = n
            elif b == "bought":
                buys[at[a]] = n
        totals = np.array([sum(n for (a, _), n in steps.items() if a == s) for s in states])
        return np.linalg.solve(np.eye(len(at)) - matrix / totals[:, None], buys / totals)[at["start"]]

    whole = chance()
    assert set(found) == set(journeys)
    for category, n in journeys.items():
        assert found[category] == (n, pytest.approx(1 - chance(("view", category)) / whole, abs=1e-9))


def read_levels(spark, folder):
    from eventloom.operators.transforms import category_split

    return category_split(read_table(spark, folder, "market_events").select("category_code").distinct()).collect()


def test_paths_equal_a_search_from_path_to_path(spark, market):
    folder, rows = market
    sessions = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if r.event_type is not None and r.user_session is not None and r.event_time is not None and r.category_code:
            sessions[r.user_session][r.event_time].add(f"{r.event_type} {r.category_code.split('.')[0]}")
    sequences = [[steps for _, steps in sorted(own.items())] for own in sessions.values()]
    least, expected = 0.01 * len(sequences), {}

    def extend(path, ends):  # ends: session and the earliest instant at which it has followed the path
        longer = defaultdict(dict)
        for i, end in ends.items():
            for at in range(end + 1, len(sequences[i])):
                for step in sequences[i][at]:
                    if not path or step != path[-1]:
                        longer[step].setdefault(i, at)
        for step, own in longer.items():
            if len(own) >= least:
                if path:
                    expected[(*path, step)] = len(own)
                extend((*path, step), own)

    extend((), dict.fromkeys(range(len(sequences)), -1))
    found = reports.frequent_session_paths(spark, folder).collect()
    assert {tuple(r.path): r.sessions for r in found} == expected and len(found) == len(expected)
    assert all(r.support == pytest.approx(r.sessions / len(sequences)) for r in found)
