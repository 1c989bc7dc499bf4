"""Test the graph algorithms against in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests.odd_tables import generate_edge_case_rows
from tests.support import alert, row_multiset, event
from tillwatch.graph import communities
from tillwatch.operators.pairs import get_user_item_pairs
from tillwatch.operators.staging import Staged
from tillwatch.plans import graphs
from tillwatch.schema import ORDER

DEVICE_EDGES_SQL = """
SELECT DISTINCT user_id, device_id FROM behavior_log WHERE user_id <> '' AND device_id <> ''"""
ORDER_EDGES_SQL = """
SELECT DISTINCT user_id, item_id FROM behavior_log
WHERE event_type = 'submit_order' AND user_id <> '' AND item_id <> ''"""


def build_device_graph(tables) -> tuple[dict, dict, set]:
    """Return devices by user, users by device, and the blacklisted users in the graph."""
    devices = defaultdict(set)
    users = defaultdict(set)
    for user, device in tables.rows(DEVICE_EDGES_SQL):
        devices[user].add(device)
        users[device].add(user)
    blacklisted = {user for (user,) in tables.rows("SELECT user_id FROM alert_history")}
    return devices, users, blacklisted & set(devices)


def reference_distances(tables) -> list[tuple]:
    devices, users, blacklisted = build_device_graph(tables)
    distances = defaultdict(list)
    for source in blacklisted:
        visited, frontier, hops = set(), {source}, 0
        while frontier:
            for user in frontier:
                distances[user].append((hops, source))
            visited |= frontier
            frontier = {
                neighbour
                for user in frontier
                for d in devices[user]
                for neighbour in users[d]
            } - visited
            hops += 1
    return [(user, *min(candidates)) for user, candidates in distances.items()]


def chain(prefix: str, length: int) -> list[dict]:
    return [
        event(f"{prefix}{n}", device_id=f"{prefix}{n + offset}")
        for n in range(length)
        for offset in (0, 1)
    ]


def test_long_chain_forms_single_ring(make_tables):
    tables = make_tables(behavior_log=chain("a", 200), alert_history=[alert("a7")])
    rings = tables.run(graphs.account_rings)
    assert row_multiset(rings) == row_multiset(
        (f"a{n}", "a0", 200, 201, 1) for n in range(200)
    )


def test_blacklist_distance_matches_reference(sample):
    assert row_multiset(sample.run(graphs.blacklist_distance)) == row_multiset(
        reference_distances(sample)
    )


def test_blacklist_distance_handles_long_chains_hubs_and_cycles(make_tables):
    hub_events = [event(f"guest{n}", device_id="large4") for n in range(100)]
    cycle_events = [*chain("circle", 30), event("circle0", device_id="circle30")]
    tables = make_tables(
        behavior_log=chain("a", 2001)
        + chain("unreached", 3)
        + chain("large", 5)
        + hub_events
        + cycle_events,
        alert_history=[
            alert(user) for user in ("a2000", "a0", "large0", "circle7", "closed")
        ],
    )
    actual = row_multiset(tables.run(graphs.blacklist_distance))
    assert actual == row_multiset(reference_distances(tables))
    assert ("a1000", 1000, "a0") in actual


def test_risk_propagation_matches_damped_mean_reference(odd):
    devices, users, blacklisted = build_device_graph(odd)
    scores = {user: float(user in blacklisted) for user in devices}
    for _ in range(10):
        device_means = {
            device: fmean(scores[user] for user in users[device]) for device in users
        }
        for user in scores.keys() - blacklisted:
            scores[user] = 0.85 * fmean(
                device_means[device] for device in devices[user]
            )
    actual = odd.run(graphs.risk_propagation).collect()
    assert {row.user_id: row.risk_score for row in actual} == pytest.approx(
        scores, rel=1e-9, abs=0
    )
    assert {row.user_id for row in actual if row.listed} == blacklisted


def reference_k_core(tables) -> list[tuple]:
    edges = [
        (("user", user), ("item", item)) for user, item in tables.rows(ORDER_EDGES_SQL)
    ]
    initial_degrees = degrees = Counter(node for edge in edges for node in edge)
    while min(degrees.values()) < 4:
        edges = [edge for edge in edges if all(degrees[node] >= 4 for node in edge)]
        degrees = Counter(node for edge in edges for node in edge)
    return [(*node, degree, initial_degrees[node]) for node, degree in degrees.items()]


def test_k_core_matches_reference(sample):
    assert row_multiset(sample.run(graphs.dense_order_core)) == row_multiset(
        reference_k_core(sample)
    )


def test_k_core_prunes_open_lattice_and_keeps_cyclic_lattice(make_tables):
    lattice_events = [
        event(f"{prefix}{n}", kind=ORDER, item=f"{prefix}{(n + offset) % num_items}")
        for prefix, num_items in (("open", 1000), ("closed", 200))
        for n in range(200)
        for offset in range(4)
    ]
    tables = make_tables(
        behavior_log=lattice_events + generate_edge_case_rows(seed=2)["behavior_log"]
    )
    assert row_multiset(tables.run(graphs.dense_order_core)) == row_multiset(
        reference_k_core(tables)
    )


def test_shared_bestseller_does_not_merge_communities(make_tables):
    rng = random.Random(0)
    log = [
        event(f"{group}{n}", kind=ORDER, item=item)
        for group in "abc"
        for n in range(8)
        for item in [
            "bestseller",
            *(f"{group}_deal{k}" for k in rng.sample(range(6), 5)),
        ]
    ]
    log += [
        event("loner", kind=ORDER, item="rare"),
        event(None, kind=ORDER),
        event("browser"),
    ]
    alerts = [alert(user) for user in ("b1", "b2", "b3", "b4", "c5", "closed")]
    actual = make_tables(behavior_log=log, alert_history=alerts).run(
        graphs.buyer_communities
    )
    share_and_rank = {"b": (0.5, 1), "c": (0.125, 2), "a": (0.0, 3)}
    expected = [
        (f"{g}{n}", f"{g}0", 8, *stats)
        for g, stats in share_and_rank.items()
        for n in range(8)
    ]
    columns = ("user_id", "community_id", "members", "listed_share", "place")
    assert row_multiset(actual.select(*columns)) == row_multiset(
        [*expected, ("loner", "loner", 1, 0.0, 4)]
    )


def test_fraud_groups_rank_highest_and_label_propagation_converges(make_tables):
    rng = random.Random(1)
    catalogue = [f"sku{n}" for n in range(400)]
    popularity = [1 / (n + 1) for n in range(400)]
    baskets = {
        f"shopper{n}": rng.choices(catalogue, popularity, k=4) for n in range(600)
    }
    for group, start in {"a": 100, "b": 200, "c": 300}.items():
        for n in range(10):
            baskets[f"gang_{group}{n}"] = [
                "sku0",
                *rng.sample(catalogue[start : start + 6], 5),
            ]
    log = [
        event(user, kind=ORDER, item=item) for user in baskets for item in baskets[user]
    ]
    blacklisted = [f"gang_{group}{n}" for group in "abc" for n in range(6)] + [
        "shopper1",
        "shopper2",
    ]
    tables = make_tables(behavior_log=log, alert_history=list(map(alert, blacklisted)))

    actual = tables.run(graphs.buyer_communities).toPandas()
    fraud_users = actual[actual.user_id.str.startswith("gang")]
    assert sorted(
        fraud_users.groupby(fraud_users.user_id.str[:6]).place.agg(set), key=min
    ) == [{1}, {2}, {3}]
    assert fraud_users.members.max() <= 15
    assert actual.members.max() < len(baskets) / 5

    edges = communities.build_shared_item_edges(
        Staged(get_user_item_pairs(tables.read("behavior_log")))
    )
    initial_labels = edges.rows.selectExpr(
        "user_id", "xxhash64(user_id) as label"
    ).distinct()
    converged_labels = communities.propagate_labels(edges, initial_labels, 25)
    assert row_multiset(
        communities.propagate_labels(edges, converged_labels, 25)
    ) == row_multiset(converged_labels)
