"""Test the pair searches on dense data, where even a user's rarest item has many other buyers."""

import random

import pytest

from tests.support import event
from tillwatch.operators import overlaps, pairs
from tillwatch.plans import graphs, graphs_sql
from tillwatch.schema import ORDER


@pytest.fixture
def candidates(monkeypatch) -> list[int]:
    """Record the number of candidate pairs generated by each search."""
    counts = []

    def spy_candidate_pairs(*args):
        pairs_df = overlaps.candidate_pairs(*args)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(pairs, "candidate_pairs", spy_candidate_pairs)
    return counts


def make_flash_sale_events(
    num_buyers: int, num_offers: int, basket_sizes: list[int]
) -> list[dict]:
    """Generate 15 minutes of order events in which all buyers choose from the same offers."""
    rng = random.Random(0)
    return [
        event(f"u{buyer}", rng.randrange(900), ORDER, f"offer{offer}")
        for buyer in range(num_buyers)
        for offer in rng.choices(
            range(num_offers), k=basket_sizes[buyer % len(basket_sizes)]
        )
    ]


def test_lockstep_pairs_in_flash_sale(make_tables, candidates):
    tables = make_tables(
        behavior_log=make_flash_sale_events(1500, 5, [3, 4, 5] * 100 + [30])
    )
    actual = tables.run(graphs.lockstep_order_pairs)
    tables.assert_equal(actual, graphs_sql.LOCKSTEP_PAIRS)
    assert candidates[0] < 5 * len(tables.rows(graphs_sql.LOCKSTEP_PAIRS))


def test_similar_buyers_in_flash_sale(make_tables, candidates):
    tables = make_tables(
        behavior_log=make_flash_sale_events(2000, 30, [5, 5, 6, 7] * 50 + [40])
    )
    tables.assert_equal(tables.run(graphs.similar_buyers), graphs_sql.SIMILAR_BUYERS)
    assert candidates[0] < 50 * 2000


def test_lockstep_returns_all_pairs_for_users_with_identical_orders(make_tables):
    orders = [
        event(f"u{n}", 0, ORDER, f"offer{item}") for n in range(40) for item in range(5)
    ]
    tables = make_tables(behavior_log=orders)
    assert tables.run(graphs.lockstep_order_pairs).count() == 40 * 39 // 2
