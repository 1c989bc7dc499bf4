"""Tests that sketches and probabilistic filters stay within their error bounds."""

import pytest
from pyspark.sql import functions as F

from tests.support import event, list_data_files
from tillwatch.operators import sketches
from tillwatch.plans import estimates, estimates_sql, streams, streams_sql


@pytest.fixture(params=["odd", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)


def pair_estimates_with_exact(
    tables, query, sql: str, num_key_columns: int
) -> list[tuple[tuple, tuple]]:
    """Return (estimated, exact) values per key, asserting that both results have the same keys."""
    estimated_rows, exact_rows = (
        sorted((row[:num_key_columns], row[num_key_columns:]) for row in rows)
        for rows in (tables.run(query).collect(), tables.rows(sql))
    )
    assert [key for key, _ in estimated_rows] == [key for key, _ in exact_rows]
    return [
        (estimate, exact)
        for (_, estimate), (_, exact) in zip(estimated_rows, exact_rows, strict=True)
    ]


def test_approx_distinct_ips_per_user(tables):
    pairs = pair_estimates_with_exact(
        tables, estimates.approx_user_ip_counts, estimates_sql.EXACT_ADDRESS_COUNTS, 2
    )
    for (action_count, estimate), (exact_action_count, exact_ip_count) in pairs:
        assert action_count == exact_action_count
        assert estimate == pytest.approx(exact_ip_count, rel=0.05)


def test_approx_distinct_ips_at_high_cardinality(make_log):
    log_df = make_log(
        [event("a", item=str(n), ip_address=str(n)) for n in range(50_000)]
    )
    estimate = sketches.estimate_profiles(log_df).first().unique_ip_estimate
    assert estimate == pytest.approx(50_000, rel=0.03)


def test_approx_active_ids_per_day_week_and_overall(tables):
    pairs = pair_estimates_with_exact(
        tables, estimates.approx_active_users, estimates_sql.EXACT_ACTIVE_IDS, 2
    )
    for estimated, exact in pairs:
        assert estimated == pytest.approx(exact, rel=0.05)


def test_streaming_approx_visitor_counts(odd):
    pairs = pair_estimates_with_exact(
        odd, streams.stream_approx_visitors, streams_sql.EXACT_VISITORS, 1
    )
    for (event_count, estimate), (exact_event_count, exact_visitor_count) in pairs:
        assert event_count == exact_event_count
        assert estimate == pytest.approx(exact_visitor_count, rel=0.05)


def assert_heavy_hitters_found(tables) -> None:
    reported = {
        row[:2]: row[2:] for row in tables.run(estimates.heavy_hitters).collect()
    }
    for kind, value, exact_count, total in tables.rows(
        estimates_sql.EXACT_VALUE_COUNTS
    ):
        if (kind, value) in reported:
            assert exact_count >= 0.001 * total
            assert reported.pop((kind, value)) == (
                pytest.approx(exact_count, abs=0.001 * total),
                total,
            )
        else:
            assert exact_count < 0.002 * total
    assert not reported


def test_heavy_hitters(tables):
    assert_heavy_hitters_found(tables)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(make_tables):
    users = (f"heavy{n % 4000}" if n % 500 == 0 else f"u{n}" for n in range(80_000))
    events = (
        [event("early")] * 170 + [event(user) for user in users] + [event("late")] * 70
    )
    assert_heavy_hitters_found(make_tables(behavior_log=events))


def test_blacklist_filter_has_no_false_negatives(tables):
    pairs = pair_estimates_with_exact(
        tables, estimates.blacklist_filter, estimates_sql.EXACT_LISTING, 1
    )
    for (row_count, maybe_listed_count), (exact_row_count, exact_listed_count) in pairs:
        assert row_count == exact_row_count
        assert maybe_listed_count >= exact_listed_count


def test_large_blacklist_filter_is_compact_with_low_false_positive_rate(spark, folder):
    users_df = spark.range(100_000).select(F.col("id").cast("string").alias("user_id"))
    is_listed = F.col("user_id").cast("int") < 30_000
    filter_blocks_df = sketches.blacklist_filter(users_df.filter(is_listed))
    filter_blocks_df.write.parquet(folder.uri)
    assert (
        sum(path.stat().st_size for path in list_data_files(folder.uri)) <= 4 * 30_000
    )
    flagged_df = sketches.screen_users(users_df, filter_blocks_df).filter(
        "maybe_listed"
    )
    counts = dict(flagged_df.groupBy(is_listed).count().collect())
    assert counts[True] == 30_000
    assert counts.get(False, 0) <= 0.002 * 70_000
