"""Test cleaning and detection rules with handcrafted rows and non-default thresholds."""

import random
from collections import defaultdict
from ipaddress import IPv4Address

import pytest

from tests.support import DAY_1, at, row_multiset, make_clicks, event
from tillwatch.functions.times import DAY, HOUR
from tillwatch.operators import bursts
from tillwatch.operators.activity import sessions
from tillwatch.operators.cleaning import clean_events
from tillwatch.operators.networks import find_network_switch_users
from tillwatch.operators.places import geolocate
from tillwatch.operators.profiles import daily_profiles
from tillwatch.plans.common_sql import USER_EVENTS


def test_deduplication_keeps_smallest_intact_row_per_action(make_log):
    expected_rows = [
        event("a", kind=None, ip_address="9.9.9.9"),
        event("a", item=None),
        event("a", item=""),
        event("a", dt="2025-03-02"),
        event("", event_time="yesterday"),
    ]
    dropped_rows = [
        event(None),
        event("a", kind="login", ip_address=None),
        *expected_rows,
    ]
    clean_df = clean_events(make_log(dropped_rows + expected_rows))
    assert row_multiset(clean_df) == row_multiset(row.values() for row in expected_rows)


def test_cleaning_is_idempotent(odd):
    clean_df = clean_events(odd.read("behavior_log"))
    assert row_multiset(clean_events(clean_df)) == row_multiset(clean_df)


def test_profiles_compare_times_as_strings_and_ignore_null_ips(make_log):
    log = [
        event("a", 5, ip_address=""),
        event("a", event_time="junk"),
        event("b", event_time=None, ip_address=None),
    ]
    expected = [("a", DAY_1, 2, 2, at(5), "junk"), ("b", DAY_1, 1, 0, None, None)]
    assert row_multiset(daily_profiles(make_log(log))) == row_multiset(expected)


def test_burst_requires_five_distinct_actions_within_one_second(make_log):
    log = make_log(
        make_clicks("script", *[7] * 10) * 3
        + make_clicks("on the limit", 0, 0, 0, 0, 1)
        + make_clicks("across the hour", HOUR - 1, HOUR - 1, HOUR, HOUR, HOUR)
        + make_clicks("too slow", 0, 0, 0, 0, 2)
        + make_clicks("too few", 0, 0, 0, 0)
        + make_clicks("resent", 0) * 9
        + make_clicks("across midnight", DAY - 1, DAY - 1, DAY, DAY, DAY)
    )
    flagged_users = bursts.find_burst_users(
        bursts.count_actions_per_second(log)
    ).select("user_id")
    assert row_multiset(flagged_users) == row_multiset(
        [["script"], ["on the limit"], ["across the hour"]]
    )
    midnight_episodes = bursts.build_burst_episodes(log).filter("crosses_midnight")
    assert row_multiset(midnight_episodes) == row_multiset(
        [("across midnight", at(DAY - 1), at(DAY), 5, True)]
    )


@pytest.mark.parametrize(("actions", "seconds"), [(1, 0), (3, 60), (8, 2 * HOUR)])
def test_burst_hits_match_linear_scan_with_custom_thresholds(
    odd, monkeypatch, actions, seconds
):
    monkeypatch.setattr(bursts, "_HITS_PER_CHUNK", 2)
    times_by_user_day = defaultdict(list)
    distinct_sql = "SELECT DISTINCT dt, user_id, t, item_id FROM user_events ORDER BY t"
    for dt, user, time, _ in odd.rows(f"WITH {USER_EVENTS} {distinct_sql}"):
        times_by_user_day[dt, user].append(time)
    expected = [
        (*user_day, row_number, end - start)
        for user_day, times in times_by_user_day.items()
        for row_number, (start, end) in enumerate(
            zip(times, times[actions - 1 :], strict=False), 1
        )
        if end - start <= seconds
    ]
    log = odd.read("behavior_log")
    rule = bursts.BurstRule(actions, seconds)
    assert row_multiset(
        bursts.find_burst_hits(log, rule).drop("start_time", "end_time")
    ) == row_multiset(expected)
    flagged_users = bursts.find_burst_users(bursts.count_actions_per_second(log), rule)
    assert row_multiset(flagged_users.select("dt", "user_id")) == row_multiset(
        {hit[:2] for hit in expected}
    )


def test_burst_rule_rejects_zero_min_actions():
    with pytest.raises(ValueError, match="at least one action"):
        bursts.BurstRule(min_actions=0)


def test_ip_switch_requires_different_network_within_ten_minutes(make_log):
    def make_ip_change_events(user: str, gap_seconds: int, new_ip: str) -> list[dict]:
        return [
            event(user, HOUR - 1),
            event(user, HOUR - 1 + gap_seconds, ip_address=new_ip),
        ]

    log = make_ip_change_events("at once", 0, "10.2.0.1") + make_ip_change_events(
        "in time", 600, "10.2.0.1"
    )
    log += (
        make_ip_change_events("later", 601, "10.2.0.1")
        + make_ip_change_events("next door", 5, "10.1.9.9")
        + make_ip_change_events("v6", 5, "::1")
    )
    expected = [
        (DAY_1, "at once", 2, at(HOUR - 1)),
        (DAY_1, "in time", 1, at(HOUR + 599)),
    ]
    assert row_multiset(find_network_switch_users(make_log(log))) == row_multiset(
        expected
    )


def test_geolocate_selects_narrowest_matching_ip_range(make_tables):
    rng = random.Random(0)
    bounds = [sorted(rng.sample(range(1, 2**32 - 1), 2)) for _ in range(300)]
    ip_ints = {
        bound + offset for pair in bounds for bound in pair for offset in (-1, 0, 1)
    }
    tables = make_tables(
        behavior_log=[
            event("a", ip_address=str(IPv4Address(ip_int))) for ip_int in ip_ints
        ],
        ip_ranges=[
            {"range_id": n, "ip_from": low, "ip_to": high, "city": str(high - low)}
            for n, (low, high) in enumerate(bounds)
        ],
    )
    geolocated_rows = geolocate(
        tables.read("behavior_log"), tables.read("ip_ranges"), ["city"]
    ).collect()
    assert len(geolocated_rows) == len(ip_ints)
    for row in geolocated_rows:
        ip_int = int(IPv4Address(row.ip_address))
        widths = [high - low for low, high in bounds if low <= ip_int <= high]
        assert row.city == (str(min(widths)) if widths else None)


def test_sessions_split_only_when_max_gap_is_exceeded(make_log):
    sessions_df = sessions(make_log(make_clicks("a", 0, 10, 20, 31, 41)), max_gap=10)
    assert row_multiset(sessions_df.select("start_time", "events")) == row_multiset(
        [(at(0), 3), (at(31), 2)]
    )
