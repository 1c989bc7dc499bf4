"""Test that merges are idempotent, order-independent and rewrite only affected data."""

import pytest

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    alert,
    row_multiset,
    event,
    list_data_files,
)
from tillwatch.functions.times import DAY
from tillwatch.jobs.layers import clean_days
from tillwatch.jobs.merges import (
    Blacklist,
    LifetimeProfiles,
    RingTable,
    merge_late_events,
)
from tillwatch.operators.cleaning import clean_events
from tillwatch.sources.batch_table import BatchTable
from tillwatch.sources.warehouse import Warehouse


def test_late_events_rewrite_only_changed_partitions(folder, make_log):
    on_time = [event("a", item=None), event("b"), event("c", DAY)]
    late = [
        event("a", kind="login", item=None),
        event("new"),
        event("c", DAY),
        event("d", 2 * DAY),
    ]
    clean_table = Warehouse(folder).clean
    clean_days(make_log(on_time), clean_table, [DAY_1, DAY_2])
    day_2_files = list_data_files(f"{clean_table.folder.uri}/dt={DAY_2}")

    changes = merge_late_events(clean_table, make_log(late)).select(
        "user_id", "merge_action"
    )
    assert row_multiset(changes) == row_multiset(
        [("a", "updated"), ("new", "inserted"), ("d", "inserted")]
    )
    assert row_multiset(clean_table.read()) == row_multiset(
        clean_events(make_log(on_time + late))
    )
    assert list_data_files(f"{clean_table.folder.uri}/dt={DAY_2}") == day_2_files

    merged_files = list_data_files(clean_table.folder.uri)
    assert merge_late_events(clean_table, make_log(late)).count() == 0
    assert list_data_files(clean_table.folder.uri) == merged_files


def test_lifetime_profiles_merge_out_of_order_days_after_failed_write(
    folder, make_log, monkeypatch
):
    def raise_os_error(*_, **__):
        raise OSError("disk on fire")

    day_1_log = make_log([event("a"), event("a", 1, ip_address="10.9.9.9")])
    day_2_log = make_log([event("a", DAY), event("b", DAY, ip_address=None)])
    profiles = LifetimeProfiles(folder)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk on fire"):
        patch.setattr(BatchTable, "write", raise_os_error)
        profiles.merge(day_1_log, [DAY_1])
    assert profiles.merge(day_2_log, [DAY_2]) == [DAY_2]
    assert profiles.merge(day_1_log, [DAY_1, DAY_2]) == [DAY_1]
    assert row_multiset(profiles.read()) == row_multiset(
        [("a", DAY_1, DAY_2, 2, 3, 2), ("b", DAY_2, DAY_2, 1, 1, 0)]
    )


def test_blacklist_merge_deduplicates_alerts(folder, make_tables):
    def make_alerts(*user_days):
        rows = [alert(user, dt=day) for user, day in user_days]
        return make_tables(alert_history=rows).read("alert_history")

    blacklist = Blacklist(folder)
    blacklist.load_history(
        make_alerts(("old", DAY_1), ("back", DAY_1), ("back", DAY_2))
    )
    for _ in range(2):
        blacklist.merge(make_alerts(("back", DAY_2), ("back", DAY_3), ("fresh", DAY_3)))
    assert row_multiset(blacklist.read()) == row_multiset(
        [
            ("old", DAY_1, DAY_1, 1, "dormant"),
            ("back", DAY_1, DAY_3, 3, "repeat"),
            ("fresh", DAY_3, DAY_3, 1, "new"),
        ]
    )


def test_profile_and_blacklist_merges_write_only_affected_users(
    spark, folder, make_log
):
    log = make_log(
        [event("gone"), event("back"), event("back", DAY), event("fresh", DAY)]
    )
    profiles = LifetimeProfiles(folder)
    blacklist = Blacklist(folder / "blacklist")
    profiles.merge(log, [DAY_1])
    blacklist.merge(log.filter(log.dt == DAY_1))
    initial_files = list_data_files(folder.uri)
    profiles.merge(log, [DAY_2])
    blacklist.merge(log.filter(log.dt == DAY_2))
    for table in ("profiles", "blacklist"):
        written_df = spark.read.parquet(
            *map(str, list_data_files((folder / table).uri) - initial_files)
        )
        assert row_multiset(written_df.select("user_id")) == row_multiset(
            [("back",), ("fresh",)]
        )
    assert profiles.read().count() == blacklist.read().count() == 3


def test_rings_merge_incrementally_and_retry_preserves_change_report(
    spark, folder, make_log
):
    edges_by_day = {DAY_1: ["b1", "c1", "d2", "e3"], DAY_2: ["x1", "x2"], DAY_3: ["a2"]}
    log = make_log(
        [
            event(u, device_id=d, dt=day)
            for day, edges in edges_by_day.items()
            for u, d in edges
        ]
    )
    rings = RingTable(folder)
    rings.merge(log, [DAY_1])
    initial_files = list_data_files(folder.uri)
    for new_days in ([DAY_2], []):
        assert rings.merge(log, [DAY_2]) == new_days
        assert row_multiset(rings.changes()) == row_multiset(
            [("d", "d", "b", 4), ("x", None, "b", 4)]
        )
    assert row_multiset(rings.read()) == row_multiset(["bb", "cb", "db", "xb", "ee"])
    written_df = spark.read.parquet(
        *map(str, list_data_files(folder.uri) - initial_files)
    )
    assert initial_files <= list_data_files(folder.uri)
    assert row_multiset(
        written_df.select("user_id", "device_id").dropna(how="all")
    ) == row_multiset([("x", None)])

    rings.merge(log, [DAY_3])
    assert row_multiset(rings.read()) == row_multiset(
        ["aa", "ba", "ca", "da", "xa", "ee"]
    )
