"""Test the raw table, nightly batch and compaction. The malformed lines are synthetic."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    as_json,
    row_multiset,
    make_clicks,
    event,
    list_data_files,
)
from tillwatch.jobs import layers
from tillwatch.jobs.compaction import compact_days, file_inventory
from tillwatch.jobs.nightly import DayReport, NightlyBatch
from tillwatch.operators.bursts import BurstRule
from tillwatch.operators.dashboard import to_serving_format
from tillwatch.schema import BURST_RISK
from tillwatch.sources.raw_table import MissingDayError, RawTable
from tillwatch.sources.serving import ParquetServingTable
from tillwatch.sources.warehouse import Warehouse

EVENTS = [
    as_json(row)
    for row in make_clicks("bot", 0, 0, 0, 0, 1) * 2 + [event("顾客"), event(None)]
]
BAD_LINES = ["", '{"user_id":"cut', "[]"]
FULL_DAY_REPORT = DayReport(DAY_1, "done", 12, 3, 6, 2, 1, 1)


def land(raw: RawTable, day: str, lines: list[str]) -> None:
    """Write each line to its own file in the day's partition directory."""
    partition_dir = Path(raw.day_folder(day).uri)
    partition_dir.mkdir(parents=True, exist_ok=True)
    for n, line in enumerate(lines, len(list(partition_dir.iterdir()))):
        (partition_dir / f"events-{n}.log").write_text(f"{line}\n", encoding="utf-8")


@pytest.fixture
def raw(folder):
    table = RawTable(folder / "it's landed", "shop.raw_events")
    land(table, DAY_1, EVENTS + BAD_LINES)
    table.declare()
    yield table
    table.drop()


@pytest.fixture
def batch(raw, folder):
    return NightlyBatch(
        raw, Warehouse(folder / "tables"), ParquetServingTable(folder / "served")
    )


def test_redefining_raw_table_does_not_lose_or_duplicate_rows(raw):
    land(raw, DAY_2, EVENTS[:1])
    raw.register([DAY_1, DAY_2])
    raw.redefine([DAY_1])
    raw.register([DAY_1])
    assert row_multiset(raw.events([DAY_1, DAY_2]).select("dt")) == {
        (DAY_1,): len(EVENTS)
    }
    with pytest.raises(MissingDayError, match=DAY_3):
        raw.register([DAY_3])


def test_raw_table_rejects_conflicting_location_and_invalid_name(raw, folder):
    with pytest.raises(ValueError, match="another folder"):
        RawTable(folder / "elsewhere", raw.name).declare()
    with pytest.raises(ValueError, match="database.table"):
        RawTable(folder, "events; DROP TABLE alerts")


def test_rerun_ingests_new_files_without_duplicating_alerts(batch):
    assert batch.run(DAY_1) == FULL_DAY_REPORT
    assert row_multiset(batch.warehouse.quarantine.read()) == row_multiset(
        (line, DAY_1) for line in BAD_LINES
    )
    land(batch.raw, DAY_1, [as_json(event("latecomer"))])
    assert batch.run(DAY_1) == DayReport(DAY_1, "done", 13, 3, 7, 3, 1, 1)
    assert row_multiset(batch.serving.read().drop("check_time")) == row_multiset(
        [("bot", BURST_RISK, DAY_1)]
    )


def test_all_rules_mode_uses_ip_addresses_dropped_by_deduplication(batch):
    land(batch.raw, DAY_1, [as_json(event("顾客", ip_address="10.2.0.1"))])
    NightlyBatch(batch.raw, batch.warehouse, batch.serving, all_rules=True).run(DAY_1)
    exported_alerts = batch.serving.read().select("user_id", "risk_type")
    assert row_multiset(exported_alerts) == row_multiset(
        [("bot", BURST_RISK), ("顾客", "ip_switch")]
    )


def test_raw_lines_are_read_lazily_and_only_once(batch, monkeypatch):
    lines_spy = Mock(wraps=batch.raw.lines)
    monkeypatch.setattr(batch.raw, "lines", lines_spy)
    batch = NightlyBatch(batch.raw, batch.warehouse, batch.serving, all_rules=True)
    batch.run(DAY_1, stop_before="export")
    assert batch.run(DAY_1, resume=True) == FULL_DAY_REPORT
    lines_spy.assert_called_once_with([DAY_1])


def test_missing_partition_fails_before_any_write(batch):
    with pytest.raises(MissingDayError):
        batch.run(DAY_2)
    assert batch.run_days([DAY_2]) == [DayReport(DAY_2, "missing")]
    assert not batch.warehouse.folder.exists()


def test_batch_succeeds_for_days_without_valid_events(batch):
    land(batch.raw, DAY_2, BAD_LINES)
    land(batch.raw, DAY_3, ["{}"])
    assert batch.run_days([DAY_2, DAY_3]) == [
        DayReport(DAY_2, "done", 0, 3, 0, 0, 0, 0),
        DayReport(DAY_3, "done", 1, 0, 0, 0, 0, 0),
    ]


def test_batch_stops_on_failure_and_resumes_from_failed_step(batch, monkeypatch):
    def raise_os_error(*_):
        raise OSError("disk on fire")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk on fire"):
        patch.setattr(layers, "profile_days", raise_os_error)
        batch.run(DAY_1)
    assert not batch.warehouse.alerts.days()
    clean_files = list_data_files(batch.warehouse.clean.folder.uri)
    assert batch.run(DAY_1, resume=True) == FULL_DAY_REPORT
    assert list_data_files(batch.warehouse.clean.folder.uri) == clean_files


def test_rescoring_with_higher_threshold_removes_stale_alerts(folder, make_log):
    warehouse, days = Warehouse(folder), [DAY_1]
    assert layers.clean_days(
        make_log(make_clicks("bot", *[0] * 5) * 2), warehouse.clean, days
    ) == (10, 5)
    layers.score_days(
        warehouse.clean, warehouse.alerts, days, check_time=datetime(2025, 3, 2, 1, 30)
    )
    expected = [("bot", BURST_RISK, "2025-03-02 01:30:00", DAY_1)]
    assert row_multiset(to_serving_format(warehouse.alerts.read())) == row_multiset(
        expected
    )
    assert (
        layers.score_days(
            warehouse.clean, warehouse.alerts, days, BurstRule(min_actions=6)
        )
        == 0
    )
    assert warehouse.alerts.read().count() == 0


def test_compaction_preserves_lines_and_source_files(raw, folder):
    land(raw, DAY_2, [""])
    days = [DAY_1, DAY_2]
    source_files = set(Path(raw.folder.uri).rglob("*.log"))
    expected = row_multiset(
        [*((line, DAY_1) for line in EVENTS + BAD_LINES), ("", DAY_2)]
    )
    for target_bytes in (600, 2**20):
        compact_days(raw, folder / "compacted", days, target_bytes)
        assert row_multiset(raw.lines(days)) == expected
        for partition in file_inventory(raw, days).collect():
            assert partition.files <= partition.text_bytes // target_bytes + 1
    assert set(Path(raw.folder.uri).rglob("*.log")) == source_files


def test_late_file_is_read_alongside_compacted_file(raw, batch, folder):
    compact_days(raw, folder / "compacted", [DAY_1])
    land(raw, DAY_1, [as_json(event("late"))])
    raw.drop()
    assert batch.run(DAY_1).raw_rows == len(EVENTS) + 1
    assert file_inventory(raw, [DAY_1]).first().files == 2
    assert folder.spark.table(raw.name).count() == len(EVENTS) + 1


def test_exported_row_count_comes_from_serving_table(batch):
    batch.run(DAY_1)
    high_threshold_batch = NightlyBatch(
        batch.raw, batch.warehouse, batch.serving, BurstRule(min_actions=6)
    )
    report = high_threshold_batch.run(DAY_1)
    assert (report.alert_rows, report.exported_rows) == (0, 1)


def test_days_with_only_null_users_are_read_but_produce_no_clean_rows(folder, make_log):
    log = make_log([event(None), event(None), event(None, dt=DAY_2)])
    assert layers.clean_days(log, Warehouse(folder).clean, [DAY_1, DAY_2]) == (3, 0)
