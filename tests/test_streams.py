"""Micro-batch tests for streaming jobs: out-of-order events, restarts and replayed batches.

The malformed payloads are synthetic test data.
"""

import itertools
import json
import shutil
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAY_1,
    as_json,
    at,
    row_multiset,
    make_clicks,
    event,
    timestamp_at,
)
from tillwatch.functions.times import DAY, HOUR
from tillwatch.schema import BURST_RISK, LOGIN, MESSAGE_SCHEMA, ORDER, PAY
from tillwatch.sources import topic
from tillwatch.streaming.alerts import BurstAlerts, NetworkSwitchAlerts
from tillwatch.streaming.base import StreamJob
from tillwatch.streaming.intake import RawIngestJob, StreamCleaner
from tillwatch.streaming.monitors import EventCounters
from tillwatch.streaming.orders import UnpaidOrders
from tillwatch.streaming.profiles import LiveProfiles
from tillwatch.streaming.sessions import SessionTracker


@pytest.fixture
def deliver(spark, make_tables, tmp_path):
    """Return a helper that starts a job, feeds it one batch of events or payloads, and stops it.

    All messages in the batch share the same arrival time.
    """
    input_dir = tmp_path / "inbox"
    offsets = itertools.count()
    input_dir.mkdir()

    def run_batch(
        job: StreamJob, arrival_seconds: int, *payloads: dict | bytes | None
    ) -> list:
        values = (as_json(p).encode() if isinstance(p, dict) else p for p in payloads)
        metadata = {"msg_partition": 0, "msg_time": timestamp_at(arrival_seconds)}
        messages = [
            {"msg_offset": next(offsets), "msg_value": v, **metadata} for v in values
        ]
        if messages:
            batch_dir = Path(make_tables(topic_messages=messages).folder)
            shutil.copy(
                batch_dir / "topic_messages.parquet",
                input_dir / f"{batch_dir.name}.parquet",
            )
        query = job.start(
            spark.readStream.schema(MESSAGE_SCHEMA).parquet(str(input_dir))
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query.recentProgress

    return run_batch


def delete_last_commit(job: StreamJob) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(job.folder.uri, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_counters_count_replayed_batch_once_and_preserve_other_keys(
    spark, folder, deliver
):
    job = EventCounters(folder)
    entries = [
        ("realtime:count:login", "10"),
        ("realtime:count:pay", "n/a"),
        ("cache:x", "keep"),
    ]
    job.store.load(
        spark.createDataFrame(entries, "metric_key string, metric_value string")
    )
    login = event("a", kind=LOGIN)
    progress = deliver(
        job, 0, login, login, login, b"broken", b"{}", b'{"event_type":5}', None
    )
    assert progress[0].observedMetrics["payloads"].bad_records == 3
    deliver(job, 1, login, login)
    delete_last_commit(job)
    deliver(job, 2)
    updated_entries = [("realtime:count:login", "15"), ("realtime:count:5", "1")]
    assert row_multiset(job.store.read()) == row_multiset(updated_entries + entries[1:])


def test_counters_are_mirrored_as_totals(folder, deliver, tmp_path):
    mirror_path = tmp_path / "mirror.json"
    client = SimpleNamespace(
        mset=lambda values: mirror_path.write_text(json.dumps(values))
    )
    job = EventCounters(folder, mirror=lambda: nullcontext(client))
    for arrival_seconds in range(2):
        deliver(job, arrival_seconds, event("a", kind=PAY))
    assert json.loads(mirror_path.read_text()) == {"realtime:count:pay": "2"}


def test_raw_ingest_is_idempotent_and_preserves_payload_bytes(folder, deliver):
    job = RawIngestJob(folder)
    deliver(job, 0, b"\xff\n", b"", b"", None)
    delete_last_commit(job)
    deliver(job, 1)
    assert row_multiset(job.read().select(F.hex("msg_value"))) == row_multiset(
        [["FF0A"], [""], [""]]
    )


def test_ingested_payloads_are_parsed_as_raw_events(folder, deliver):
    job = RawIngestJob(folder)
    deliver(
        job, 0, b'{\r\n"user_id":"a"}\n', b'{"user_id":"a\nb"}', b'{"user_id":"\xff"}\n'
    )
    raw_log = job.landed
    assert row_multiset(raw_log.events([DAY_1]).select("user_id")) == row_multiset(
        ["a"]
    )
    assert raw_log.parse([DAY_1]).rejected_lines().count() == 2


def test_cleaner_deduplicates_across_batches_and_quarantines_invalid_messages(
    folder, deliver
):
    job = StreamCleaner(folder)
    future_event = event("a", 9 * DAY)
    deliver(job, 0, event("a", 600), event(None), future_event, future_event, b"{")
    deliver(job, 1200, event("a", 600, PAY), event("", 1200), None)
    assert row_multiset(job.read().select("user_id", "event_type")) == row_multiset(
        [("a", "view_product"), ("", "view_product")]
    )
    assert row_multiset(job.quarantine().select("verdict")) == {
        ("untimely",): 2,
        ("unreadable",): 2,
    }


def test_detects_burst_across_restart_with_out_of_order_events(folder, deliver):
    job = BurstAlerts(folder)
    later_clicks = make_clicks("bot", *[1200] * 5)
    earlier_clicks = make_clicks("bot", 0, 0, 0, 1, 1)
    deliver(job, 600, *later_clicks, *earlier_clicks[2:], *make_clicks("resent", 5) * 5)
    assert row_multiset(job.read()) == row_multiset(
        [("bot", DAY_1, BURST_RISK, at(1200))]
    )
    delete_last_commit(job)
    deliver(job, 600, *earlier_clicks[:3])
    assert row_multiset(job.read()) == row_multiset([("bot", DAY_1, BURST_RISK, at(1))])


def test_late_duplicate_removes_superseded_ip_from_profile(folder, deliver):
    job = LiveProfiles(folder)
    deliver(job, 0, event("a", 0), event("a", 1, ip_address="10.9.9.9"))
    assert job.read().first().unique_ip_count == 2
    delete_last_commit(job)
    deliver(job, HOUR, event("a", 1))
    assert row_multiset(job.read()) == row_multiset([("a", DAY_1, 2, 1, at(0), at(1))])


def test_late_event_triggers_network_switch_alert_for_login_in_earlier_batch(
    folder, deliver
):
    job = NetworkSwitchAlerts(folder)
    deliver(job, DAY, event("a", DAY + 100, LOGIN))
    deliver(job, DAY + 100, event("a", DAY - 500, ip_address="10.2.0.1"))
    assert row_multiset(job.read()) == row_multiset(
        [("a", at(DAY + 100), "10.1", at(DAY - 500), "10.2")]
    )


def test_unpaid_order_is_reported_when_due_and_retracted_by_late_arriving_payment(
    folder, deliver
):
    job = UnpaidOrders(folder)
    deliver(
        job,
        0,
        event("eager", 500, PAY),
        event("slow", 0, ORDER),
        event("just", 1, ORDER),
    )
    deliver(job, 1000, event("eager", 400, ORDER))
    assert job.read().count() == 0
    deliver(job, 2401, event("slow", 1801, PAY), event("just", 1801, PAY))
    deliver(job, 2 * HOUR, event("browser", 2 * HOUR))
    assert row_multiset(job.read()) == row_multiset(
        [("slow", "sku_1", at(0), at(1800))]
    )
    deliver(job, 5, event("slow", 5, PAY))
    assert job.read().count() == 0


def test_sessions_merge_on_late_event_and_close_after_inactivity(folder, deliver):
    job = SessionTracker(folder, max_gap=100)
    deliver(job, 200, event("a", 0), event("a", 200))
    assert job.still_open().count() == 2
    deliver(job, 700, event("a", 100), event("a", 301))
    deliver(job, DAY, event("b", DAY))
    assert row_multiset(job.read()) == row_multiset(
        [("a", at(0), at(200), 3), ("a", at(301), at(301), 1)]
    )
    assert row_multiset(job.still_open()) == row_multiset([("b", at(DAY), at(DAY), 1)])


def test_replay_checkpoints_session_shuffle_and_state_store_conf(spark, odd, folder):
    with topic.TopicReplay(odd.read("topic_messages"), batches=1) as replay:
        replay.feed(EventCounters(folder).start)
    metadata = json.loads(
        Path(folder.uri, "checkpoint/offsets/0").read_text().splitlines()[1]
    )
    for key in (
        "spark.sql.shuffle.partitions",
        "spark.sql.streaming.stateStore.providerClass",
    ):
        assert metadata["conf"][key] == spark.conf.get(key)


def test_large_archive_is_replayed_in_more_batches(odd, monkeypatch):
    messages_df = odd.read("topic_messages")
    monkeypatch.setattr(topic, "MAX_BATCH_MESSAGES", messages_df.count() // 6 + 1)
    with topic.TopicReplay(messages_df) as replay:
        assert replay.unread_batches == 6


def test_kafka_records_map_to_message_schema(spark):
    schema = (
        "value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    messages_df = topic.from_kafka_records(spark.createDataFrame([], schema))
    assert messages_df.schema == spark.createDataFrame([], MESSAGE_SCHEMA).schema


def test_new_kafka_subscription_starts_at_latest_offsets(spark):
    mock_spark = MagicMock()
    reader = mock_spark.readStream.format.return_value
    reader.option.return_value = reader
    topic.kafka_messages(mock_spark, "broker:9092", "events")
    mock_spark.readStream.format.assert_called_once_with("kafka")
    reader.option.assert_any_call("kafka.bootstrap.servers", "broker:9092")
    reader.options.assert_called_once_with(subscribe="events", startingOffsets="latest")
