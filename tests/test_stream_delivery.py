"""Tests that streaming results are independent of delivery order and per-batch reads are bounded."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import alert, as_json, row_multiset, event, timestamp_at
from tillwatch.functions.times import HOUR
from tillwatch.models import fraud
from tillwatch.operators.cleaning import get_distinct_action_keys, drop_null_users
from tillwatch.operators.traffic import topic_events
from tillwatch.plans import streams_sql
from tillwatch.schema import MESSAGE_SCHEMA, ORDER, USER_DAY_KEY
from tillwatch.sources.counters import CounterStore
from tillwatch.streaming.alerts import (
    BlacklistHits,
    BurstAlerts,
    CouponSurges,
    NetworkSwitchAlerts,
)
from tillwatch.streaming.base import TimeoutStreamJob, StreamJob, parse_messages
from tillwatch.streaming.intake import StreamCleaner
from tillwatch.streaming.monitors import DashboardFeed, RateMonitor, VisitorMonitor
from tillwatch.streaming.orders import UnpaidOrders
from tillwatch.streaming.profiles import LiveProfiles
from tillwatch.streaming.scores import LiveScores
from tillwatch.streaming.sessions import SessionTracker


def feed(job: StreamJob, batches, after_batch=lambda: None) -> None:
    """Run a streaming job, processing each DataFrame of messages as one micro-batch."""
    input_dir = job.folder / "inbox"
    input_dir.make_folder()
    reader = job.folder.spark.readStream.schema(MESSAGE_SCHEMA).option(
        "recursiveFileLookup", True
    )
    query = job.start(reader.parquet(input_dir.uri))
    try:
        for batch_index, batch_df in enumerate(batches):
            batch_df.write.parquet((job.folder / "next").uri)
            (job.folder / "next").move_to(input_dir / str(batch_index))
            query.processAllAvailable()
            after_batch()
    finally:
        query.stop()


def feed_partitions_sequentially(job: StreamJob, tables) -> None:
    """Simulate partition lag by hashing messages into three partitions and feeding each in turn."""
    partition = F.pmod(F.xxhash64("msg_partition", "msg_offset"), F.lit(3))
    feed(job, (tables.read("topic_messages").filter(partition == n) for n in range(3)))


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (BurstAlerts, streams_sql.LIVE_BURSTS),
        (CouponSurges, streams_sql.COUPON_SURGES),
        (LiveProfiles, streams_sql.LIVE_PROFILES),
        (NetworkSwitchAlerts, streams_sql.LIVE_SWITCHES),
        (RateMonitor, streams_sql.EVENT_RATES),
        (SessionTracker, streams_sql.LIVE_SESSIONS),
        (UnpaidOrders, streams_sql.UNPAID_ORDERS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_partition_lag_does_not_change_results(odd, folder, kind, statement):
    job = kind(folder)
    feed_partitions_sequentially(job, odd)
    result_df = (
        job.read().union(job.still_open())
        if isinstance(job, TimeoutStreamJob)
        else job.read()
    )
    odd.assert_equal(result_df, statement)


def test_cleaning_and_quarantine_include_lagging_partitions(odd, folder):
    job = StreamCleaner(folder)
    feed_partitions_sequentially(job, odd)
    expected_keys = {row[:3] for row in odd.rows(streams_sql.TIMELY_EVENTS)}
    assert row_multiset(row[:3] for row in job.read().collect()) == row_multiset(
        expected_keys
    )
    rejected_df = parse_messages(odd.read("topic_messages")).filter("not timely")
    message_cols = ["msg_partition", "msg_offset", F.hex("msg_value")]
    assert row_multiset(job.quarantine().select(message_cols)) == row_multiset(
        rejected_df.select(message_cols)
    )


def test_visitor_counts_include_lagging_partitions(odd, folder):
    lagging_job = VisitorMonitor(folder / "lagging")
    single_batch_job = VisitorMonitor(folder / "at-once")
    feed_partitions_sequentially(lagging_job, odd)
    feed(single_batch_job, [odd.read("topic_messages")])
    assert row_multiset(lagging_job.read()) == row_multiset(single_batch_job.read())


def test_dashboard_metrics_include_lagging_partitions(odd, folder):
    job = DashboardFeed(folder, CounterStore(folder / "store"))
    job.store.load(odd.read("counter_store"))
    feed_partitions_sequentially(job, odd)
    odd.assert_equal(job.read(), streams_sql.HOURLY_DASHBOARD_METRICS)


def test_live_scores_match_batch_scores_despite_partition_lag(odd, folder):
    fraud.train_daily_model(
        odd.read("behavior_log"), odd.read("case_reviews"), folder / "model"
    )
    job = LiveScores(folder, fraud.FraudModel.load(folder / "model"))
    feed_partitions_sequentially(job, odd)
    events_df = drop_null_users(topic_events(odd.read("topic_messages")))
    action_counts_df = (
        get_distinct_action_keys(events_df).groupBy(*USER_DAY_KEY).count()
    )
    expected_df = action_counts_df.join(
        job.model.score(fraud.build_daily_features(events_df)), ["dt", "user_id"]
    )
    assert row_multiset(job.read()) == row_multiset(expected_df)


def test_scoring_reads_each_message_once(spark, odd, folder):
    fraud.train_daily_model(
        odd.read("behavior_log"), odd.read("case_reviews"), folder / "model"
    )
    job = LiveScores(folder, fraud.FraudModel.load(folder / "model"))
    messages_df = odd.read("topic_messages")
    progress = []
    feed(
        job,
        [messages_df],
        lambda: progress.extend(spark.streams.active[0].recentProgress),
    )
    assert sum(batch.numInputRows for batch in progress) == messages_df.count()


class InputRowCounter:
    """Track how many rows the active stream's tasks read from files between readings."""

    def __init__(self, spark):
        self._spark = spark
        self._counted_jobs = set()
        self.readings = []

    def take_reading(self) -> None:
        jvm_sc = self._spark._jsc.sc()
        tracker = self._spark.sparkContext.statusTracker()
        jvm_sc.listenerBus().waitUntilEmpty()
        (query,) = self._spark.streams.active
        new_job_ids = (
            set(tracker.getJobIdsForGroup(str(query.runId))) - self._counted_jobs
        )
        self._counted_jobs |= new_job_ids
        stage_ids = {
            stage_id
            for job_id in new_job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        attempts = map(
            jvm_sc.statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, stage_ids),
        )
        self.readings.append(sum(attempt.inputRecords() for attempt in attempts))


@pytest.mark.parametrize("kind", [LiveProfiles, LiveScores, BlacklistHits])
def test_rows_read_per_batch_do_not_grow_with_history(spark, make_tables, folder, kind):
    def make_hourly_batch(hour: int):
        orders = (event(f"u{n % 50}", hour * HOUR + n, ORDER) for n in range(200))
        metadata = {"msg_partition": hour, "msg_time": timestamp_at(hour * HOUR)}
        rows = [
            {"msg_offset": n, "msg_value": as_json(o), **metadata}
            for n, o in enumerate(orders)
        ]
        return make_tables(topic_messages=rows).read("topic_messages")

    read_alerts = partial(
        make_tables(alert_history=[alert("u1")]).read, "alert_history"
    )
    job_args = {LiveScores: [fraud.FraudModel(None)], BlacklistHits: [read_alerts]}.get(
        kind, []
    )
    counter = InputRowCounter(spark)
    feed(
        kind(folder, *job_args), map(make_hourly_batch, range(20)), counter.take_reading
    )
    assert 200 <= counter.readings[19] <= 1.1 * counter.readings[1]
