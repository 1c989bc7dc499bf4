"""Entry points that run each streaming job over a full replay of the archived topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.fraud import FraudModel, train_daily_model
from tillwatch.sources.counters import CounterStore
from tillwatch.sources.inputs import read_input
from tillwatch.sources.scratch import ScratchFolder
from tillwatch.sources.topic import TopicReplay
from tillwatch.streaming.alerts import (
    BlacklistHits,
    BurstAlerts,
    CouponSurges,
    NetworkSwitchAlerts,
)
from tillwatch.streaming.base import StreamJob
from tillwatch.streaming.intake import EventParser, RawIngestJob, StreamCleaner
from tillwatch.streaming.monitors import (
    DashboardFeed,
    EventCounters,
    RateMonitor,
    VisitorMonitor,
)
from tillwatch.streaming.orders import UnpaidOrders
from tillwatch.streaming.profiles import LiveProfiles
from tillwatch.streaming.scores import LiveScores
from tillwatch.streaming.sessions import SessionTracker


def _replay(job: StreamJob, data_dir: str, restart: bool = False) -> DataFrame:
    """Return a job's output for the archived topic, optionally restarting before the last batch."""
    with TopicReplay(
        read_input(job.folder.spark, data_dir, "topic_messages")
    ) as replay:
        if restart:
            replay.feed(job.start, leave=1)
        replay.feed(job.start)
    return job.read()


def stream_event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a real-time counter per event type, starting from an empty store.

    Counts every message with an event type, including duplicates. Malformed messages never fail
    the stream.
    """
    return _replay(EventCounters(ScratchFolder(spark, "counters")), data_dir).drop(
        "opening_count"
    )


def stream_counters_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the existing counters across a stream restart.

    Returns one row per counter with its initial and final values. Each message is counted exactly
    once, including those that arrive while the stream is down.
    """
    job = EventCounters(ScratchFolder(spark, "counters"))
    job.store.load(read_input(spark, data_dir, "counter_store"))
    return _replay(job, data_dir, restart=True)


def stream_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative dashboard traffic metrics by hour, starting from the existing counters.

    The last row matches the final values that the dashboard reads from the store.
    """
    folder = ScratchFolder(spark, "dashboard-feed")
    store = CounterStore(folder / "store")
    store.load(read_input(spark, data_dir, "counter_store"))
    return _replay(DashboardFeed(folder, store), data_dir, restart=True)


def stream_parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a typed row and flag whether parsing succeeded.

    No messages are dropped, so downstream consumers can account for every offset.
    """
    return _replay(EventParser(ScratchFolder(spark, "parsed-events")), data_dir)


def stream_land_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw payloads into date partitions across a restart and return partition statistics.

    Returns one row per day and topic partition. Payloads are stored byte for byte, so they can be
    reprocessed after a parsing bug.
    """
    job = RawIngestJob(ScratchFolder(spark, "landed-payloads"))
    _replay(job, data_dir, restart=True)
    return job.inventory()


def stream_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on-time actions across a restart and quarantine rejected records.

    Gives streaming consumers clean events without waiting for the nightly batch.
    """
    return _replay(
        StreamCleaner(ScratchFolder(spark, "clean-stream")), data_dir, restart=True
    )


def stream_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute events per second for each event type in one-minute windows.

    On-time events are windowed by event time, and windows are updated as out-of-order events
    arrive.
    """
    return _replay(RateMonitor(ScratchFolder(spark, "event-rates")), data_dir)


def stream_approx_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and approximate distinct visitors per hour.

    Windows use the broker timestamp. Each stores a compact sketch instead of a set of user IDs.
    """
    return _replay(VisitorMonitor(ScratchFolder(spark, "visitors")), data_dir)


def stream_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily user profiles incrementally with each micro-batch.

    Results match the nightly batch for the same events, regardless of arrival order.
    """
    return _replay(LiveProfiles(ScratchFolder(spark, "live-profiles")), data_dir)


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each user's first burst per day, across micro-batches and a restart.

    Alerts fire while the bot is still active, and bursts that span midnight are detected.
    """
    return _replay(
        BurstAlerts(ScratchFolder(spark, "live-bursts")), data_dir, restart=True
    )


def stream_ip_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logins and payments within ten minutes of the user's activity on another network.

    Each alert references the latest such event and fires early enough to request a second
    authentication factor.
    """
    return _replay(NetworkSwitchAlerts(ScratchFolder(spark, "live-switches")), data_dir)


def stream_coupon_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IP addresses from which five or more accounts claim coupons within ten minutes.

    Returns one row per IP address and window. Windows slide every five minutes.
    """
    return _replay(CouponSurges(ScratchFolder(spark, "coupon-surges")), data_dir)


def stream_blacklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag coupon claims, orders and payments by blacklisted users in real time.

    Returns one row per message, matching only alerts raised as of its arrival time.
    """
    load_alerts = partial(read_input, spark, data_dir, "alert_history")
    return _replay(
        BlacklistHits(ScratchFolder(spark, "blacklist-hits"), load_alerts), data_dir
    )


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders unpaid after 30 minutes, plus those still pending when the replay ends.

    Unpaid orders tie up inventory and inflate sales metrics. A payment is matched even if it
    arrives before its order.
    """
    job = UnpaidOrders(ScratchFolder(spark, "unpaid-orders"))
    return _replay(job, data_dir).union(job.still_open())


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed user sessions, plus those still open when the replay ends.

    A session is emitted after 30 minutes of inactivity, once no late event can extend it.
    """
    job = SessionTracker(ScratchFolder(spark, "live-sessions"))
    return _replay(job, data_dir).union(job.still_open())


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the batch history, then score each user-day as its events arrive.

    Returns one row per user and day. The score depends only on that day's events, not on
    micro-batch boundaries.
    """
    folder = ScratchFolder(spark, "live-scores")
    history = read_input(spark, data_dir, "behavior_log")
    train_daily_model(
        history, read_input(spark, data_dir, "case_reviews"), folder / "model"
    )
    return _replay(LiveScores(folder, FraudModel.load(folder / "model")), data_dir)
