"""Incremental merges and corrections for existing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.days import collect_distinct_days
from tillwatch.functions.times import DAY, day_start
from tillwatch.jobs.layers import clean_days
from tillwatch.jobs.merges import (
    Blacklist,
    LifetimeProfiles,
    RingTable,
    merge_late_events,
)
from tillwatch.jobs.releases import ReviewedAlerts
from tillwatch.operators.blacklist import listing_spells
from tillwatch.operators.bursts import count_actions_per_second, find_burst_users
from tillwatch.operators.cleaning import (
    build_arrival_report,
    parse_event_payloads,
    reassign_to_event_day,
    exclude_matching_actions,
)
from tillwatch.operators.sizing import is_large, scan_parallelism
from tillwatch.schema import EVENT_COLUMNS
from tillwatch.sources.inputs import read_input
from tillwatch.sources.scratch import ScratchFolder
from tillwatch.sources.tables import DayPartitionedTable, SnapshotTable
from tillwatch.sources.warehouse import Warehouse

# Each day's batch runs on the following day, so files that arrive after that miss the batch.
_LATE_THRESHOLD_SECONDS = 2 * DAY


def late_files_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean on-time files, upsert late-arriving files, and report each row's merge action.

    A file is late if it arrives two or more days after its partition date. The final table is the
    same as if all files had arrived on time, and only changed partitions are rewritten.
    """
    lines = read_input(spark, data_dir, "log_lines")
    events = parse_event_payloads(
        lines.select("line_text", "dt", "landed_at"), "line_text"
    )
    is_late = F.unix_seconds("landed_at") >= day_start("dt") + _LATE_THRESHOLD_SECONDS
    clean_table = Warehouse(ScratchFolder(spark, "warehouse")).clean
    clean_days(events.filter(~is_late), clean_table, collect_distinct_days(lines))
    changes = merge_late_events(clean_table, events.filter(is_late))
    unchanged = exclude_matching_actions(clean_table.read(), changes).withColumn(
        "merge_action", F.lit("kept")
    )
    return unchanged.unionByName(changes)


def event_day_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by event date and report arrival statistics.

    The nightly batch partitions by arrival date, so it misses duplicates across days. Returns one
    row per event date. Events without a valid timestamp fall back to their arrival date.
    """
    table = DayPartitionedTable(
        ScratchFolder(spark, "event-days"),
        f"{EVENT_COLUMNS}, first_dt string, last_dt string, event_day string",
        day_column="event_day",
    )
    raw_events = read_input(spark, data_dir, "behavior_log")
    in_day_order = is_large(raw_events)
    with scan_parallelism(raw_events):
        table.replace(
            reassign_to_event_day(raw_events, in_day_order),
            table.days(),
            in_day_order=in_day_order,
        )
    return build_arrival_report(table.read())


def lifetime_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lifetime profiles from all but the last day, then merge the last day twice.

    Returns one row per user with an exact distinct IP count. Merges are incremental and idempotent:
    only the new day's events are read, and a redelivered day is skipped.
    """
    raw_events = read_input(spark, data_dir, "behavior_log")
    days = collect_distinct_days(raw_events)
    profiles = LifetimeProfiles(ScratchFolder(spark, "lifetime-profiles"))
    for batch_days in (days[:-1], days[-1:], days[-1:]):
        profiles.merge(raw_events, batch_days)
    return profiles.read()


def blacklist_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the cumulative blacklist from alert history and merge in burst users from the log.

    Returns one row per user with any alert. ``status`` distinguishes first-time offenders ('new'),
    repeat offenders ('repeat') and users with only historical alerts ('dormant').
    """
    blacklist = Blacklist(ScratchFolder(spark, "blacklist"))
    blacklist.load_history(read_input(spark, data_dir, "alert_history"))
    blacklist.merge(
        find_burst_users(
            count_actions_per_second(read_input(spark, data_dir, "behavior_log"))
        )
    )
    return blacklist.read()


def blacklist_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the contiguous blacklist periods for each user and risk type.

    Returns one row per period, numbered sequentially. This shows when and how often an account was
    blacklisted without scanning the daily alerts.
    """
    periods = listing_spells(read_input(spark, data_dir, "alert_history"))
    history_table = SnapshotTable(
        ScratchFolder(spark, "listing-spells"), periods.schema.toDDL()
    )
    history_table.publish(periods)
    return history_table.read()


def account_rings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store account rings for all but the last day, merge the last day, and return the changes.

    Returns one row per user who is new or whose ring was merged into another, for investigators'
    daily review.
    """
    raw_events = read_input(spark, data_dir, "behavior_log")
    days = collect_distinct_days(raw_events)
    ring_table = RingTable(ScratchFolder(spark, "rings"))
    ring_table.merge(raw_events, days[:-1])
    ring_table.merge(raw_events, days[-1:])
    return ring_table.changes()


def blacklist_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release alerts for accounts cleared by analysts and return each user's blacklist status.

    Returns one row per user with alerts. A review never releases an alert raised after it.
    """
    reviewed_alerts = ReviewedAlerts(ScratchFolder(spark, "reviewed-alerts"))
    reviewed_alerts.refresh(
        *(
            read_input(spark, data_dir, name)
            for name in ("alert_history", "case_reviews")
        )
    )
    return reviewed_alerts.standing()
