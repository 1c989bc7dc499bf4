"""Approximate queries using sketches and filters, for logs too large for routine exact counts."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import sketches
from tillwatch.operators.cleaning import clean_events
from tillwatch.sources.inputs import read_input
from tillwatch.sources.scratch import ScratchFolder
from tillwatch.sources.tables import DayPartitionedTable, SnapshotTable


def approx_user_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action count and approximate distinct IP count per user and day.

    Avoids the daily profile's shuffle by IP address. Counts are exact up to a few hundred IPs.
    """
    return sketches.estimate_profiles(
        clean_events(read_input(spark, data_dir, "behavior_log"))
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user, device and IP sketches; estimate daily, weekly and total distinct counts.

    Returns one row per day and ID type. Distinct counts are not additive, but sketches are
    mergeable, so each event is read only once.
    """
    table = DayPartitionedTable(
        ScratchFolder(spark, "id-sketches"), sketches.SKETCH_SCHEMA
    )
    raw_events = read_input(spark, data_dir, "behavior_log")
    table.replace(sketches.build_daily_id_sketches(raw_events), table.days())
    return sketches.estimate_active_ids(table.read())


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the seconds between a user's actions, by blacklist status.

    Returns one row per day and group with five quantiles, for tuning the burst rule's time window.
    """
    alerts = read_input(spark, data_dir, "alert_history")
    return sketches.compute_gap_quantiles(
        read_input(spark, data_dir, "behavior_log"), alerts
    )


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, IP addresses, devices and items with a disproportionate share of traffic.

    Reports every value with a frequency of at least 0.2% in its column. These are typically
    crawlers, gateways and popular offers.
    """
    return sketches.find_heavy_hitters(read_input(spark, data_dir, "behavior_log"))


def blacklist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of blacklisted users and screen all active users against it.

    The filter uses a few bytes per user and stores no user IDs. It has no false negatives and a
    false positive rate of about 3 in 10,000.
    """
    blocks = sketches.blacklist_filter(read_input(spark, data_dir, "alert_history"))
    table = SnapshotTable(
        ScratchFolder(spark, "blacklist-filter"), blocks.schema.toDDL()
    )
    table.publish(blocks)
    return sketches.screen_users(
        read_input(spark, data_dir, "behavior_log"), table.read()
    )
