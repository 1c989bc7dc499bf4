"""Shop traffic reports by time and location."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import traffic
from tillwatch.operators.places import aggregate_traffic_by_location
from tillwatch.sources.inputs import read_input


def daily_traffic_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the dashboard's traffic counters per day from the raw table.

    Counts every row, as the real-time counters do. Rows with other or missing event types are also
    reported, so the counts add up to the daily total.
    """
    return traffic.count_daily_traffic(read_input(spark, data_dir, "behavior_log"))


def counter_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the expected counter values from the archived topic in one batch pass.

    Use this to reconcile the real-time counters, or to rebuild them if their store is lost.
    """
    totals = traffic.count_by_type(read_input(spark, data_dir, "topic_messages"))
    return totals.withColumnRenamed("total", "event_count")


def event_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traffic per event type, with average and peak events per second.

    Events are bucketed by event time, however late they arrived.
    """
    return traffic.compute_hourly_rates(read_input(spark, data_dir, "behavior_log"))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which an event type's traffic far exceeds its baseline for that time of day.

    A spike requires at least ten events and more than three times the median for the same hour
    over the previous seven days. Spikes indicate either a campaign or an attack.
    """
    return traffic.detect_traffic_spikes(read_input(spark, data_dir, "behavior_log"))


def combined_counter_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine cleaned batch counts for landed days with streaming counts for the remaining days.

    Returns one row per day and event type, with a running total. Each day uses a single source to
    avoid double counting.
    """
    lines = read_input(spark, data_dir, "log_lines")
    return traffic.combine_batch_and_stream_counts(
        lines, read_input(spark, data_dir, "topic_messages")
    )


def province_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic, users and blacklisted users by city, by province and overall.

    Traffic from hosting networks, which indicates bots rather than shoppers, is counted separately.
    IP addresses with no known location form their own group.
    """
    return aggregate_traffic_by_location(
        read_input(spark, data_dir, "behavior_log"),
        read_input(spark, data_dir, "ip_ranges"),
        read_input(spark, data_dir, "alert_history"),
    )
