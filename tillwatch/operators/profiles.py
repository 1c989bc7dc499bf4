"""Daily, rolling and all-time user activity profiles. All functions expect cleaned events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import (
    is_non_empty,
    is_event_type,
    zero_if_null,
    sum_if,
)
from tillwatch.functions.times import (
    DAY,
    WEEK_DAYS,
    day_start,
    format_epoch_day,
    hour_of_day,
)
from tillwatch.operators.sizing import rebalance_by_keys
from tillwatch.operators.timeline import count_gaps, timed
from tillwatch.schema import COUPON, PAY, USER_DAY_KEY


def daily_profiles(clean_df: DataFrame) -> DataFrame:
    """Compute the action count, distinct IP count and first and last event time per user-day.

    Times are compared as strings. Spark runs the distinct count in two stages, the first also
    keyed by IP, so a high-volume user's rows are not all sent to one task.
    """
    user_days = rebalance_by_keys(clean_df, *USER_DAY_KEY).groupBy(*USER_DAY_KEY)
    return user_days.agg(
        F.count("*").alias("total_actions"),
        F.count_distinct("ip_address").alias("unique_ip_count"),
        F.min("event_time").alias("first_active_time"),
        F.max("event_time").alias("last_active_time"),
    )


def build_rolling_profiles(
    clean_df: DataFrame, window_days: int = WEEK_DAYS
) -> DataFrame:
    """Compute exact totals per user over the ``window_days`` days ending on each active day.

    An IP or device counts from the day it is seen until the day before its next occurrence, or
    until it leaves the window. This turns distinct counts into sums and avoids collecting sets.
    """

    def make_fact(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    def is_kind(kind: str) -> Column:
        return F.col("kind") == kind

    facts = F.array(
        make_fact("day", F.lit("")),
        make_fact("address", F.col("ip_address")),
        make_fact("device", F.col("device_id")),
    )
    daily_counts = (
        clean_df.select("user_id", day_start("dt").alias("day"), F.inline(facts))
        .filter(F.col("value").isNotNull())
        .groupBy("user_id", "kind", "value", "day")
        .count()
    )
    next_seen_day = F.lead("day").over(
        Window.partitionBy("user_id", "kind", "value").orderBy("day")
    )
    last_day = F.least(
        F.col("day") + (window_days - 1) * DAY,
        F.when(~is_kind("day"), next_seen_day - DAY),
    )
    exploded_df = daily_counts.withColumn("last_day", last_day).withColumn(
        "counted_on",
        F.explode(F.sequence("day", "last_day", F.lit(DAY).cast("bigint"))),
    )
    is_same_day = F.col("day") == F.col("counted_on")
    totals = exploded_df.groupBy("counted_on", "user_id").agg(
        sum_if(is_kind("day") & is_same_day, "count").alias("total_actions"),
        sum_if(is_kind("day"), "count").alias(f"actions_{window_days}d"),
        F.count_if(is_kind("day")).alias(f"active_days_{window_days}d"),
        F.count_if(is_kind("address")).alias(f"unique_ips_{window_days}d"),
        F.count_if(is_kind("device")).alias(f"unique_devices_{window_days}d"),
    )
    active_days = totals.filter(F.col("total_actions") > 0)
    return active_days.select(
        format_epoch_day("counted_on").alias("dt"), *totals.columns[1:]
    )


def _get_mode_per_user(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Return each user's most frequent value (smallest on ties) and distinct count, ``choices``."""
    counts = df.groupBy("user_id", value.alias("value")).count()
    mode = F.min(F.struct(-F.col("count"), "value"))["value"]
    return counts.groupBy("user_id").agg(
        mode.alias(output_col), F.count("*").alias("choices")
    )


def risk_profiles(clean_df: DataFrame) -> DataFrame:
    """Build one wide all-time profile per user, covering volume, devices, event mix and timing.

    The input is read in four column-pruned scans, so ``clean_df`` should be a materialized table.
    """
    activity_stats = clean_df.groupBy("user_id").agg(
        F.count("*").alias("actions"),
        F.count_distinct("dt").alias("active_days"),
        (F.count_if(is_event_type(COUPON)) / F.count("*")).alias("coupon_share"),
        (F.count_if(is_event_type(PAY)) / F.count("*")).alias("pay_share"),
    )
    device_stats = _get_mode_per_user(
        clean_df.filter(is_non_empty("device_id")), F.col("device_id"), "main_device"
    )
    timed_events = timed(clean_df)
    usual_hours = _get_mode_per_user(
        timed_events, hour_of_day("second"), "usual_hour"
    ).drop("choices")
    # k distinct gaps span at least about k * k / 2 seconds, so each user's gap histogram stays small.
    median_gaps = (
        count_gaps(timed_events, ["user_id"])
        .groupBy("user_id")
        .agg(F.percentile("gap", 0.5, F.col("gaps")).alias("median_gap"))
    )
    profiles = activity_stats
    for feature_df in (device_stats, usual_hours, median_gaps):
        profiles = profiles.join(feature_df, "user_id", "left")
    return profiles.select(
        "user_id",
        "actions",
        "active_days",
        zero_if_null("choices").alias("devices"),
        "main_device",
        "coupon_share",
        "pay_share",
        "usual_hour",
        "median_gap",
    )
