"""User activity over time: action velocity, constant-interval runs and sessionization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import is_event_type
from tillwatch.functions.times import DAY, HOUR, MINUTE, floor_to, format_epoch_time
from tillwatch.operators.bursts import count_actions_per_second
from tillwatch.operators.sizing import deduplicate_rows, repartition_by_keys
from tillwatch.operators.timeline import (
    block_window,
    merge_spans,
    is_original_row,
    repartition_by_time_block,
    filter_timed_user_events,
    trailing_sum,
)
from tillwatch.schema import COUPON, PAY

SESSION_GAP = 30 * MINUTE


def compute_action_velocity(raw_df: DataFrame) -> DataFrame:
    """Count each user's actions in the trailing minute, hour and day at every active second."""
    window = block_window(["user_id"])
    periods = {"last_minute": MINUTE, "last_hour": HOUR, "last_day": DAY}
    rolling_counts = repartition_by_time_block(
        count_actions_per_second(raw_df, ["user_id"]), ["user_id"], DAY
    ).withColumns(
        {
            name: trailing_sum("actions", window, length - 1)
            for name, length in periods.items()
        }
    )
    return rolling_counts.filter(is_original_row()).select(
        "user_id", format_epoch_time("second").alias("event_time"), "actions", *periods
    )


def find_constant_interval_runs(raw_df: DataFrame, min_gaps: int = 10) -> DataFrame:
    """Find maximal runs of at least ``min_gaps`` equal gaps between a user's distinct event times.

    Runs are first detected within each hour. Only those that are long enough, or that may continue
    across an hour boundary, are then merged per user.
    """
    event_times = deduplicate_rows(
        filter_timed_user_events(raw_df).select("user_id", "second")
    )
    event_times = repartition_by_keys(
        event_times.withColumn("hour", floor_to("second", HOUR)), "user_id", "hour"
    )
    window = Window.partitionBy("user_id", "hour").orderBy("second")
    prev_time = F.lag("second").over(window)
    is_boundary = (
        F.lag("second", 2).over(window).isNull()
        | F.lead("second").over(window).isNull()
    )
    intervals = event_times.select(
        "user_id",
        "hour",
        prev_time.alias("start"),
        F.col("second").alias("end"),
        (F.col("second") - prev_time).alias("gap"),
        F.lit(1).alias("gaps"),
        is_boundary.cast("int").alias("edges"),
    )
    spans = merge_spans(intervals, ["user_id", "hour", "gap"], 0, ["gaps", "edges"])
    spans = spans.filter((F.col("gaps") >= min_gaps) | (F.col("edges") > 0))

    # The interval leading to an hour's first event starts at the end of the user's previous span.
    prev_end = F.lag("end").over(Window.partitionBy("user_id").orderBy("end"))
    spans = repartition_by_keys(spans, "user_id").withColumn(
        "start", F.coalesce("start", prev_end)
    )
    spans = spans.withColumn("gap", F.coalesce("gap", F.col("end") - F.col("start")))
    runs = merge_spans(
        spans.filter(F.col("gap").isNotNull()), ["user_id", "gap"], 0, ["gaps"]
    )
    return runs.filter(F.col("gaps") >= min_gaps).select(
        "user_id",
        format_epoch_time("start").alias("start_time"),
        format_epoch_time("end").alias("end_time"),
        F.col("gap").alias("gap_seconds"),
        (F.col("gaps") + 1).alias("beats"),
    )


def deduplicate_timed_events(raw_df: DataFrame) -> DataFrame:
    """Return user events with a valid timestamp, deduplicated across arrival dates."""
    return (
        filter_timed_user_events(raw_df)
        .select("user_id", "second", "event_type", "item_id")
        .distinct()
    )


def sessions(raw_df: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Split each user's events into sessions at gaps longer than ``max_gap`` seconds.

    A time bucket of that length cannot span two sessions, so events are pre-aggregated per bucket
    and only the buckets are sorted.
    """
    buckets = (
        deduplicate_timed_events(raw_df)
        .groupBy("user_id", floor_to("second", max_gap + 1))
        .agg(
            F.min("second").alias("start"),
            F.max("second").alias("end"),
            F.count("*").alias("events"),
            F.count_if(is_event_type(COUPON)).alias("coupon_claims"),
            F.count_if(is_event_type(PAY)).alias("payments"),
        )
    )
    sum_cols = ["events", "coupon_claims", "payments"]
    return merge_spans(buckets, ["user_id"], max_gap, sum_cols).select(
        "user_id",
        format_epoch_time("start").alias("start_time"),
        format_epoch_time("end").alias("end_time"),
        (F.col("end") - F.col("start")).alias("duration_seconds"),
        *sum_cols,
    )
