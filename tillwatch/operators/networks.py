"""IP address risk rules: users who switch networks and addresses with logins from many users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.addresses import is_ipv4, ipv4_network_prefix
from tillwatch.functions.columns import is_non_empty, is_event_type
from tillwatch.functions.times import MINUTE, floor_to, format_epoch_time
from tillwatch.operators.timeline import (
    block_window,
    assign_time_blocks,
    is_original_row,
    timed,
    filter_timed_user_events,
)
from tillwatch.schema import LOGIN, USER_DAY_KEY

SWITCH_SECONDS = 10 * MINUTE


def extract_network_events(events: DataFrame) -> DataFrame:
    """Keep rows with a user, a valid time and an IPv4 address; add ``second`` and ``network``."""
    valid_events = filter_timed_user_events(events.filter(is_ipv4("ip_address")))
    return valid_events.withColumn("network", ipv4_network_prefix("ip_address"))


def network_switches(
    network_events: DataFrame, keys: Sequence[str], window_seconds: int = SWITCH_SECONDS
) -> DataFrame:
    """Return distinct events at most ``window_seconds`` after an event on another network.

    ``other_second`` and ``other_network`` identify the latest such event, with ties broken by
    smallest network. It occurs in the same second or just before the key's consecutive run of
    events on the current network, so one ordered pass finds it without a self-join.
    """
    # The collected set is bounded because there are only 65,536 network prefixes.
    per_second = network_events.groupBy(*keys, "second").agg(
        F.sort_array(F.collect_set("network")).alias("networks")
    )
    window = block_window(keys)
    current = F.struct("second", F.slice("networks", 1, 2).alias("networks"))
    per_second = assign_time_blocks(per_second, window_seconds).withColumn(
        "previous", F.lag(current).over(window)
    )
    previous_if_changed = F.when(
        F.col("previous.networks") != F.col("networks"), F.col("previous")
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    last_before_change = F.last(previous_if_changed, ignorenulls=True).over(
        cumulative_window
    )
    other = F.when(F.size("networks") > 1, current).otherwise(last_before_change)
    switches = (
        per_second.withColumn("other", other)
        .filter(
            is_original_row()
            & (F.col("second") - F.col("other.second") <= window_seconds)
        )
        .withColumn("network", F.explode("networks"))
    )
    return switches.select(
        *keys,
        "second",
        "network",
        F.col("other.second").alias("other_second"),
        F.get(F.array_remove("other.networks", F.col("network")), 0).alias(
            "other_network"
        ),
    )


def find_network_switch_users(
    raw: DataFrame, window_seconds: int = SWITCH_SECONDS
) -> DataFrame:
    """Return the switch count and first switch time for each user-day with a network switch."""
    switches = network_switches(
        extract_network_events(raw), USER_DAY_KEY, window_seconds
    )
    return switches.groupBy("dt", "user_id").agg(
        F.count("*").alias("switches"),
        format_epoch_time(F.min("second")).alias("first_switch_time"),
    )


def detect_login_sprays(
    raw: DataFrame, min_users: int = 10, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find IPs with logins from at least ``min_users`` distinct users within ``window_seconds``.

    The sliding distinct count is exact. Time is split into window-sized buckets. Within a bucket,
    a user is active until their last login from the previous bucket expires, and again from their
    first login in this bucket. The active user count is the running sum of these +1/-1 deltas.
    """
    bucket_seconds = window_seconds + 1
    logins = timed(
        raw.filter(
            is_event_type(LOGIN) & is_non_empty("user_id") & is_non_empty("ip_address")
        )
    )
    second = F.col("second")
    bucket = floor_to("second", bucket_seconds)
    null_time = F.lit(None).cast("bigint")
    login_bounds = F.array(
        F.struct(bucket.alias("slot"), second.alias("comes"), null_time.alias("goes")),
        F.struct(
            (bucket + bucket_seconds).alias("slot"),
            null_time.alias("comes"),
            (second + bucket_seconds).alias("goes"),
        ),
    )
    user_bounds = (
        logins.select("ip_address", "user_id", F.inline(login_bounds))
        .groupBy("ip_address", "slot", "user_id")
        .agg(F.min("comes").alias("comes"), F.max("goes").alias("goes"))
    )
    # Defer an overlapping login until the previous one expires, to avoid counting the user twice.
    active_from = F.when(F.col("comes").isNotNull(), F.greatest("comes", "goes"))
    carryover_start = F.when(F.col("goes").isNotNull(), F.col("slot"))
    deltas = F.array(
        *(
            F.struct(change_time.alias("second"), F.lit(delta).alias("change"))
            for change_time, delta in (
                (carryover_start, 1),
                (F.col("goes"), -1),
                (active_from, 1),
            )
        )
    )
    net_deltas = (
        user_bounds.select("ip_address", "slot", F.inline(deltas))
        .filter(second.isNotNull())
        .groupBy("ip_address", "slot", "second")
        .agg(F.sum("change").alias("change"))
    )
    user_count = F.sum("change").over(
        Window.partitionBy("ip_address", "slot").orderBy("second")
    )
    peaks = (
        net_deltas.withColumn("crowd", user_count)
        .filter(F.col("crowd") >= min_users)
        .groupBy("ip_address")
        .agg(
            F.max("crowd").alias("peak_users"),
            format_epoch_time(F.max_by("second", F.struct("crowd", -second))).alias(
                "peak_time"
            ),
        )
    )
    totals = logins.groupBy("ip_address").agg(
        F.count_distinct("user_id").alias("total_users")
    )
    return peaks.join(totals, "ip_address")
