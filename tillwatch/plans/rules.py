"""Risk rules applied to the full behaviour log with default thresholds."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.labels import get_user_labels
from tillwatch.operators import (
    activity,
    bursts,
    devices,
    networks,
    orders,
    places,
    rules,
)
from tillwatch.sources.inputs import read_input


def burst_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every sequence of five actions within one second, as evidence for burst alerts.

    Returns one row per sequence, identified by the position of its first action in the user-day, so
    that disputed alerts can be explained.
    """
    return bursts.find_burst_hits(read_input(spark, data_dir, "behavior_log"))


def burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping bursts united into episodes, also across midnight.

    One row per episode, with its start, end and actions: how long a script ran and how hard.
    """
    return bursts.build_burst_episodes(read_input(spark, data_dir, "behavior_log"))


def burst_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a grid of burst rule thresholds against analyst labels.

    Returns one row for each of twenty combinations of action count and time window, with flagged
    user count, precision and recall for threshold tuning.
    """
    labels = get_user_labels(read_input(spark, data_dir, "case_reviews"))
    return bursts.sweep_thresholds(read_input(spark, data_dir, "behavior_log"), labels)


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each daily rule against analyst labels and count the detections unique to it.

    Returns one row per rule that flags any user, to show which rules justify the review effort.
    """
    alerts = rules.build_all_rule_alerts(read_input(spark, data_dir, "behavior_log"))
    return rules.backtest_rules(
        alerts, get_user_labels(read_input(spark, data_dir, "case_reviews"))
    )


def top_targeted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten products and coupons targeted by that day's burst users.

    These offers attract bots and should be protected first.
    """
    return rules.find_top_targeted_items(read_input(spark, data_dir, "behavior_log"))


def ip_switch_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who appear on two networks within ten minutes.

    Returns one row per user and day. Suggests a shared or compromised account without requiring a
    geolocation table.
    """
    return networks.find_network_switch_users(
        read_input(spark, data_dir, "behavior_log")
    )


def login_sprays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses from which ten or more accounts log in within ten minutes.

    Returns one row per IP with its peak user count. This pattern is typical of account farms and
    credential stuffing.
    """
    return networks.detect_login_sprays(read_input(spark, data_dir, "behavior_log"))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect location changes of 500 km or more that are faster than air travel.

    Returns one row per pair of a user's consecutive geolocated events that one person could not
    have produced.
    """
    ip_ranges = read_input(spark, data_dir, "ip_ranges")
    return places.detect_impossible_travel(
        read_input(spark, data_dir, "behavior_log"), ip_ranges
    )


def remote_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect logins from a province where an established user has never logged in before.

    A user is established after three logins. Each row includes the user's usual province.
    """
    ip_ranges = read_input(spark, data_dir, "ip_ranges")
    return places.detect_remote_logins(
        read_input(spark, data_dir, "behavior_log"), ip_ranges
    )


def coupon_abuse_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who claim ten or more coupons in a day without making a payment.

    Returns one row per user and day. These coupons are resold or hoarded rather than redeemed.
    """
    return rules.find_coupon_abusers(read_input(spark, data_dir, "behavior_log"))


def coupon_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each coupon's claims made by users flagged for coupon abuse.

    Returns one row per coupon, to identify campaigns whose terms are prone to abuse.
    """
    return rules.compute_coupon_leakage(read_input(spark, data_dir, "behavior_log"))


def orders_without_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely fake orders, where the user did not view the product in the previous 24 hours.

    Returns one row per order, with the last view time, if any, and whether a payment followed
    within 30 minutes.
    """
    return orders.find_orders_without_views(read_input(spark, data_dir, "behavior_log"))


def steady_rhythm_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slow bots that evade the burst rule but act at constant intervals.

    Returns one row per run of ten or more equal intervals between a user's events.
    """
    return activity.find_constant_interval_runs(
        read_input(spark, data_dir, "behavior_log")
    )


def shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices used by five or more accounts, an indicator of coupon farming.

    Returns one row per device. The shares of coupon claimants and blacklisted users distinguish a
    farm from a public terminal.
    """
    alerts = read_input(spark, data_dir, "alert_history")
    return devices.find_shared_devices(
        read_input(spark, data_dir, "behavior_log"), alerts
    )


def new_device_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely account takeovers, where an established user pays from a new device.

    Returns one row per payment made within ten minutes of first using the device, for accounts that
    were active at least a day earlier.
    """
    return devices.find_new_device_payments(read_input(spark, data_dir, "behavior_log"))
