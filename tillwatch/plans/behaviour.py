"""User behaviour queries, for analysts and as inputs to rules and models."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import activity, blacklist, orders, profiles, sequences
from tillwatch.operators.cleaning import clean_events
from tillwatch.operators.staging import Staged
from tillwatch.sources.inputs import read_input
from tillwatch.sources.scratch import ScratchFolder
from tillwatch.sources.tables import SnapshotTable


def rolling_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily user profiles with rolling seven-day metrics.

    Returns one row per user and active day. Reveals accounts that gradually rotate IP addresses
    or devices.
    """
    return profiles.build_rolling_profiles(
        clean_events(read_input(spark, data_dir, "behavior_log"))
    )


def user_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist a wide feature table with one row per user.

    Features cover volume, devices, event type mix, most active hour and median time between
    actions, as a common starting point for analysts and models.
    """
    staged_events = Staged(clean_events(read_input(spark, data_dir, "behavior_log")))
    features = profiles.risk_profiles(staged_events.rows)
    table = SnapshotTable(
        ScratchFolder(spark, "risk-profiles"), features.schema.toDDL()
    )
    table.publish(features)
    staged_events.discard()
    return table.read()


def action_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions in the trailing minute, hour and day for every second a user is active.

    Rows are point-in-time correct, so rules can be backtested on them without look-ahead bias.
    """
    return activity.compute_action_velocity(read_input(spark, data_dir, "behavior_log"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout.

    Returns one row per session with its duration, coupon claims and payments. Sessions can span
    midnight.
    """
    return activity.sessions(read_input(spark, data_dir, "behavior_log"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-to-payment conversion funnel for blacklisted and other users.

    Returns one row per day and group. Steps must occur in order, on the same product and day.
    """
    alerts = read_input(spark, data_dir, "alert_history")
    return orders.compute_purchase_funnel(
        read_input(spark, data_dir, "behavior_log"), alerts
    )


def activity_after_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user events after blacklisting, attributed to the alert in effect at event time.

    Returns one row per alert with subsequent events. Measures what blacklisting alone fails to stop.
    """
    alerts = read_input(spark, data_dir, "alert_history")
    return blacklist.count_activity_after_listing(
        read_input(spark, data_dir, "behavior_log"), alerts
    )


def frequent_action_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent event type sequences for blacklisted and other users, as rule candidates.

    Returns one row per group and sequence of two to four types with at least 5% support among the
    group's user-days. Steps need not be consecutive.
    """
    alerts = read_input(spark, data_dir, "alert_history")
    return sequences.mine_frequent_patterns(
        read_input(spark, data_dir, "behavior_log"), alerts
    )


def sequence_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user-day by the mean surprisal of its event type transitions.

    Shoppers view, add to cart, order and pay. Bots skip or repeat steps and therefore score high.
    """
    return sequences.score_sequence_surprisal(
        read_input(spark, data_dir, "behavior_log")
    )
