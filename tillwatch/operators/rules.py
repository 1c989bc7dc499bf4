"""Run the daily risk rules, convert their results to alerts and report on them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import is_non_empty, is_event_type
from tillwatch.operators.bursts import (
    DEFAULT_RULE,
    BurstRule,
    count_actions_per_second,
    find_burst_users,
)
from tillwatch.operators.cleaning import drop_null_users
from tillwatch.operators.joins import salted_join
from tillwatch.operators.networks import find_network_switch_users
from tillwatch.schema import (
    BURST_RISK,
    COUPON,
    COUPON_RISK,
    IP_SWITCH_RISK,
    ORDER,
    PAY,
    USER_DAY_KEY,
)


def find_coupon_abusers(raw_df: DataFrame, min_coupons: int = 10) -> DataFrame:
    """Return user-days with claims on at least ``min_coupons`` distinct coupons and no payment."""
    is_claim = is_event_type(COUPON) & is_non_empty("item_id")
    # Represent payments as claims with a null item_id so one aggregation chain handles both.
    claims = drop_null_users(raw_df.filter(is_claim | is_event_type(PAY))).select(
        *USER_DAY_KEY,
        *(
            F.when(is_claim, F.col(name)).alias(name)
            for name in ("item_id", "event_time")
        ),
    )
    item_counts = claims.distinct().groupBy(*USER_DAY_KEY, "item_id").count()
    daily_stats = item_counts.groupBy("dt", "user_id").agg(
        F.count("item_id").alias("coupons"),
        F.sum("count").alias("claims"),
        F.bool_or(F.col("item_id").isNull()).alias("paid"),
    )
    return daily_stats.filter((F.col("coupons") >= min_coupons) & ~F.col("paid")).drop(
        "paid"
    )


def to_alerts(
    flagged_df: DataFrame, risk_type: str, check_time: datetime | None = None
) -> DataFrame:
    """Convert flagged user-days to alerts. ``check_time`` defaults to now; naive values are UTC."""
    check_time = check_time or datetime.now(UTC)
    if check_time.tzinfo is None:
        check_time = check_time.replace(tzinfo=UTC)
    return flagged_df.select(
        "user_id",
        F.lit(risk_type).alias("risk_type"),
        F.lit(check_time).alias("check_time"),
        "dt",
    )


def build_all_rule_alerts(
    raw_df: DataFrame,
    rule: BurstRule = DEFAULT_RULE,
    check_time: datetime | None = None,
) -> DataFrame:
    """Union the burst, network-switch and coupon alerts, using the same ``check_time`` for all."""
    check_time = check_time or datetime.now(UTC)
    return (
        to_alerts(
            find_burst_users(count_actions_per_second(raw_df), rule),
            BURST_RISK,
            check_time,
        )
        .union(to_alerts(find_network_switch_users(raw_df), IP_SWITCH_RISK, check_time))
        .union(to_alerts(find_coupon_abusers(raw_df), COUPON_RISK, check_time))
    )


def with_rules_hit(alerts: DataFrame) -> DataFrame:
    """Add ``rules_hit``, the number of rules that flagged each alert's user on that day."""
    rules_hit = F.count("*").over(Window.partitionBy(*USER_DAY_KEY)).cast("int")
    return alerts.select("dt", "user_id", "risk_type", rules_hit.alias("rules_hit"))


def backtest_rules(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate the users flagged by each rule against analyst labels.

    ``sole_hits`` counts the true positives that no other rule finds. A rule with a low
    ``hit_precision`` and few ``sole_hits`` only adds review workload.
    """
    user_rules = alerts.groupBy("user_id").agg(
        F.collect_set("risk_type").alias("rules")
    )
    rule_hits = user_rules.join(labels, "user_id", "left").withColumn(
        "risk_type", F.explode("rules")
    )
    is_abuser = F.col("label") == 1
    return rule_hits.groupBy("risk_type").agg(
        F.count("*").alias("flagged_users"),
        F.count_if(is_abuser).alias("true_hits"),
        F.count_if(~is_abuser).alias("false_hits"),
        F.count_if(is_abuser & (F.size("rules") == 1)).alias("sole_hits"),
        F.avg("label").alias("hit_precision"),
    )


def compute_coupon_leakage(raw_df: DataFrame) -> DataFrame:
    """Count the user-days that claimed each coupon and the share flagged for coupon abuse."""
    claims = drop_null_users(
        raw_df.filter(is_event_type(COUPON) & is_non_empty("item_id"))
    )
    claims = claims.select(*USER_DAY_KEY, "item_id").distinct()
    joined_df = salted_join(claims, find_coupon_abusers(raw_df), USER_DAY_KEY, "left")
    return joined_df.groupBy("item_id").agg(
        F.count("*").alias("takers"),
        F.count("coupons").alias("hunting_takers"),
        (F.count("coupons") / F.count("*")).alias("leaked_share"),
    )


def find_top_targeted_items(
    raw_df: DataFrame, top_n: int = 10, rule: BurstRule = DEFAULT_RULE
) -> DataFrame:
    """Return each day's ``top_n`` items by the number of burst users who claimed or ordered them."""
    user_items = drop_null_users(
        raw_df.filter(is_event_type(COUPON, ORDER) & is_non_empty("item_id"))
    )
    user_items = user_items.select(*USER_DAY_KEY, "item_id").distinct()
    burst_users = find_burst_users(count_actions_per_second(raw_df), rule).withColumn(
        "bursts", F.lit(True)
    )
    item_counts = (
        salted_join(user_items, burst_users, USER_DAY_KEY, "left")
        .groupBy("dt", "item_id")
        .agg(F.count("bursts").alias("burst_takers"), F.count("*").alias("takers"))
        .filter(F.col("burst_takers") > 0)
    )
    rank_window = Window.partitionBy("dt").orderBy(
        F.desc("burst_takers"), F.desc("takers"), "item_id"
    )
    ranked = item_counts.select(
        "dt",
        F.row_number().over(rank_window).alias("place"),
        "item_id",
        "burst_takers",
        "takers",
    )
    return ranked.filter(F.col("place") <= top_n)
