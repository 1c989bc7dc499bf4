"""Alert history analysis: blacklisted users, listing periods and activity after listing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import is_event_type
from tillwatch.functions.times import (
    DAY,
    day_start,
    format_epoch_day,
    format_epoch_time,
)
from tillwatch.operators.activity import deduplicate_timed_events
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.timeline import as_of_join, merge_spans
from tillwatch.schema import COUPON, PAY


def listed_users(alerts: DataFrame) -> DataFrame:
    """Return the distinct users that have an alert."""
    return alerts.select("user_id").distinct()


def with_listed_flag(rows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add a ``listed`` column indicating whether the row's user has an alert."""
    user_flags = listed_users(alerts).withColumn("listed", F.lit(True))
    joined = lookup_join(rows, user_flags, ["user_id"], "left")
    return joined.withColumn("listed", F.col("listed").isNotNull())


def listing_spells(alerts: DataFrame) -> DataFrame:
    """Merge consecutive alert days into intervals per user and risk type."""
    keys = ["user_id", "risk_type"]
    alert_days = alerts.select(
        *keys,
        day_start("dt").alias("start"),
        day_start("dt").alias("end"),
        F.lit(1).alias("listed_days"),
    )
    latest_day = alerts.agg(F.max("dt")).scalar()
    return merge_spans(alert_days, keys, DAY, ["listed_days"]).select(
        *keys,
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy("start"))
        .alias("spell_no"),
        format_epoch_day("start").alias("first_dt"),
        format_epoch_day("end").alias("last_dt"),
        "listed_days",
        (format_epoch_day("end") == latest_day).alias("is_current"),
    )


def build_listing_periods(alerts: DataFrame) -> DataFrame:
    """Build validity periods between each user's check times, with a cumulative ``alerts`` count.

    A period runs from ``valid_from`` up to ``valid_to``, which is null for the latest period. A
    user's periods do not overlap, so a point-in-time join on them never duplicates a row.
    """
    checks = alerts.groupBy("user_id", "check_time").agg(
        F.count("*").alias("alerts"), F.max("dt").alias("dt")
    )
    user_window = Window.partitionBy("user_id").orderBy("check_time")
    return checks.select(
        "user_id",
        F.col("check_time").alias("valid_from"),
        F.lead("check_time").over(user_window).alias("valid_to"),
        F.sum("alerts").over(user_window).alias("alerts"),
        F.max("dt").over(user_window).alias("last_alert_dt"),
    )


def count_activity_after_listing(raw: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count listed users' events, attributing each to the alert in effect at event time.

    The most recently checked alert applies. Ties are broken by latest day, then smallest risk type.
    """
    # Event times have one-second precision, so round the alert's effective time up to match.
    effective_second = F.unix_seconds(
        F.col("check_time") + F.expr("INTERVAL '0.999999' SECOND")
    )
    precedence_window = Window.partitionBy("user_id", "second").orderBy(
        F.desc("check_time"), F.desc("dt"), "risk_type"
    )
    alert_changes = (
        alerts.withColumn("second", effective_second)
        .withColumn("place", F.row_number().over(precedence_window))
        .filter(F.col("place") == 1)
        .withColumn("alert", F.struct("risk_type", F.col("dt").alias("alert_dt")))
    )
    raw = raw.select("user_id", "event_time", "event_type", "item_id")
    events = deduplicate_timed_events(
        lookup_join(raw, listed_users(alerts), ["user_id"], "semi")
    )
    counts = {
        "events": F.count("*"),
        "coupon_claims": F.count_if(is_event_type(COUPON)),
        "payments": F.count_if(is_event_type(PAY)),
    }
    per_second = events.groupBy("user_id", "second").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    attributed = as_of_join(per_second, alert_changes, ["user_id"], "alert").dropna(
        subset="alert"
    )
    return attributed.groupBy("user_id", "alert.risk_type", "alert.alert_dt").agg(
        *(F.sum(name).alias(name) for name in counts),
        format_epoch_time(F.min("second")).alias("first_time"),
        format_epoch_time(F.max("second")).alias("last_time"),
    )


def sample_for_review(
    alerts: DataFrame, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Sample alerts uniformly per day and risk type, with weights that sum to the stratum size.

    Alerts are ranked by a seeded hash, so the sample is independent of row order and each task
    shuffles only its top ``per_stratum`` rows of each stratum.
    """
    stratum_keys = ["dt", "risk_type"]
    sample_hash = F.xxhash64(F.lit(seed).cast("bigint"), *stratum_keys, "user_id")
    rank = F.row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(sample_hash, "user_id")
    )
    sampled = alerts.withColumn("place", rank).filter(F.col("place") <= per_stratum)
    stratum_sizes = alerts.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "user_id", "stratum_size", weight.alias("weight")
    )
