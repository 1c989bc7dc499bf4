"""Device risk rules: devices shared by many accounts and payments from new devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import is_non_empty, is_event_type
from tillwatch.functions.times import DAY, MINUTE, format_epoch_time
from tillwatch.operators.blacklist import with_listed_flag
from tillwatch.operators.joins import salted_join
from tillwatch.operators.timeline import timed
from tillwatch.schema import COUPON, PAY


def filter_device_events(raw: DataFrame) -> DataFrame:
    """Keep rows with a non-empty ``user_id`` and ``device_id``."""
    return raw.filter(is_non_empty("user_id") & is_non_empty("device_id"))


def get_user_device_pairs(raw: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``device_id``) pairs."""
    return filter_device_events(raw).select("user_id", "device_id").distinct()


def find_shared_devices(
    raw: DataFrame, alerts: DataFrame, min_users: int = 5
) -> DataFrame:
    """Find devices with at least ``min_users`` users and count their coupon and listed users."""
    user_devices = (
        filter_device_events(raw)
        .groupBy("device_id", "user_id")
        .agg(
            F.collect_set("dt").alias("days"),
            F.bool_or(is_event_type(COUPON)).alias("claims"),
        )
    )
    # Count each user on every active day for the daily peak, but only once for the totals.
    user_days = with_listed_flag(user_devices, alerts).select(
        "*", F.posexplode("days").alias("nth", "dt")
    )
    is_first_row = F.col("nth") == 0
    daily_counts = user_days.groupBy("device_id", "dt").agg(
        F.count("*").alias("daily_users"),
        F.count_if(is_first_row).alias("users"),
        F.count_if(is_first_row & F.col("claims")).alias("coupon_users"),
        F.count_if(is_first_row & F.col("listed")).alias("listed_users"),
    )
    devices = daily_counts.groupBy("device_id").agg(
        F.sum("users").alias("users"),
        F.max("daily_users").alias("peak_daily_users"),
        F.sum("coupon_users").alias("coupon_users"),
        F.sum("listed_users").alias("listed_users"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    return devices.filter(F.col("users") >= min_users)


def find_new_device_payments(
    raw: DataFrame, window_seconds: int = 10 * MINUTE, min_account_age: int = DAY
) -> DataFrame:
    """Find likely account takeovers: payments soon after an established user uses a new device."""
    events = timed(filter_device_events(raw))
    keys = ["user_id", "device_id"]
    device_first_seen = events.groupBy(*keys).agg(F.min("second").alias("device_first"))
    new_device_users = (
        device_first_seen.groupBy("user_id")
        .agg(
            F.min("device_first").alias("user_first"),
            F.max("device_first").alias("newest"),
        )
        .filter(F.col("newest") - F.col("user_first") >= min_account_age)
        .drop("newest")
    )
    new_devices = salted_join(device_first_seen, new_device_users, ["user_id"]).filter(
        F.col("device_first") - F.col("user_first") >= min_account_age
    )
    payments = events.filter(is_event_type(PAY)).select(*keys, "second").distinct()
    # Adding the time bucket to the join key limits each key to at most bucket_seconds payments.
    bucket_seconds = window_seconds + 1
    first_bucket = F.floor(F.col("device_first") / bucket_seconds)
    device_buckets = new_devices.withColumn(
        "slot", F.explode(F.array(first_bucket, first_bucket + 1))
    )
    suspicious_payments = (
        payments.withColumn("slot", F.floor(F.col("second") / bucket_seconds))
        .join(device_buckets.hint("merge"), [*keys, "slot"])
        .filter(F.col("second") - F.col("device_first") <= window_seconds)
    )
    return suspicious_payments.select(
        *keys,
        format_epoch_time("second").alias("pay_time"),
        format_epoch_time("device_first").alias("device_first_time"),
        format_epoch_time("user_first").alias("user_first_time"),
    )
