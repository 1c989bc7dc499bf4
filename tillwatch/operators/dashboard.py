"""Dashboard metrics computed from the live counters and the alert serving table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import parse_counter, zero_if_null, sum_if
from tillwatch.functions.times import format_utc_timestamp
from tillwatch.schema import COUNTER_PREFIX, MONITORED_TYPES

ALERT_DISPLAY_LIMIT = 50

# Displayed as the latest check time when none is available.
CHECK_TIME_PLACEHOLDER = "--:--:--"

_DATE_LENGTH = len("yyyy-MM-dd ")


def to_serving_format(alerts: DataFrame) -> DataFrame:
    """Convert warehouse alerts to the serving schema, with ``check_time`` as a UTC string."""
    return alerts.select(
        "user_id",
        "risk_type",
        format_utc_timestamp("check_time").alias("check_time"),
        "dt",
    )


def _newest_first() -> list[Column]:
    # All alerts from a run share one check_time, so the other columns break ties deterministically.
    return [
        F.desc_nulls_last("check_time"),
        F.desc_nulls_last("dt"),
        F.asc_nulls_last("user_id"),
        F.asc_nulls_last("risk_type"),
    ]


def latest_alerts(
    served_alerts: DataFrame, limit: int = ALERT_DISPLAY_LIMIT
) -> DataFrame:
    """Return the latest alerts, ranked from 1. Only these rows are sorted in a single task."""
    rank = F.row_number().over(Window.orderBy(*_newest_first())).alias("place")
    latest = served_alerts.orderBy(*_newest_first()).limit(limit)
    return latest.select(rank, "user_id", "risk_type", "check_time", "dt")


def compute_risk_type_distribution(
    served_alerts: DataFrame, limit: int = ALERT_DISPLAY_LIMIT
) -> DataFrame:
    """Count alerts, distinct users and displayed alerts per risk type, most frequent first."""
    totals = (
        served_alerts.filter(F.col("risk_type").isNotNull())
        .groupBy("risk_type")
        .agg(F.count("*").alias("alerts"), F.count_distinct("user_id").alias("users"))
    )
    latest_counts = (
        served_alerts.orderBy(*_newest_first())
        .limit(limit)
        .groupBy("risk_type")
        .count()
    )
    distribution = totals.join(F.broadcast(latest_counts), "risk_type", "left")
    distribution = distribution.select(
        *totals.columns, zero_if_null("count").alias("shown_alerts")
    )
    frequency_window = Window.orderBy(F.desc("alerts"), "risk_type")
    return distribution.withColumn(
        "place", F.row_number().over(frequency_window)
    ).orderBy("place")


def summary(
    counters: DataFrame,
    served_alerts: DataFrame,
    monitored_types: Mapping[str, str] = MONITORED_TYPES,
    limit: int = ALERT_DISPLAY_LIMIT,
) -> DataFrame:
    """Return one row of summary metrics. Missing or non-numeric counters are treated as 0."""
    metric_names = {
        COUNTER_PREFIX + event_type: name
        for event_type, name in monitored_types.items()
    }
    key = F.col("metric_key")
    value = parse_counter("metric_value")
    alerts = served_alerts.select("check_time", F.lit(True).alias("is_alert"))
    rows = counters.filter(key.isin(*metric_names)).unionByName(
        alerts, allowMissingColumns=True
    )
    latest = F.max("check_time")
    time_of_day = F.when(
        F.length(latest) > _DATE_LENGTH, F.substr(latest, F.lit(_DATE_LENGTH + 1))
    )
    return rows.agg(
        *(
            sum_if(key == counter, value).alias(name)
            for counter, name in metric_names.items()
        ),
        zero_if_null(F.sum(value)).alias("total_traffic"),
        F.count("is_alert").alias("total_alerts"),
        F.least(F.count("is_alert"), F.lit(limit)).alias("shown_alerts"),
        F.coalesce(time_of_day, latest, F.lit(CHECK_TIME_PLACEHOLDER)).alias(
            "latest_check"
        ),
    )
