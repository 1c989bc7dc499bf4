"""Hourly traffic forecasts used as the baseline for live monitoring."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import is_event_type
from tillwatch.functions.times import (
    DAY,
    HOUR,
    WEEK_DAYS,
    day_start,
    hour_of_day,
    format_epoch_time,
)
from tillwatch.operators.traffic import count_hourly_events
from tillwatch.schema import MONITORED_TYPES
from tillwatch.sources.inputs import create_empty_df

FORECAST_SCHEMA = "hour_start string, event_type string, actual bigint, forecast double"

_WEEK = WEEK_DAYS * DAY


def forecast_last_week(
    raw_df: DataFrame, event_types: Collection[str] = MONITORED_TYPES
) -> DataFrame:
    """Return forecast and actual hourly event counts for the last week of the log.

    The forecast is the median of three estimates: the same hour one week earlier, the same hour
    two weeks earlier, and the previous week's median for that hour of day. Weekly seasonality
    affects two estimates and is preserved; a one-off such as a flash sale affects one and is not.
    """
    spark = raw_df.sparkSession
    log_start, log_end = raw_df.agg(
        day_start(F.min("dt")), day_start(F.max("dt")) + DAY
    ).first()
    if log_start is None:
        return create_empty_df(spark, FORECAST_SCHEMA)
    hour, week_start = F.col("hour"), log_end - _WEEK
    hour_spine = spark.range(
        log_end - 3 * _WEEK, log_end, HOUR, numPartitions=1
    ).select(
        F.col("id").alias("hour"),
        F.explode(F.lit(list(event_types))).alias("event_type"),
    )
    counts = count_hourly_events(raw_df.filter(is_event_type(*event_types)))
    series = hour_spine.join(counts, ["hour", "event_type"], "left").fillna(0)

    hour_window = Window.partitionBy("event_type", hour_of_day("hour"))
    one_week_lag, two_week_lag = (
        F.lag("events", weeks * WEEK_DAYS).over(hour_window.orderBy("hour"))
        for weeks in (1, 2)
    )
    estimates = F.array(
        one_week_lag,
        F.when(hour - 2 * _WEEK >= log_start, two_week_lag).otherwise(one_week_lag),
        F.median(
            F.when(hour.between(week_start - _WEEK, week_start - 1), F.col("events"))
        ).over(hour_window),
    )
    return (
        series.withColumn("forecast", F.sort_array(estimates)[1])
        .filter(hour >= week_start)
        .select(
            format_epoch_time("hour").alias("hour_start"),
            "event_type",
            F.col("events").alias("actual"),
            "forecast",
        )
    )
