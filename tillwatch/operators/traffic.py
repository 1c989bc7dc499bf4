"""Traffic metrics per event type. As in the streaming counters, duplicates are counted."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import is_non_empty, is_event_type, zero_if_null
from tillwatch.functions.payloads import parse_event
from tillwatch.functions.times import (
    DAY,
    HOUR,
    WEEK_DAYS,
    day_start,
    floor_to,
    hour_of_day,
    format_epoch_time,
    utc_day,
)
from tillwatch.operators.cleaning import parse_event_payloads, drop_null_users
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.timeline import timed
from tillwatch.schema import ACTION_KEY, COUNTER_PREFIX, LIVE_FIELDS, MONITORED_TYPES


def count_daily_traffic(
    raw_events: DataFrame, monitored_types: Mapping[str, str] = MONITORED_TYPES
) -> DataFrame:
    """Return daily counts for each monitored type, their total, other types and untyped rows."""
    return raw_events.groupBy("dt").agg(
        *(
            F.count_if(is_event_type(event_type)).alias(name)
            for event_type, name in monitored_types.items()
        ),
        F.count_if(is_event_type(*monitored_types)).alias("total_traffic"),
        F.count_if(is_non_empty("event_type") & ~is_event_type(*monitored_types)).alias(
            "other_count"
        ),
        (F.count("*") - F.count_if(is_non_empty("event_type"))).alias("untyped_count"),
    )


def compute_hourly_rates(raw_events: DataFrame) -> DataFrame:
    """Compute the event count, average rate and peak second per hour and event type."""
    counts_per_second = (
        timed(raw_events.filter(is_non_empty("event_type")))
        .groupBy("event_type", "second")
        .count()
    )
    hourly_rates = counts_per_second.groupBy(
        floor_to("second", HOUR).alias("hour"), "event_type"
    ).agg(
        F.sum("count").alias("events"),
        (F.sum("count") / HOUR).alias("per_second"),
        F.max("count").alias("peak_per_second"),
        format_epoch_time(
            F.max_by("second", F.col("count") * HOUR - F.col("second"))
        ).alias("peak_time"),
    )
    return hourly_rates.select(
        format_epoch_time("hour").alias("hour_start"), *hourly_rates.columns[1:]
    )


def count_hourly_events(raw_events: DataFrame) -> DataFrame:
    """Count ``events`` per event type and ``hour`` (the start of the hour in epoch seconds)."""
    events = timed(raw_events.filter(is_non_empty("event_type")))
    hour = floor_to("second", HOUR).alias("hour")
    return events.groupBy(hour, "event_type").agg(F.count("*").alias("events"))


def detect_traffic_spikes(
    raw_events: DataFrame, factor: float = 3, min_events: int = 10
) -> DataFrame:
    """Find hours exceeding ``factor`` times the type's same-hour median over the prior seven days.

    Excludes the log's first week, which lacks a full history, and any hours after its last day.
    """
    prior_week_window = (
        Window.partitionBy("event_type", hour_of_day("hour"))
        .orderBy("hour")
        .rangeBetween(-WEEK_DAYS * DAY, -DAY)
    )
    # Hours without events have no row. Sort descending so that the missing zeros fall at the end.
    prior_counts = F.sort_array(
        F.collect_list("events").over(prior_week_window), asc=False
    )
    hourly_counts = count_hourly_events(raw_events).withColumn(
        "baseline", zero_if_null(F.get(prior_counts, WEEK_DAYS // 2))
    )
    date_range = raw_events.agg(
        F.struct(F.min("dt").alias("first"), F.max("dt").alias("last"))
    ).scalar()
    in_evaluation_range = F.col("hour").between(
        day_start("span.first") + WEEK_DAYS * DAY, day_start("span.last") + DAY - 1
    )
    is_spike = (F.col("events") >= min_events) & (
        F.col("events") > factor * F.col("baseline")
    )
    spikes = hourly_counts.withColumn("span", date_range).filter(
        in_evaluation_range & is_spike
    )
    return spikes.select(
        format_epoch_time("hour").alias("hour_start"),
        "event_type",
        "events",
        "baseline",
    )


def topic_events(messages: DataFrame) -> DataFrame:
    """Parse topic messages into events, using the message's UTC date as ``dt``."""
    return parse_event_payloads(
        messages.select("msg_value", utc_day("msg_time").alias("dt")), "msg_value"
    )


def count_by_type(messages: DataFrame) -> DataFrame:
    """Count events per metric key as ``total``, for streaming or batch messages.

    Messages without a parseable event type are excluded. Query listeners and streaming progress
    reports expose their count as ``bad_records`` in the 'payloads' observed metrics.
    """
    has_event_type = is_non_empty("event.event_type").eqNullSafe(True)
    metric_key = F.concat(F.lit(COUNTER_PREFIX), "event.event_type").alias("metric_key")
    return (
        messages.select(parse_event("msg_value", LIVE_FIELDS).alias("event"))
        .observe("payloads", F.count_if(~has_event_type).alias("bad_records"))
        .filter(has_event_type)
        .groupBy(metric_key)
        .agg(F.count("*").alias("total"))
    )


def combine_batch_and_stream_counts(
    log_lines: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count events per day and type from cleaned batch data, or the stream for days without it."""
    batch_actions = (
        drop_null_users(
            parse_event_payloads(log_lines.select("line_text", "dt"), "line_text")
        )
        .groupBy(*ACTION_KEY, "dt")
        .agg(F.min(F.coalesce("event_type", F.lit(""))).alias("event_type"))
    )
    # Drop messages for days covered by batch data before parsing their payloads.
    dated_messages = messages.select("msg_value", utc_day("msg_time").alias("dt"))
    stream_events = parse_event_payloads(
        lookup_join(dated_messages, log_lines.select("dt").distinct(), ["dt"], "anti"),
        "msg_value",
    )
    events = batch_actions.select(
        "dt", "event_type", F.lit("batch").alias("origin")
    ).union(stream_events.select("dt", "event_type", F.lit("stream")))
    grouped_events = events.filter(is_non_empty("event_type")).groupBy(
        "dt", "event_type", "origin"
    )
    running_total = F.sum("events").over(Window.partitionBy("event_type").orderBy("dt"))
    return grouped_events.agg(F.count("*").alias("events")).withColumn(
        "running_total", running_total
    )
