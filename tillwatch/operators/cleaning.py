"""Event cleaning: parse raw rows, drop null users and deduplicate to one row per action."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.payloads import parse_event
from tillwatch.functions.times import format_epoch_day, epoch_second
from tillwatch.operators.sizing import (
    deduplicate_rows,
    repartition_by_keys,
    repartition_by_key_range,
)
from tillwatch.schema import ACTION_DETAIL_COLUMNS, ACTION_KEY, EVENT_FIELDS


def parse_event_payloads(
    rows: DataFrame, payload: str, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Replace a JSON string or binary column with its event fields, dropping invalid payloads."""
    parsed = rows.withColumn("event", parse_event(payload, fields))
    return parsed.filter(F.col("event").isNotNull()).select(
        "event.*", *rows.drop(payload).columns
    )


def drop_null_users(events: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id``. Empty strings are kept."""
    return events.filter(F.col("user_id").isNotNull())


def deduplicate_events(
    events: DataFrame, day: str = "dt", in_day_order: bool = False, **aggregates: Column
) -> DataFrame:
    """Keep one row per day and action key, with optional aggregates over its duplicates.

    The row with the smallest detail values is kept intact, so the result is independent of row
    order. This requires a sort, so large inputs are repartitioned first. With ``in_day_order``, the
    output is evenly range-partitioned and sorted by day, ready for a write partitioned by day.
    """
    if in_day_order:
        grouped = repartition_by_key_range(events, day, *ACTION_KEY).groupBy(
            day, *ACTION_KEY
        )
    else:
        grouped = repartition_by_keys(events, *ACTION_KEY, day).groupBy(
            *ACTION_KEY, day
        )
    deduplicated = grouped.agg(
        F.min(F.struct(*ACTION_DETAIL_COLUMNS)).alias("details"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    return deduplicated.select("*", "details.*").select(*EVENT_FIELDS, day, *aggregates)


def clean_events(raw: DataFrame) -> DataFrame:
    """Drop rows with a null user and deduplicate within each day. Values are not modified."""
    return deduplicate_events(drop_null_users(raw))


def get_distinct_action_keys(raw: DataFrame) -> DataFrame:
    """Return only the keys of :func:`clean_events`, which is cheaper than computing full rows."""
    return deduplicate_rows(drop_null_users(raw).select(*ACTION_KEY, "dt"))


def compute_clean_upserts(target: DataFrame, raw_batch: DataFrame) -> DataFrame:
    """Clean ``raw_batch`` and return the rows to upsert into the clean ``target`` table.

    ``merge_action`` is 'inserted' for a new action and 'updated' when an incoming duplicate takes
    precedence over the stored row.
    """
    keys = [*ACTION_KEY, "dt"]
    existing = target.select(
        F.struct(*keys).alias("key"), F.struct(*ACTION_DETAIL_COLUMNS).alias("stored")
    )
    incoming = clean_events(raw_batch)
    joined = incoming.join(
        existing,
        [incoming[name].eqNullSafe(existing.key[name]) for name in keys],
        "left",
    )
    merge_action = F.when(F.col("stored").isNull(), "inserted").when(
        F.struct(*ACTION_DETAIL_COLUMNS) < F.col("stored"), "updated"
    )
    changes = joined.select(*incoming.columns, merge_action.alias("merge_action"))
    return changes.filter(F.col("merge_action").isNotNull())


def exclude_matching_actions(events: DataFrame, others: DataFrame) -> DataFrame:
    """Anti-join ``events`` with ``others`` on day and action key, using null-safe equality."""
    keys = [*ACTION_KEY, "dt"]
    excluded = others.select(F.struct(*keys).alias("key"))
    return events.join(
        excluded, [events[name].eqNullSafe(excluded.key[name]) for name in keys], "anti"
    )


def reassign_to_event_day(raw: DataFrame, in_day_order: bool = False) -> DataFrame:
    """Clean events by event day, falling back to the arrival day if the event time is invalid.

    ``first_dt`` and ``last_dt`` are the earliest and latest arrival days among an event's
    duplicates. For ``in_day_order``, see :func:`deduplicate_events`.
    """
    event_day = F.coalesce(format_epoch_day(epoch_second("event_time")), "dt")
    events = drop_null_users(raw).withColumn("event_day", event_day)
    arrival_aggregates = {"first_dt": F.min("dt"), "last_dt": F.max("dt")}
    return deduplicate_events(events, "event_day", in_day_order, **arrival_aggregates)


def build_arrival_report(reassigned_events: DataFrame) -> DataFrame:
    """Count events that arrived late, early or on multiple days, per event day."""
    return reassigned_events.groupBy("event_day").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("first_dt") > F.col("event_day")).alias("late_events"),
        F.count_if(F.col("first_dt") < F.col("event_day")).alias("early_events"),
        F.count_if(F.col("first_dt") != F.col("last_dt")).alias("cross_day_repeats"),
    )
