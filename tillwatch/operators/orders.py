"""Correlate orders with earlier and later events for the same user and item."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import is_non_empty, is_event_type, event_type_index
from tillwatch.functions.times import DAY, MINUTE, floor_to, format_epoch_time
from tillwatch.operators.blacklist import with_listed_flag
from tillwatch.operators.sizing import (
    deduplicate_rows,
    rebalance_by_keys,
    repartition_by_keys,
)
from tillwatch.operators.timeline import filter_timed_user_events
from tillwatch.schema import CART, ORDER, PAY, VIEW

PAYMENT_TIMEOUT_SECONDS = 30 * MINUTE

# Event types in funnel order, mapped to their output count columns.
FUNNEL_STAGES = {VIEW: "viewed", CART: "carted", ORDER: "ordered", PAY: "paid"}

_PURCHASE_KEYS = ["user_id", "item_id"]


def filter_item_events(raw_df: DataFrame, *event_types: str) -> DataFrame:
    """Keep events of the given types with a user, an item and a valid time, and add ``second``."""
    return filter_timed_user_events(
        raw_df.filter(is_event_type(*event_types) & is_non_empty("item_id"))
    )


def enrich_orders(
    events: DataFrame, payment_timeout: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Add payment and view details to each distinct order from :func:`filter_item_events`.

    ``paid`` is true if a payment followed within ``payment_timeout`` seconds. ``just_viewed`` is
    true if a view preceded the order in the same time slot of that length; otherwise ``last_view``
    is the latest earlier view. Only the first and last view and payment per slot are needed, so a
    user who polls one item all day aggregates to a few dozen rows.
    """
    slot_seconds = payment_timeout + 1
    events = events.withColumn("slot", floor_to("second", slot_seconds))
    second = F.col("second")
    view_time = F.when(is_event_type(VIEW), second)
    pay_time = F.when(is_event_type(PAY), second)
    slot_stats = events.groupBy(*_PURCHASE_KEYS, "slot").agg(
        F.min(view_time).alias("first_view"),
        F.max(view_time).alias("last_view"),
        F.min(pay_time).alias("first_pay"),
        F.max(pay_time).alias("last_pay"),
        F.bool_or(is_event_type(ORDER)).alias("has_order"),
    )
    slot_window = Window.partitionBy(*_PURCHASE_KEYS).orderBy("slot")
    preceding_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    slot_stats = slot_stats.withColumns(
        {
            "last_view": F.max("last_view").over(preceding_window),
            "next_pay": F.lead("first_pay").over(slot_window),
        }
    ).filter("has_order")
    orders = (
        events.filter(is_event_type(ORDER))
        .select(*_PURCHASE_KEYS, "slot", "second")
        .distinct()
    )
    is_paid = (F.col("last_pay") >= second) | (
        F.col("next_pay") <= second + payment_timeout
    )
    return orders.join(slot_stats, [*_PURCHASE_KEYS, "slot"]).select(
        *_PURCHASE_KEYS,
        "second",
        is_paid.eqNullSafe(True).alias("paid"),
        (F.col("first_view") <= second).eqNullSafe(True).alias("just_viewed"),
        "last_view",
    )


def find_orders_without_views(raw_df: DataFrame, view_within: int = DAY) -> DataFrame:
    """Return orders for items the user had not viewed in the preceding ``view_within`` seconds."""
    if view_within < PAYMENT_TIMEOUT_SECONDS:
        raise ValueError(
            f"view_within must be at least {PAYMENT_TIMEOUT_SECONDS} seconds"
        )
    orders = enrich_orders(filter_item_events(raw_df, VIEW, ORDER, PAY))
    has_recent_view = (F.col("second") - F.col("last_view") <= view_within).eqNullSafe(
        True
    )
    return orders.filter(~F.col("just_viewed") & ~has_recent_view).select(
        *_PURCHASE_KEYS,
        format_epoch_time("second").alias("order_time"),
        format_epoch_time("last_view").alias("last_view_time"),
        "paid",
    )


def compute_purchase_funnel(raw_df: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count the user-item pairs reaching each funnel stage, by day and blacklist status.

    A stage counts only if the previous stage has already been reached. Events are deduplicated
    before the window sort, so a user who polls one item contributes at most four rows per second.
    """
    journey_keys = [*_PURCHASE_KEYS, "dt"]
    step = event_type_index(*FUNNEL_STAGES).alias("step")
    steps = deduplicate_rows(
        filter_item_events(raw_df, *FUNNEL_STAGES).select(*journey_keys, "second", step)
    )
    steps = repartition_by_keys(steps, *journey_keys)
    journey_window = Window.partitionBy(*journey_keys).orderBy("second", "step")
    previous_reached = F.lit(True)
    for index, stage in enumerate(FUNNEL_STAGES.values()):
        steps = steps.withColumn(stage, (F.col("step") == index) & previous_reached)
        previous_reached = F.bool_or(stage).over(
            journey_window.rowsBetween(Window.unboundedPreceding, 0)
        )
    journeys = steps.groupBy(*journey_keys).agg(
        *(F.max(stage).alias(stage) for stage in FUNNEL_STAGES.values())
    )
    user_days = rebalance_by_keys(journeys, "dt", "user_id").groupBy("dt", "user_id")
    user_counts = user_days.agg(
        *(F.count_if(stage).alias(stage) for stage in FUNNEL_STAGES.values())
    )
    return (
        with_listed_flag(user_counts.filter(F.col("viewed") > 0), alerts)
        .groupBy("dt", "listed")
        .agg(*(F.sum(stage).alias(stage) for stage in FUNNEL_STAGES.values()))
    )
