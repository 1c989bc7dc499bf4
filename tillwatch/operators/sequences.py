"""Frequent pattern mining and anomaly scoring for user event sequences."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.bits import bit_mask, has_bit
from tillwatch.functions.columns import is_event_type, zero_if_null, event_type_index
from tillwatch.functions.times import HOUR, floor_to
from tillwatch.operators.blacklist import with_listed_flag
from tillwatch.operators.sizing import deduplicate_rows, repartition_by_keys
from tillwatch.operators.staging import Staged
from tillwatch.operators.timeline import (
    with_previous_distinct_value,
    filter_timed_user_events,
)
from tillwatch.schema import EVENT_TYPES, USER_DAY_KEY

_TYPES = sorted(EVENT_TYPES)
_TYPE_INDICES = range(len(_TYPES))


def _steps(raw_df: DataFrame) -> DataFrame:
    """Return timestamped user events of known types, with the type's alphabetical index as ``kind``."""
    events = filter_timed_user_events(raw_df.filter(is_event_type(*_TYPES)))
    return events.select(
        *USER_DAY_KEY, "second", event_type_index(*_TYPES).alias("kind")
    )


def score_sequence_surprisal(raw_df: DataFrame) -> DataFrame:
    """Score each user-day by how unlikely its transitions between event types are.

    The model is a Markov chain fitted on the whole log with add-one (Laplace) smoothing. The score
    is the mean negative log probability.
    """
    num_types = F.lit(len(_TYPES))
    positions = _steps(raw_df).withColumn(
        "position", F.col("second") * num_types + F.col("kind")
    )
    # Each user-day, like the transition matrix itself, has at most one row per pair of the six types.
    transitions = Staged(
        with_previous_distinct_value(positions, USER_DAY_KEY, "position")
        .filter(F.col("previous").isNotNull())
        .groupBy(
            *USER_DAY_KEY,
            F.pmod("previous", num_types).alias("source"),
            F.pmod("position", num_types).alias("target"),
        )
        .agg(F.count("*").alias("times"))
    ).rows
    source_total = F.sum("count").over(Window.partitionBy("source"))
    neg_log_prob = -F.log((F.col("count") + 1) / (source_total + num_types))
    global_counts = transitions.groupBy("source", "target").agg(
        F.sum("times").alias("count")
    )
    mean_surprisal = F.sum(F.col("times") * F.col("cost")) / F.sum("times")
    return (
        transitions.join(
            F.broadcast(global_counts.withColumn("cost", neg_log_prob)),
            ["source", "target"],
        )
        .groupBy("dt", "user_id")
        .agg(F.sum("times").alias("transitions"), mean_surprisal.alias("surprise"))
    )


def _group_into_phases(events: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Group events by type and by the bitmasks of types strictly ``before`` and ``after`` them.

    ``before`` only gains bits and ``after`` only loses them, so a partition has at most 13 groups
    (phases) per type.
    """

    def preceding_types_mask(sort_col: Column) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_col)
        window = window.rangeBetween(Window.unboundedPreceding, -1)
        return zero_if_null(F.bit_or(bit_mask("kind")).over(window))

    events_with_masks = repartition_by_keys(events, *partition_cols).withColumns(
        {
            "before": preceding_types_mask(F.asc("second")),
            "after": preceding_types_mask(F.desc("second")),
        }
    )
    return events_with_masks.groupBy(*partition_cols, "kind", "before", "after").agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )


def mine_frequent_patterns(
    raw_df: DataFrame, alerts: DataFrame, min_support: float = 0.05
) -> DataFrame:
    """Find frequent sequences of two to four event types, separately for blacklisted and other users.

    A user-day contains a pattern if and only if the earliest end of its head (the first two types)
    precedes the latest start of its tail (the remaining types). Those times always fall on the
    first or last event of a phase, so only those events are kept for each hour, and a user-day of
    any length reduces to 78 timestamps.
    """
    hourly_events = deduplicate_rows(_steps(raw_df)).withColumn(
        "hour", floor_to("second", HOUR)
    )
    boundary_events = _group_into_phases(hourly_events, [*USER_DAY_KEY, "hour"]).select(
        *USER_DAY_KEY,
        "kind",
        F.explode(F.array_distinct(F.array("first", "last"))).alias("second"),
    )

    def earliest_end(first_type: int, second_type: int) -> Column:
        ends_head = (F.col("kind") == second_type) & has_bit(
            "before", F.lit(first_type)
        )
        return F.min(F.when(ends_head, F.col("first")))

    def latest_start(first_type: int, second_type: int | None = None) -> Column:
        tail_completes = (
            F.lit(True) if second_type is None else has_bit("after", F.lit(second_type))
        )
        return F.max(
            F.when((F.col("kind") == first_type) & tail_completes, F.col("last"))
        )

    type_pairs = list(product(_TYPE_INDICES, repeat=2))
    tails = [*product(_TYPE_INDICES), *type_pairs]
    # Index 0 is the empty head or tail. Together they match every user-day, giving the total count.
    user_days = _group_into_phases(boundary_events, list(USER_DAY_KEY)).groupBy(
        *USER_DAY_KEY
    )
    user_days = user_days.agg(
        F.array(F.lit(2**62), *(earliest_end(*head) for head in type_pairs)).alias(
            "ends"
        ),
        F.array(F.lit(2**62 + 1), *(latest_start(*tail) for tail in tails)).alias(
            "starts"
        ),
    )
    pattern_counts = (
        with_listed_flag(user_days, alerts)
        .select("listed", "starts", F.posexplode("ends").alias("head", "end"))
        .filter(F.col("end").isNotNull())
        .select("listed", "head", "end", F.posexplode("starts").alias("tail", "start"))
        .filter(F.col("end") < F.col("start"))
        .groupBy("listed", "head", "tail")
        .agg(F.count("*").alias("user_days"))
    )

    def format_subpattern(subpatterns: list[tuple[int, ...]], index_col: str) -> Column:
        labels = [
            ">".join(_TYPES[type_index] for type_index in subpattern)
            for subpattern in subpatterns
        ]
        return F.get(F.lit(labels), F.col(index_col) - 1)

    support = F.col("user_days") / F.max("user_days").over(Window.partitionBy("listed"))
    pattern = F.concat_ws(
        ">", format_subpattern(type_pairs, "head"), format_subpattern(tails, "tail")
    )
    return (
        pattern_counts.withColumn("support", support)
        .filter((F.col("head") > 0) & (F.col("support") >= min_support))
        .select("listed", pattern.alias("pattern"), "user_days", "support")
    )
