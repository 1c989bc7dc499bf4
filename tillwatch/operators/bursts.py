"""Burst detection: flag users who act faster than a person could within a short time window."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import zero_if_null
from tillwatch.functions.times import format_epoch_day, format_epoch_time
from tillwatch.operators.cleaning import drop_null_users
from tillwatch.operators.sizing import repartition_by_keys
from tillwatch.operators.timeline import (
    block_window,
    merge_spans,
    is_original_row,
    repartition_by_time_block,
    timed,
    filter_timed_user_events,
    trailing_sum,
)
from tillwatch.schema import USER_DAY_KEY
from tillwatch.sources.inputs import create_literal_df

_HITS_PER_CHUNK = 10_000


@dataclass(frozen=True)
class BurstRule:
    """A burst is ``min_actions`` actions whose times span at most ``max_seconds``."""

    min_actions: int = 5
    max_seconds: int = 1

    def __post_init__(self):
        if self.min_actions < 1 or self.max_seconds < 0:
            raise ValueError(f"{self} needs at least one action and no negative span")


DEFAULT_RULE = BurstRule()


def _count_per_second(actions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return actions.groupBy(*keys, "second").agg(F.count("*").alias("actions"))


def count_actions_per_second(
    raw: DataFrame, keys: Sequence[str] = USER_DAY_KEY
) -> DataFrame:
    """Count the distinct ``actions`` in raw rows per key and valid ``second``."""
    actions = filter_timed_user_events(raw).select(*keys, "second", "item_id")
    return _count_per_second(
        repartition_by_keys(actions, *keys, "second").distinct(), keys
    )


def count_clean_actions_per_second(clean: DataFrame) -> DataFrame:
    """Like :func:`count_actions_per_second` per user and day, for already deduplicated rows."""
    return _count_per_second(
        repartition_by_keys(timed(clean), *USER_DAY_KEY, "second"), USER_DAY_KEY
    )


def find_burst_users(
    per_second: DataFrame, rule: BurstRule = DEFAULT_RULE
) -> DataFrame:
    """Return the (``user_id``, ``dt``) pairs with a burst, given per-second action counts."""
    rolling_count = trailing_sum(
        "actions", block_window(USER_DAY_KEY), rule.max_seconds
    )
    counts = repartition_by_time_block(
        per_second, USER_DAY_KEY, rule.max_seconds
    ).withColumn("recent", rolling_count)
    return (
        counts.filter(F.col("recent") >= rule.min_actions)
        .select(*USER_DAY_KEY)
        .distinct()
    )


def find_burst_hits(raw: DataFrame, rule: BurstRule = DEFAULT_RULE) -> DataFrame:
    """Return every burst, identified by its first action's sequence number within the user-day.

    Each second is assigned a range of sequence numbers to avoid numbering individual actions. The
    hits that start in one second and end in another come from intersecting two such ranges.
    """
    window = block_window(USER_DAY_KEY)
    original_actions = F.when(is_original_row(), F.col("actions")).otherwise(0)
    full_block_window = Window.partitionBy(*USER_DAY_KEY, "block")
    per_second = repartition_by_time_block(
        count_actions_per_second(raw), USER_DAY_KEY, rule.max_seconds
    ).withColumns(
        {
            # Numbering starts at the block's first original action, so replicated rows are below 1.
            "last_no": F.sum("actions").over(window)
            - F.sum(F.col("actions") - original_actions).over(full_block_window),
            "closes_block": F.lead("second").over(window).isNull(),
        }
    )
    trailing_window = window.rangeBetween(-rule.max_seconds, 0)
    per_second = per_second.withColumns(
        {
            "ends_burst": F.sum("actions").over(trailing_window) >= rule.min_actions,
            "starts": F.collect_list(F.struct("second", "actions", "last_no")).over(
                trailing_window
            ),
        }
    ).filter(is_original_row() & (F.col("ends_burst") | F.col("closes_block")))

    prior_blocks_window = (
        Window.partitionBy(*USER_DAY_KEY)
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    offset = zero_if_null(
        F.sum(F.when(F.col("closes_block"), F.col("last_no"))).over(prior_blocks_window)
    )
    burst_ends = (
        repartition_by_keys(per_second, *USER_DAY_KEY)
        .withColumn("offset", offset)
        .filter("ends_burst")
    )
    lead_offset = rule.min_actions - 1
    before_start = F.col("start.last_no") - F.col("start.actions")
    before_end = F.col("last_no") - F.col("actions")
    hit_ranges = burst_ends.withColumn("start", F.explode("starts")).select(
        "dt",
        "user_id",
        (
            F.col("offset") + F.greatest(before_start, before_end - lead_offset) + 1
        ).alias("from_no"),
        (
            F.col("offset") + F.least("start.last_no", F.col("last_no") - lead_offset)
        ).alias("to_no"),
        format_epoch_time("start.second").alias("start_time"),
        format_epoch_time("second").alias("end_time"),
        (F.col("second") - F.col("start.second")).alias("span_seconds"),
    )
    chunks = hit_ranges.filter(F.col("from_no") <= F.col("to_no")).withColumn(
        "from_no",
        F.explode(
            F.sequence("from_no", "to_no", F.lit(_HITS_PER_CHUNK).cast("bigint"))
        ),
    )
    action_numbers = F.sequence(
        "from_no", F.least("to_no", F.col("from_no") + _HITS_PER_CHUNK - 1)
    )
    return chunks.repartition(*USER_DAY_KEY, "from_no").select(
        "dt",
        "user_id",
        F.explode(action_numbers).alias("action_no"),
        "start_time",
        "end_time",
        "span_seconds",
    )


def build_burst_episodes(raw: DataFrame, rule: BurstRule = DEFAULT_RULE) -> DataFrame:
    """Merge each user's overlapping bursts into episodes, including across day boundaries."""
    window = block_window(["user_id"])
    trailing_window = window.rangeBetween(-rule.max_seconds, 0)
    per_second = count_actions_per_second(raw, ["user_id"])
    # Look back twice the span so that any earlier overlapping burst is fully within the block.
    counts = repartition_by_time_block(
        per_second, ["user_id"], 2 * rule.max_seconds
    ).withColumns(
        {
            "start": F.min("second").over(trailing_window),
            "end": F.col("second"),
            "recent": F.sum("actions").over(trailing_window),
            "so_far": F.sum("actions").over(window),
        }
    )
    incremental_count = F.least(
        "recent", F.col("so_far") - F.lag("so_far").over(window)
    )
    bursts = counts.filter(F.col("recent") >= rule.min_actions)
    bursts = bursts.withColumn("actions", incremental_count).filter(is_original_row())
    segments = merge_spans(bursts, ["user_id", "block"], 0, ["actions"])

    segment_window = Window.partitionBy("user_id", "block").orderBy("end")
    is_interior = (
        F.lag("end").over(segment_window).isNotNull()
        & F.lead("end").over(segment_window).isNotNull()
    )
    # Only a block's first and last segments can merge across blocks; partition the rest by block.
    segments = segments.withColumn("lane", F.when(is_interior, F.col("block")))
    return merge_spans(segments, ["user_id", "lane"], 0, ["actions"]).select(
        "user_id",
        format_epoch_time("start").alias("start_time"),
        format_epoch_time("end").alias("end_time"),
        "actions",
        (format_epoch_day("start") != format_epoch_day("end")).alias(
            "crosses_midnight"
        ),
    )


def sweep_thresholds(
    raw: DataFrame,
    labels: DataFrame,
    action_counts: Sequence[int] = (3, 4, 5, 8, 10),
    spans: Sequence[int] = (1, 2, 10, 60),
) -> DataFrame:
    """Backtest every threshold combination against each user's ``label`` (1 means abuse).

    A single pass computes each user-day's peak action count for every span, so evaluating a
    combination only requires a comparison with that peak.
    """
    window = block_window(USER_DAY_KEY)
    rolling_counts = {
        f"peak_{span}": trailing_sum("actions", window, span) for span in spans
    }
    peaks = (
        repartition_by_time_block(
            count_actions_per_second(raw), USER_DAY_KEY, max(spans)
        )
        .withColumns(rolling_counts)
        .filter(F.col(f"peak_{max(spans)}") >= min(action_counts))
        .groupBy(*USER_DAY_KEY)
        .agg(*(F.max(name).alias(name) for name in rolling_counts))
    )
    threshold_columns = ["min_actions", "max_seconds"]
    grid = [(count, span) for count in action_counts for span in spans]
    predictions = F.array(
        *(
            F.struct(F.lit(count), F.lit(span), F.col(f"peak_{span}") >= count)
            for count, span in grid
        )
    )
    flags = peaks.select(
        "user_id", F.inline(predictions).alias(*threshold_columns, "flagged")
    )
    flagged_users = (
        flags.filter("flagged").groupBy("user_id", *threshold_columns).count()
    )
    hit_counts = (
        flagged_users.join(labels, "user_id", "left")
        .groupBy(*threshold_columns)
        .agg(
            F.sum("count").alias("flagged_days"),
            F.count("*").alias("flagged_users"),
            F.count_if(F.col("label") == 1).alias("true_hits"),
            F.count_if(F.col("label") == 0).alias("false_hits"),
        )
    )
    active_users = drop_null_users(raw).select("user_id").distinct()
    abuser_count = (
        labels.filter(F.col("label") == 1)
        .join(active_users, "user_id")
        .agg(F.count("*"))
        .scalar()
    )
    thresholds = create_literal_df(
        raw.sparkSession,
        (dict(zip(threshold_columns, values, strict=True)) for values in grid),
        "min_actions int, max_seconds int",
    )
    report = thresholds.join(hit_counts, threshold_columns, "left").fillna(0)
    true_positives = F.col("true_hits")
    return report.withColumn("missed", abuser_count - true_positives).withColumns(
        {
            "hit_precision": F.try_divide(
                true_positives, true_positives + F.col("false_hits")
            ),
            "hit_recall": F.try_divide(
                true_positives, true_positives + F.col("missed")
            ),
        }
    )
