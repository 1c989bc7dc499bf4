"""Compact sketches for approximate queries over the log, with known error bounds."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.bits import WORD_BITS, bit_mask
from tillwatch.functions.columns import is_non_empty
from tillwatch.functions.times import DAY, WEEK_DAYS, day_start
from tillwatch.operators.blacklist import listed_users, with_listed_flag
from tillwatch.operators.cleaning import drop_null_users
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.sizing import rebalance_by_keys
from tillwatch.operators.timeline import count_gaps, filter_timed_user_events
from tillwatch.schema import USER_DAY_KEY

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14
SKETCH_SCHEMA = "id_kind string, sketch binary, dt string"

GAP_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A Bloom filter block is four words plus its index: 36 bytes for 11 users, 0.03% false positives.
_BLOOM_WORD_COLUMNS = [f"word_{i}" for i in range(4)]
_USERS_PER_BLOCK = 11
_BLOCKS_PER_FILE = 2_000_000


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing so that empty strings count."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
    )


def distinct_estimate(value: Column) -> Column:
    """Aggregate to an approximate distinct count of non-null values, exact up to a few hundred."""
    return F.hll_sketch_estimate(distinct_sketch(value))


def estimate_profiles(cleaned_events: DataFrame) -> DataFrame:
    """Return the exact action count and approximate distinct IP count per user and day."""
    user_days = rebalance_by_keys(cleaned_events, *USER_DAY_KEY).groupBy(*USER_DAY_KEY)
    profiles = user_days.agg(
        F.count("*").alias("total_actions"),
        distinct_estimate(F.col("ip_address")).alias("unique_ip_estimate"),
    )
    return profiles.select("dt", "user_id", "total_actions", "unique_ip_estimate")


def build_daily_id_sketches(
    raw_events: DataFrame,
    id_columns: Sequence[str] = ("user_id", "device_id", "ip_address"),
) -> DataFrame:
    """Build one bounded-size sketch of the non-empty values per day and ID column."""
    sketches = raw_events.groupBy("dt").agg(
        *(
            distinct_sketch(F.when(is_non_empty(column), F.col(column))).alias(column)
            for column in id_columns
        )
    )
    return sketches.unpivot("dt", list(id_columns), "id_kind", "sketch")


def estimate_active_ids(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct counts.

    Requires only the output of :func:`build_daily_id_sketches`.
    """
    cumulative_window = Window.partitionBy("id_kind").orderBy(day_start("dt"))
    weekly_window = cumulative_window.rangeBetween(-(WEEK_DAYS - 1) * DAY, 0)
    return sketches.select(
        "dt",
        "id_kind",
        F.hll_sketch_estimate("sketch").alias("daily_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(weekly_window)).alias(
            "weekly_estimate"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_estimate"
        ),
    )


def compute_gap_quantiles(
    raw_events: DataFrame,
    alerts: DataFrame,
    quantiles: Mapping[str, float] = GAP_QUANTILES,
) -> DataFrame:
    """Compute daily quantiles of the seconds between a user's actions, by blacklist status.

    Gaps are whole seconds, so the histogram size is bounded by the time range and the quantiles
    derived from it are exact.
    """
    actions = (
        filter_timed_user_events(raw_events)
        .select(*USER_DAY_KEY, "second", "item_id")
        .distinct()
    )
    group_keys = ["dt", "listed"]
    histogram = (
        with_listed_flag(count_gaps(actions, USER_DAY_KEY), alerts)
        .groupBy(*group_keys, "gap")
        .agg(F.sum("gaps").alias("gaps"))
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative_share = F.sum("gaps").over(group_window.orderBy("gap")) / F.sum(
        "gaps"
    ).over(group_window)
    return (
        histogram.withColumn("share", cumulative_share)
        .groupBy(*group_keys)
        .agg(
            F.sum("gaps").alias("gaps"),
            *(
                F.min(F.when(F.col("share") >= quantile, F.col("gap"))).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )


def find_heavy_hitters(
    raw_events: DataFrame,
    id_columns: Sequence[str] = ("user_id", "ip_address", "device_id", "item_id"),
    min_share: float = 0.002,
) -> DataFrame:
    """Find values that account for at least ``min_share`` of their column's non-empty rows.

    Each task builds a frequent-items sketch per column, so individual values are never shuffled.
    The frequency error is below ``min_share / 4``. The reporting threshold is ``0.75 * min_share``,
    so no value above ``min_share`` is missed and none below ``min_share / 2`` is returned.
    """
    max_items_tracked = round(20 / min_share)
    top_k = round(2 / min_share)
    values = raw_events.select(
        *(
            F.when(is_non_empty(column), F.col(column)).alias(column)
            for column in id_columns
        )
    )
    values = values.unpivot([], list(id_columns), "id_kind", "id_value").dropna()
    # Merge in two stages so that no single task has to combine the sketches of a million tasks.
    merge_group = F.floor(F.spark_partition_id() / 1000).alias("merge_group")
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("id_value"), F.lit(max_items_tracked)
    )
    partial_sketches = (
        values.select("*", merge_group)
        .groupBy("id_kind", "merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("kind_rows"))
    )
    merged_sketches = partial_sketches.groupBy("id_kind").agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("kind_rows").alias("kind_rows"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    candidates = merged_sketches.select(
        "id_kind", F.inline(top_items).alias("id_value", "rows_estimate"), "kind_rows"
    )
    return candidates.filter(
        F.col("rows_estimate") >= 0.75 * min_share * F.col("kind_rows")
    )


def _bloom_block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(num_blocks)).cast("int").alias("block")


def _bloom_bit_masks() -> dict[str, Column]:
    """Return masks for the two bits a user sets in each word of their Bloom filter block."""
    position_hash = F.xxhash64("user_id", F.lit("bits"))

    def hash_bit_mask(index: int) -> Column:
        return bit_mask(
            F.pmod(F.shiftright(position_hash, 6 * index), F.lit(WORD_BITS))
        )

    return {
        word: hash_bit_mask(2 * i).bitwiseOR(hash_bit_mask(2 * i + 1))
        for i, word in enumerate(_BLOOM_WORD_COLUMNS)
    }


def blacklist_filter(alerts: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter of blacklisted users, with one row per non-empty block."""
    users = listed_users(alerts)
    num_blocks = users.count() // _USERS_PER_BLOCK + 1
    word_aggregates = (
        F.bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()
    )
    bloom_filter = (
        users.groupBy(_bloom_block_index(num_blocks))
        .agg(*word_aggregates)
        .withColumn("blocks", F.lit(num_blocks))
    )
    return bloom_filter.repartition(num_blocks // _BLOCKS_PER_FILE + 1, "block")


def screen_users(raw_events: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Check every active user against a :func:`blacklist_filter`, with no false negatives."""
    size_row = bloom_filter.select("blocks").first()
    users = (
        drop_null_users(raw_events)
        .groupBy("user_id")
        .agg(F.count("*").alias("raw_rows"))
    )
    users = users.select("*", _bloom_block_index(size_row.blocks if size_row else 1))
    all_bits_set = reduce(
        and_,
        (
            F.col(word).bitwiseAND(mask) == mask
            for word, mask in _bloom_bit_masks().items()
        ),
    )
    return lookup_join(users, bloom_filter, ["block"], "left").select(
        "user_id", "raw_rows", all_bits_set.eqNullSafe(True).alias("maybe_listed")
    )
