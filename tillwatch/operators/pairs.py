"""Exact searches for user pairs with similar orders, without a full self-join on item.

Both searches generate candidates with :mod:`tillwatch.operators.overlaps` and then verify each
pair against the two users' full order histories.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import is_non_empty, is_event_type
from tillwatch.functions.times import MINUTE, format_epoch_time
from tillwatch.operators.overlaps import add_partner_prefix, candidate_pairs
from tillwatch.operators.staging import Staged
from tillwatch.operators.timeline import timed
from tillwatch.schema import ORDER

# Prevents floating-point error from excluding a pair that is exactly at a threshold.
_EPSILON = 1e-9


def filter_product_orders(raw_df: DataFrame) -> DataFrame:
    """Keep order events with a non-empty ``user_id`` and ``item_id``."""
    return raw_df.filter(
        is_event_type(ORDER) & is_non_empty("user_id") & is_non_empty("item_id")
    )


def get_user_item_pairs(raw_df: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``item_id``) pairs across all orders."""
    return filter_product_orders(raw_df).select("user_id", "item_id").distinct()


def _canonical_pair_columns() -> list[Column]:
    user_cols = ("user_id", "partner_user_id")
    return [F.least(*user_cols).alias("user_a"), F.greatest(*user_cols).alias("user_b")]


def _explode_neighbour_slots(visits: DataFrame, *steps: int) -> DataFrame:
    return visits.withColumn(
        "slot", F.explode(F.array(*(F.col("slot") + offset for offset in steps)))
    )


def _rank_visits(visits: Staged, min_items: int) -> Staged:
    """Build the candidate search input from visits. Visits in adjacent slots share a token."""
    # An item's crowding is its mean number of visits per slot, weighted by visit count.
    item_density = (
        visits.rows.groupBy("item_id", "slot")
        .count()
        .groupBy("item_id")
        .agg((F.sum(F.pow("count", 2)) / F.sum("count")).alias("crowding"))
    )
    rank = F.struct("crowding", "item_id").alias("rank")
    ranked = Staged(
        visits.join(item_density, "item_id").select(*visits.rows.columns, rank)
    )
    visit_counts = ranked.rows.groupBy("user_id", "rank").count()
    rank_desc_window = Window.partitionBy("user_id").orderBy(F.desc("rank"))
    eligible_users = (
        visit_counts.withColumn("place", F.row_number().over(rank_desc_window))
        .filter(F.col("place") <= min_items)
        .groupBy("user_id")
        .agg(F.collect_list("rank").alias("last_ranks"))
        .filter(F.size("last_ranks") == min_items)
        .join(
            visit_counts.groupBy("user_id").agg(F.sum("count").alias("size")), "user_id"
        )
    )
    search_input = _explode_neighbour_slots(
        ranked.join(eligible_users, "user_id"), 0, 1
    ).withColumns(
        {
            "token": F.xxhash64("item_id", "slot"),
            "rest": F.size(
                F.filter("last_ranks", lambda other_rank: other_rank >= F.col("rank"))
            ),
            "needed": F.lit(min_items),
            "needed_if_smaller": F.lit(min_items),
            "trail": F.array("times"),
        }
    )
    return ranked.succeeded_by(
        search_input.drop("item_id", "slot", "times", "last_ranks")
    )


def find_lockstep_pairs(
    raw_df: DataFrame, min_items: int = 3, max_gap: int = MINUTE
) -> DataFrame:
    """Find user pairs who order at least ``min_items`` items within ``max_gap`` seconds of each other.

    A visit aggregates a user's orders for one item in a time slot of that length. Its first and
    last timestamps determine whether and when it matches a visit in the same or an adjacent slot.
    """
    slot = F.floor(F.col("second") / (max_gap + 1)).alias("slot")
    visits = Staged(
        timed(filter_product_orders(raw_df))
        .groupBy("user_id", "item_id", slot)
        .agg(
            F.struct(
                F.min("second").alias("first"), F.max("second").alias("last")
            ).alias("times")
        )
    )

    def gap_between(visit: Column, other: Column) -> Column:
        return F.greatest(visit["first"], other["first"]) - F.least(
            visit["last"], other["last"]
        )

    gaps = (
        gap_between(F.get("trail", i), F.get("partner_trail", i))
        for i in range(min_items)
    )
    all_within_gap = F.greatest(F.lit(0), *gaps) <= max_gap
    ranked = _rank_visits(visits, min_items)
    candidates = candidate_pairs(ranked, min_items, lambda _: all_within_gap)
    ranked.discard()

    join_keys = ["item_id", "slot"]
    probes = _explode_neighbour_slots(visits.join(candidates, "user_id"), -1, 0, 1)
    matches = probes.join(
        add_partner_prefix(visits.rows, *join_keys), ["partner_user_id", *join_keys]
    )
    matches = matches.filter(
        gap_between(F.col("times"), F.col("partner_times")) <= max_gap
    )
    pairs = matches.groupBy(*_canonical_pair_columns()).agg(
        F.count_distinct("item_id").alias("shared_items"),
        format_epoch_time(
            F.min(F.greatest("times.first", "partner_times.first"))
        ).alias("first_meeting"),
    )
    return pairs.filter(F.col("shared_items") >= min_items)


def _rank_basket_items(
    links: Staged, min_items: int, overlap_ratio: float, smaller_overlap_ratio: float
) -> Staged:
    """Build the candidate search input from baskets, given the minimum overlap ratios.

    Items are bucketed into at most a few hundred popularity tiers, so a basket of any size is
    ranked from its tier counts without sorting its items.
    """
    tier = F.ceil(8 * F.log2(F.count("*"))).alias("tier")
    tiered_items = Staged(
        links.join(links.rows.groupBy("item_id").agg(tier), "item_id")
    )
    user_window = Window.partitionBy("user_id")
    tier_counts = tiered_items.rows.groupBy("user_id", "tier").count()
    tier_counts = tier_counts.select(
        "user_id",
        F.col("tier").alias("counted_tier"),
        F.sum("count").over(user_window).alias("size"),
        F.sum("count").over(user_window.orderBy(F.desc("tier"))).alias("rest"),
    )
    # Tier 0 holds the items that only one user ordered.
    tier_counts = tier_counts.filter(
        (F.col("size") >= min_items) & (F.col("counted_tier") > 0)
    )
    items = tiered_items.join(tier_counts, "user_id").filter(
        F.col("tier") == F.col("counted_tier")
    )
    return tiered_items.succeeded_by(
        items.select(
            "user_id",
            "size",
            "rest",
            F.xxhash64("item_id").alias("token"),
            F.struct("tier", "item_id").alias("rank"),
            (overlap_ratio * F.col("size")).alias("needed"),
            (smaller_overlap_ratio * F.col("size")).alias("needed_if_smaller"),
            F.array().cast("array<int>").alias("trail"),
        )
    )


def find_similar_buyers(
    raw_df: DataFrame, min_similarity: float = 0.6, min_items: int = 5
) -> DataFrame:
    """Find user pairs with at least ``min_items`` items each and Jaccard similarity >= ``min_similarity``."""

    def jaccard(overlap: Column) -> Column:
        return F.try_divide(overlap, F.col("size") + F.col("partner_size") - overlap)

    user_items = Staged(get_user_item_pairs(raw_df))
    overlap_ratio = min_similarity - _EPSILON
    smaller_overlap_ratio = 2 * overlap_ratio / (1 + overlap_ratio)
    ranked = _rank_basket_items(
        user_items, min_items, overlap_ratio, smaller_overlap_ratio
    )
    candidates = candidate_pairs(
        ranked,
        math.ceil(smaller_overlap_ratio * min_items),
        lambda max_overlap: jaccard(F.least(max_overlap, "size")) >= overlap_ratio,
    )
    ranked.discard()

    probes = user_items.join(candidates, "user_id")
    matches = probes.join(
        add_partner_prefix(user_items.rows, "item_id"), ["partner_user_id", "item_id"]
    )
    pairs = matches.groupBy(*candidates.columns).agg(F.count("*").alias("shared_items"))
    pairs = pairs.withColumn("similarity", jaccard(F.col("shared_items")))
    return pairs.filter(F.col("similarity") >= min_similarity).select(
        *_canonical_pair_columns(), "shared_items", "similarity"
    )
