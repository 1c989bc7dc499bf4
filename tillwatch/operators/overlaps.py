"""Generate candidate user pairs that may share several items, without a full self-join on item.

Based on prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With items ranked from rare to
popular, the rarest item two users share must be followed by enough items to reach the required
overlap, so each user is indexed only by a short prefix. In a flash sale even prefix items become
hot keys. A hot group is then split repeatedly by its members' next item, until the subgroups are
small or their members already share enough items.

The input has one or more rows per user and item:

- ``token``: a numeric join key that must match for the item to count as shared;
- ``rank``: the item's position in a global ordering, rarest first;
- ``rest``: an upper bound on the user's item count from this item on, optionally capped at ``needed``;
- ``size``: the length of the user's history, used to identify the smaller user of a pair;
- ``needed``, ``needed_if_smaller``: the minimum number of items the user must share with a partner;
- ``trail``: a caller-defined array; each split appends the arrays of the earlier items.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import many_to_many_join
from tillwatch.operators.staging import Staged

# Splitting is worth the cost once a group's partner count exceeds this multiple of a user's size.
HOT_GROUP_FACTOR = 4


def add_partner_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix every column except ``join_keys`` with ``partner_`` to prepare for a self-join."""
    renames = {name: f"partner_{name}" for name in df.columns if name not in join_keys}
    return df.withColumnsRenamed(renames)


def _can_reach_min_overlap(min_overlap_col: str, depth: int) -> Column:
    """Check whether enough items remain if this row is a pair's ``depth``-th shared item."""
    return F.col("rest") + depth - 1 >= F.col(min_overlap_col)


def _build_token_groups(df: DataFrame, depth: int) -> Staged:
    """Keep prefix rows that share a token, count their ``partners`` and flag rows in hot groups."""
    members = Staged(df.filter(_can_reach_min_overlap("needed", depth)))
    groups = members.rows.groupBy("token").agg(
        F.count_if(_can_reach_min_overlap("needed_if_smaller", depth)).alias(
            "partners"
        ),
        F.count("*").alias("members"),
    )
    groups = groups.filter((F.col("partners") > 0) & (F.col("members") > 1)).drop(
        "members"
    )
    is_hot = F.col("partners") > HOT_GROUP_FACTOR * F.col("size")
    df = members.join(groups, "token").withColumn("crowded", is_hot)
    return members.succeeded_by(df, crowded=F.count_if("crowded"))


def _split_hot_groups(
    groups: Staged, items: Staged, depth: int
) -> tuple[Staged, Staged]:
    """Re-key each member of a hot group by hashing its token with that of each later item.

    Returns the groups and their subgroups. If splitting does not reduce a group's pair count, the
    group is a large fraud ring whose pairs belong in the result. It is left unsplit and its
    ``crowded`` flag is cleared.
    """
    hot_rows = groups.rows.filter("crowded")
    members = hot_rows.select(
        "user_id", F.struct("token", "rank", "trail").alias("crowd")
    )
    later_items = items.match(
        members, ["user_id"], F.col("rank") > F.col("crowd.rank")
    ).withColumns(
        {
            "token": F.xxhash64("crowd.token", "token"),
            "trail": F.concat("trail", "crowd.trail"),
            "crowd": F.col("crowd.token"),
        }
    )
    subgroups = _build_token_groups(later_items, depth)
    pair_deltas = hot_rows.select("token", "partners").union(
        subgroups.rows.select("crowd", -F.col("partners"))
    )
    savings = pair_deltas.groupBy("token").agg(F.sum("partners").alias("saving"))
    with Staged(savings.filter("saving <= 0")) as unsplittable:
        if not unsplittable.count:
            return groups, subgroups
        updated_groups = groups.join(unsplittable.rows, "token", "left")
        updated_groups = updated_groups.withColumn(
            "crowded", F.expr("crowded and saving is null")
        ).drop("saving")
        useful_subgroups = subgroups.join(
            unsplittable.rows.toDF("crowd", "saving"), "crowd", "anti"
        )
        subgroups = subgroups.succeeded_by(
            useful_subgroups, crowded=F.count_if("crowded")
        )
        return groups.succeeded_by(updated_groups), subgroups


def _build_join_inputs(
    groups: DataFrame, depth: int, crowds_split: bool
) -> list[tuple[DataFrame, DataFrame]]:
    """Return DataFrame pairs to join on token, with the side that has fewer rows per hot key second.

    If hot groups were split, pairs of their members are generated from the subgroups and are
    skipped here.
    """
    smaller_side = groups.filter(_can_reach_min_overlap("needed_if_smaller", depth))
    if not crowds_split:
        return [(add_partner_prefix(groups, "token"), smaller_side)]
    return [
        (add_partner_prefix(groups, "token"), smaller_side.filter("not crowded")),
        (
            smaller_side.filter("crowded"),
            add_partner_prefix(groups.filter("not crowded"), "token"),
        ),
    ]


def candidate_pairs(
    items: Staged, min_overlap: int, pair_filter: Callable[[Column], Column]
) -> DataFrame:
    """Return distinct candidate pairs, a superset of the pairs with the required overlap.

    ``user_id`` is the user with the smaller ``size``; the other is described by ``partner_user_id``
    and ``partner_size``. Every qualifying pair shares at least ``min_overlap`` items.
    ``pair_filter`` receives an upper bound on the overlap of two matched users and may prune the match.
    """
    levels = [_build_token_groups(items.rows, 1)]
    while len(levels) < min_overlap and levels[-1].totals["crowded"]:
        levels[-1:] = _split_hot_groups(levels[-1], items, len(levels) + 1)

    is_ordered = F.expr(
        "(size, user_id) < (partner_size AS size, partner_user_id AS user_id)"
    )
    pair_dfs = []
    for depth, groups in enumerate(levels, 1):
        condition = is_ordered & pair_filter(
            F.least("rest", "partner_rest") + depth - 1
        )
        for large_df, small_df in _build_join_inputs(
            groups.rows.drop("crowd"), depth, crowds_split=depth < len(levels)
        ):
            pair_dfs.append(
                many_to_many_join(
                    large_df,
                    small_df,
                    ["token"],
                    groups.crowded_keys("token"),
                    condition,
                )
            )
    pairs = reduce(DataFrame.unionByName, pair_dfs)
    return pairs.select("user_id", "size", "partner_user_id", "partner_size").distinct()
