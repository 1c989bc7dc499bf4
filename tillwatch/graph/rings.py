"""Account rings: connected components of users linked by shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import zero_if_null
from tillwatch.operators.blacklist import listed_users
from tillwatch.operators.devices import get_user_device_pairs
from tillwatch.operators.joins import hot_key_join
from tillwatch.operators.staging import Staged

# Compact components contract fastest with a fixed user order, long chains with frequent reseeding.
_LEVELS_PER_ORDER = 4


def find_connected_users(edges: Staged, via: str = "device_id") -> Staged:
    """Map each user who shares a ``via`` value to the ``root`` user of their connected component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). A user's parent is the first,
    in a random order, among that user and their neighbors. Users are merged into their parents
    until no shared values remain. Each new order removes a constant fraction of users regardless
    of graph topology, so even a long chain takes O(log n) levels.
    """
    hot_values_df = edges.hot_keys(via)

    def assign_parents(
        edges_df: DataFrame, hot_users_df: DataFrame | None, seed: int
    ) -> Staged:
        sort_key = F.struct(F.xxhash64("user_id", F.lit(seed)), "user_id")
        leaders_df = edges_df.groupBy(via).agg(
            F.min(sort_key).alias("leader"), F.count("*").alias("users")
        )
        shared_edges_df = hot_key_join(
            edges_df, leaders_df.filter(F.col("users") > 1), via, hot_values_df
        )
        parents_df = shared_edges_df.groupBy("user_id").agg(
            F.min("leader")["user_id"].alias("parent")
        )
        return Staged(
            hot_key_join(
                shared_edges_df.select("user_id", via),
                parents_df,
                "user_id",
                hot_users_df,
            )
        )

    levels = [assign_parents(edges.rows, edges.hot_keys("user_id"), 0)]
    while levels[-1].count:
        last_level, seed = levels[-1], len(levels) // _LEVELS_PER_ORDER
        contracted_df = last_level.rows.select(
            F.col("parent").alias("user_id"), via
        ).distinct()
        levels.append(
            assign_parents(contracted_df, last_level.hot_keys("parent"), seed)
        )

    roots_df = levels[-1].rows.select("user_id", F.col("parent").alias("root")).limit(0)
    for level in reversed(levels[:-1]):
        parents_df = level.rows.select("user_id", "parent").distinct()
        parent_roots_df = roots_df.withColumnRenamed("user_id", "parent")
        resolved_df = hot_key_join(
            parents_df, parent_roots_df, "parent", level.hot_keys("parent"), "left"
        )
        roots_df = resolved_df.select(
            "user_id", F.coalesce("root", "parent").alias("root")
        )
    components = Staged(roots_df)
    for level in levels:
        level.discard()
    return components


def find_account_rings(raw_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Return each user in a ring of two or more, with the ring's ID (minimum user ID) and size."""
    edges = Staged(get_user_device_pairs(raw_df))
    components = find_connected_users(edges)
    # All users of a device are in the same ring, so count the device under any one of them.
    device_owners_df = edges.rows.groupBy("device_id").agg(
        F.min("user_id").alias("user_id")
    )
    rings_df = (
        components.rows.join(
            device_owners_df.groupBy("user_id").count(), "user_id", "left"
        )
        .join(
            listed_users(alerts_df).withColumn("listed", F.lit(True)), "user_id", "left"
        )
        .groupBy("root")
        .agg(
            F.min("user_id").alias("ring_id"),
            F.count("*").alias("ring_users"),
            zero_if_null(F.sum("count")).alias("ring_devices"),
            F.count("listed").alias("listed_users"),
        )
    )
    return components.join(rings_df, "root").drop("root")
