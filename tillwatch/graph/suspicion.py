"""Risk propagation from blacklisted accounts through shared devices."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.blacklist import listed_users
from tillwatch.operators.devices import get_user_device_pairs
from tillwatch.operators.joins import hot_key_join
from tillwatch.operators.staging import Staged

_STEPS_PER_STAGE = 4


def _build_chain_edges(edges: Staged) -> Staged:
    """Build user-to-user edges where both users and their shared device all have degree two."""
    chain_df = edges.rows
    for key in ("user_id", "device_id"):
        degree_two_df = edges.rows.groupBy(key).count().filter("count = 2")
        chain_df = hot_key_join(
            chain_df, degree_two_df, key, edges.hot_keys(key), "semi"
        )
    user_pairs_df = chain_df.groupBy("device_id").agg(
        F.min("user_id").alias("a"), F.max("user_id").alias("b")
    )
    return Staged(
        user_pairs_df.filter("a < b").selectExpr(
            "stack(2, a, b, b, a) as (user_id, target)",
            "device_id as leaves_by",
            "device_id as arrives_by",
            "1 as length",
        )
    )


def _build_shortcut_edges(chain_edges: Staged) -> Iterator[Staged]:
    """Yield chain shortcuts of 2, 4, 8, ... hops until exhausted, up to two per user and length."""
    paths = chain_edges
    for _ in range(chain_edges.count.bit_length()):
        next_paths_df = paths.rows.select(
            F.col("user_id").alias("target"), F.struct("*").alias("next")
        )
        doubled_paths_df = paths.rows.join(next_paths_df, "target").filter(
            "arrives_by != next.leaves_by"
        )
        paths = Staged(
            doubled_paths_df.selectExpr(
                "user_id",
                "next.target",
                "leaves_by",
                "next.arrives_by",
                "2 * length as length",
            )
        )
        if not paths.count:
            return
        yield paths


def _extend_route(hops: Column | int) -> Column:
    return F.col("route").withField("hops", F.col("route.hops") + hops).alias("route")


def distance_to_blacklist(raw_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Return the nearest blacklisted user and hop count for each reachable user.

    Runs a multi-source shortest path search, breaking ties by the minimum blacklisted user ID.
    Each iteration propagates improved routes to neighbors and along shortcuts that double in
    length, so the iteration count for a chain is logarithmic in its length. After n iterations,
    all routes of up to n hops are final and the edges of those users are pruned.
    """
    edges = Staged(get_user_device_pairs(raw_df))
    blacklisted_df = listed_users(alerts_df).join(
        edges.rows.select("user_id").distinct(), "user_id"
    )
    initial_route = F.struct(
        F.lit(0).alias("hops"), F.col("user_id").alias("nearest_listed")
    )
    frontiers = [Staged(blacklisted_df.withColumn("route", initial_route))]
    shared_devices_df = (
        edges.rows.groupBy("device_id").count().filter(F.col("count") > 1)
    )
    edges = edges.succeeded_by(edges.join(shared_devices_df, "device_id", "semi"))
    shortcut_iter = _build_shortcut_edges(_build_chain_edges(edges))
    shortcuts = []
    shortest_route = F.min("route").alias("route")
    while frontiers[-1].count:
        frontier_df = frontiers[-1].rows
        visited_df = Staged.union(frontiers).toDF("known_user", "known")
        if len(frontiers) % _STEPS_PER_STAGE == 0:
            settled_df = visited_df.filter(
                F.col("known.hops") < len(frontiers) - 1
            ).toDF("user_id", "route")
            edges = edges.succeeded_by(edges.join(settled_df, "user_id", "anti"))
        device_routes_df = (
            edges.join(frontier_df, "user_id").groupBy("device_id").agg(shortest_route)
        )
        candidates_df = edges.join(device_routes_df, "device_id").select(
            "user_id", _extend_route(1)
        )
        if shortcuts:
            shortcut_routes_df = Staged.union(shortcuts).join(frontier_df, "user_id")
            candidates_df = candidates_df.union(
                shortcut_routes_df.select("target", _extend_route(F.col("length")))
            )
        is_not_improved = F.expr("user_id = known_user and route >= known")
        frontiers.append(
            Staged(
                candidates_df.groupBy("user_id")
                .agg(shortest_route)
                .join(visited_df, is_not_improved, "anti")
            )
        )
        shortcuts.extend(islice(shortcut_iter, 1))
    for table in (edges, *shortcuts):
        table.discard()
    return (
        Staged.union(frontiers)
        .groupBy("user_id")
        .agg(shortest_route)
        .select("user_id", "route.*")
    )


def propagate_risk(
    raw_df: DataFrame,
    alerts_df: DataFrame,
    num_iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute a ``risk_score`` for every user with a device, fixing blacklisted users at 1.

    Each iteration sets a device's score to the mean of its users' scores, then each
    non-blacklisted user's score to ``damping`` times the mean of their devices' scores. Only
    positive scores are propagated, and a user's unshared devices are collapsed into a single
    node with their combined weight.
    """
    edges = Staged(get_user_device_pairs(raw_df))
    blacklisted_df = listed_users(alerts_df).withColumn("listed", F.lit(True))
    users_df = edges.rows.groupBy("user_id").agg(F.count("*").alias("devices"))
    users_df = Staged(
        users_df.join(blacklisted_df, "user_id", "left").fillna(False)
    ).rows
    device_degrees_df = edges.rows.groupBy("device_id").agg(F.count("*").alias("crowd"))
    hub_key = F.when(
        F.col("crowd") > 1, F.concat(F.lit("shared:"), "device_id")
    ).otherwise(F.concat(F.lit("own:"), "user_id"))
    hub_edges = (
        edges.join(device_degrees_df, "device_id")
        .groupBy("user_id", hub_key.alias("hub"), "crowd")
        .count()
    )
    hub_edges = edges.succeeded_by(
        hot_key_join(hub_edges, users_df, "user_id", edges.hot_keys("user_id"))
        .filter((F.col("crowd") > 1) | (F.col("count") < F.col("devices")))
        .withColumn("weight", F.col("count") / F.col("devices"))
    )

    score = F.col("risk_score")
    hub_score = F.sum(score / F.col("crowd"))
    user_score = F.when(F.max("listed"), 1.0).otherwise(
        damping * F.sum(score * F.col("weight"))
    )
    scores_df = users_df.filter("listed").select(
        "user_id", F.lit(1.0).alias("risk_score")
    )
    for iteration in range(1, num_iterations + 1):
        hub_scores_df = (
            hub_edges.join(scores_df, "user_id")
            .groupBy("hub")
            .agg(hub_score.alias("risk_score"))
        )
        scores_df = (
            hub_edges.join(hub_scores_df, "hub")
            .groupBy("user_id")
            .agg(user_score.alias("risk_score"))
        )
        if iteration % _STEPS_PER_STAGE == 0:
            scores_df = Staged(scores_df).rows
    final_score = F.when(F.col("listed"), 1.0).otherwise(F.coalesce(score, F.lit(0.0)))
    return users_df.join(scores_df, "user_id", "left").select(
        "user_id", "listed", final_score.alias("risk_score")
    )
