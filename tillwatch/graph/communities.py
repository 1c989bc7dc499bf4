"""Community detection for accounts that order the same products, as fake-order fraud rings do.

Users and items are labeled to maximize the constant Potts model objective (Traag, Van Dooren and
Nesterov, 2011): the sum of ``item_weight * (ordered - density)`` over all user-item pairs with the
same label, where ``ordered`` is 0 or 1 and ``density`` is fixed. The volume penalty prevents one
label from absorbing all others, and the density threshold is independent of graph size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.blacklist import with_listed_flag
from tillwatch.operators.pairs import get_user_item_pairs
from tillwatch.operators.ranking import with_global_rank
from tillwatch.operators.staging import Staged


def _assign_best_labels(
    edges: Staged, neighbor_labels: Staged, node_col: str, density_percent: int
) -> Staged:
    """Assign each node the highest-gain label, given the labels on the other side of the graph.

    Ties go to the larger label. Nodes with no positive gain remain unlabeled.
    """
    neighbor_col = "item_id" if node_col == "user_id" else "user_id"
    volumes_df = neighbor_labels.rows.groupBy("label").agg(
        F.sum("weight").alias("volume")
    )
    gain = 100 * F.sum("weight") - density_percent * F.col("volume")
    node_weight = F.lit(1) if node_col == "user_id" else F.col("rarity")
    best_labels_df = (
        edges.join(neighbor_labels.join(volumes_df, "label"), neighbor_col)
        .groupBy(node_col, node_weight.alias("own_weight"), "label", "volume")
        .agg(gain.alias("gain"))
        .filter("gain > 0")
        .groupBy(node_col, F.col("own_weight").alias("weight"))
        .agg(F.max(F.struct("gain", "label"))["label"].alias("label"))
    )
    return neighbor_labels.succeeded_by(
        best_labels_df, checksum=F.bit_xor(F.xxhash64(node_col, "label"))
    )


def propagate_labels(
    edges: Staged, initial_labels_df: DataFrame, density_percent: int
) -> DataFrame:
    """Alternate item and user label updates until convergence, starting from the user labels.

    ``edges`` must include each item's integer ``rarity``. With one side fixed, updates on the
    other side are independent, so the objective never decreases and convergence is guaranteed.
    """
    user_labels = Staged(initial_labels_df.withColumn("weight", F.lit(1)))
    while True:
        previous_totals = user_labels.totals
        item_labels = _assign_best_labels(
            edges, user_labels, "item_id", density_percent
        )
        user_labels = _assign_best_labels(
            edges, item_labels, "user_id", density_percent
        )
        if user_labels.totals == previous_totals:
            return user_labels.rows.drop("weight")


def build_shared_item_edges(edges: Staged) -> Staged:
    """Keep edges of items with multiple buyers, adding ``rarity`` to downweight popular items."""
    buyer_counts_df = edges.rows.groupBy("item_id").count().filter("count > 1")
    rarity = F.ceil(2**12 / F.sqrt("count")).alias("rarity")
    return Staged(edges.join(buyer_counts_df.select("item_id", rarity), "item_id"))


def detect_buyer_communities(
    raw_df: DataFrame,
    alerts_df: DataFrame,
    density_percent: int = 25,
    min_community_size: int = 5,
) -> DataFrame:
    """Assign each buyer to a community whose members order over ``density_percent`` of its items.

    ``community_id`` is the minimum user ID in the community. ``place`` ranks communities by their
    share of blacklisted members, then by size; those smaller than ``min_community_size`` rank
    last. Unassigned buyers form singleton communities.
    """
    edges = Staged(get_user_item_pairs(raw_df))
    buyers_df = edges.rows.select("user_id").distinct()
    with build_shared_item_edges(edges) as shared_edges:
        initial_labels_df = buyers_df.withColumn("label", F.xxhash64("user_id"))
        labels_df = propagate_labels(shared_edges, initial_labels_df, density_percent)
    label = F.coalesce("label", F.xxhash64("user_id", F.lit("alone")))
    labeled_df = buyers_df.join(labels_df, "user_id", "left").withColumn("label", label)
    members = edges.succeeded_by(with_listed_flag(labeled_df, alerts_df))
    communities_df = members.rows.groupBy("label").agg(
        F.min("user_id").alias("community_id"),
        F.count("*").alias("members"),
        F.count_if("listed").alias("listed_members"),
        (F.count_if("listed") / F.count("*")).alias("listed_share"),
    )
    sort_keys = (
        F.col("members") < min_community_size,
        F.desc("listed_share"),
        F.desc("members"),
        "community_id",
    )
    return members.join(with_global_rank(communities_df, *sort_keys), "label").drop(
        "label"
    )
