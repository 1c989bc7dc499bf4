"""Graph queries that link accounts by shared devices or ordered products."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.graph import communities, core, rings, suspicion
from tillwatch.operators import pairs
from tillwatch.sources.inputs import read_input


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account rings, the connected components of the shared-device graph.

    Returns one row per member of each ring with two or more accounts, so that an account farm can
    be handled as a single case.
    """
    alerts = read_input(spark, data_dir, "alert_history")
    return rings.find_account_rings(read_input(spark, data_dir, "behavior_log"), alerts)


def blacklist_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's nearest blacklisted account and its distance in shared-device hops.

    Accounts with no path to a blacklisted account are excluded.
    """
    alerts = read_input(spark, data_dir, "alert_history")
    return suspicion.distance_to_blacklist(
        read_input(spark, data_dir, "behavior_log"), alerts
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account by propagating risk from blacklisted accounts over shared devices.

    Unlike hop distance, the score weights each edge: a device shared with one abuser contributes
    more than a public terminal that an abuser once used.
    """
    alerts = read_input(spark, data_dir, "alert_history")
    return suspicion.propagate_risk(read_input(spark, data_dir, "behavior_log"), alerts)


def dense_order_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core (k = 4) of the account-product order graph.

    Returns one row per account or product in the core. Pruning casual buyers narrows the search for
    fraud groups.
    """
    return core.find_k_core(read_input(spark, data_dir, "behavior_log"))


def buyer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's community, ranked by its share of blacklisted members.

    A community is a group of accounts that order the same products. Non-blacklisted members of a
    top-ranked community likely belong to the same fraud group.
    """
    alerts = read_input(spark, data_dir, "alert_history")
    return communities.detect_buyer_communities(
        read_input(spark, data_dir, "behavior_log"), alerts
    )


def lockstep_order_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that order three or more common products within a minute of each other.

    Paid fake orders are coordinated, so the accounts that place them co-occur repeatedly.
    """
    return pairs.find_lockstep_pairs(read_input(spark, data_dir, "behavior_log"))


def similar_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that order nearly the same set of products, regardless of timing.

    Returns every pair with a Jaccard similarity of at least 0.6 in which both accounts ordered five
    or more products. This detects fraud groups that spread their orders over time.
    """
    return pairs.find_similar_buyers(read_input(spark, data_dir, "behavior_log"))
