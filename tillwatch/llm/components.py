"""Connected components, computed per task with NumPy or over an edge DataFrame with Spark."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import hot_key_join
from tillwatch.operators.staging import Staged


def build_spanning_edges(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.Table:
    """Reduce ID pairs to a forest with the same components and at most one edge per ID."""
    ids, edges = np.unique(np.stack([src_ids, dst_ids]), return_inverse=True)
    roots = np.arange(len(ids))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = ids != ids[roots]
    return pa.table({"node": ids[is_non_root], "other": ids[roots][is_non_root]})


def _stage_edges(edges: DataFrame) -> Staged:
    """Orient edges from larger to smaller ID, drop self-loops and duplicates, and stage them."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    deduped_df = (
        edges.filter("node != other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
    return Staged(deduped_df, moved=F.count_if("moved"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` (``node``, ``other``) with the smallest ID in its component.

    Returns ``node`` and ``component``, omitting the smallest node of each component.

    In each iteration, a node selects its smallest neighbour as its parent, shortcuts to its
    grandparent and reassigns its other edges to its parent (based on Liu and Tarjan, 2019). Path
    lengths halve, the edge count never grows, and every step is an aggregation or a salted join,
    so components can be arbitrarily large.
    """
    current_edges = _stage_edges(edges.withColumn("moved", F.lit(True)))
    while current_edges.totals["moved"]:
        parents = current_edges.rows.groupBy("node").agg(F.min("other"))
        joined_df = current_edges.join(parents.toDF("node", "parent"), "node")
        joined_df = hot_key_join(
            joined_df,
            parents.toDF("other", "above"),
            "other",
            current_edges.hot_keys("other"),
            "left",
        )
        is_reassigned = F.col("other") != F.col("parent")
        next_edges = _stage_edges(
            joined_df.select(
                F.when(is_reassigned, F.col("parent"))
                .otherwise(F.col("node"))
                .alias("node"),
                F.coalesce("above", "other").alias("other"),
                (is_reassigned | F.col("above").isNotNull()).alias("moved"),
            )
        )
        current_edges.discard()
        current_edges = next_edges
    return current_edges.rows.select("node", F.col("other").alias("component"))
