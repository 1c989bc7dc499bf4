"""Account embeddings learned from item interactions, and nearest-neighbour search over them."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.bits import bit_mask
from tillwatch.functions.columns import is_non_empty
from tillwatch.operators.blacklist import with_listed_flag
from tillwatch.operators.sizing import (
    deduplicate_rows,
    rebalance_by_keys,
    cluster_by_key,
)
from tillwatch.operators.staging import Staged
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.inputs import create_empty_df
from tillwatch.sources.shipping import ship_library

LOOKALIKE_SCHEMA = (
    "listed_user_id string, place int, lookalike_user_id string, similarity double"
)

# One dimension per bit of a 64-bit hash. Each is stored as a signed byte.
DIMENSIONS = 64

# Caps the centroids, which are copied to every task, at 8 MB. Does not affect the results.
MAX_CELLS = 16_384

# Sample size per centroid and number of k-means iterations.
_SAMPLE_PER_CELL, _FITTING_PASSES = 16, 5

# Upper bound on the rounding error of a cosine or an angle.
_COSINE_TOLERANCE = 1e-6

# Upper bound on the difference between two equal cosines computed in float32.
_FLOAT32_TOLERANCE = 2e-5

# Cells per group (the ``district`` column). A query vector is shuffled once per group, with a
# bitmask of the cells to search.
_CELLS_PER_GROUP = 16

# Approximate number of accounts per side (listed and unlisted) that a task holds at a time.
BLOCK_ACCOUNTS = 50_000
# Approximate number of cosine similarities that a task holds at a time.
_COSINES_PER_TILE = 500_000


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype="i4") * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _sum_vectors_by_key(
    keys: pa.Array, vectors: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct keys and the vector sum for each. ``keys`` must be sorted."""
    key_changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.append(True, key_changed))
    return keys.take(starts), np.add.reduceat(vectors, starts)


def _aggregate_unit_vectors(rows: DataFrame, key: str, vector_col: str) -> DataFrame:
    """Sum each key's vectors, weighted by ``weight``, and normalize to a unit ``vector``.

    ``vector_col`` holds either a vector or an integer whose bits encode its signs. Aggregation runs
    in two stages so that the rows of a hot key, such as a bestseller, do not all land in one task.
    """

    def decode_vectors(column: pa.Array) -> np.ndarray:
        if not pa.types.is_integer(column.type):
            return _to_matrix(column)
        bits = np.unpackbits(
            column.to_numpy().astype("<i8").view("u1"), bitorder="little"
        )
        return 2 * bits.view("i1").reshape(-1, DIMENSIONS) - 1

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            weighted = batch["weight"].to_numpy()[:, None] * decode_vectors(
                batch[vector_col]
            )
            keys, sums = _sum_vectors_by_key(batch[key], weighted)
            yield pa.record_batch({key: keys, "total": _matrix_to_list_array(sums)})

    def normalize(keys: pa.Array, sums: np.ndarray) -> pa.RecordBatch:
        norms = np.sqrt(1e-30 + (sums * sums).sum(axis=1, keepdims=True))
        return pa.record_batch(
            {key: keys, "vector": _matrix_to_list_array((sums / norms).astype("f4"))}
        )

    def merge_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Carry over each batch's last key, since its rows may continue in the next batch.
        last_key, last_sum = [], []
        for batch in filter(len, batches):
            keys = pa.concat_arrays([*last_key, batch[key]])
            keys, sums = _sum_vectors_by_key(
                keys, np.concatenate([*last_sum, _to_matrix(batch["total"])])
            )
            last_key, last_sum = [keys[-1:]], [sums[-1:]]
            yield normalize(keys[:-1], sums[:-1])
        yield from map(normalize, last_key, last_sum)

    terms = rebalance_by_keys(
        rows.select(key, "weight", vector_col), key
    ).sortWithinPartitions(key)
    partials = terms.mapInArrow(
        compute_partial_sums, f"{key} string, total array<double>"
    )
    return cluster_by_key(partials, key).mapInArrow(
        merge_sums, f"{key} string, vector array<float>"
    )


def build_account_embeddings(raw_df: DataFrame, seed: int = 0) -> DataFrame:
    """Learn a 64-byte ``vector`` per account from the items it viewed, claimed or bought.

    Uses iterated random projection (Chen et al., 2019). Items start as random vectors, and each
    account is the weighted sum of its items, with rare items weighted highest. Item vectors are
    then updated to the mean of their accounts, and account vectors are recomputed. Accounts get
    similar embeddings if they interact with the same items, or with items that share users.
    """
    ship_library()
    user_items = raw_df.where(is_non_empty("user_id") & is_non_empty("item_id")).select(
        "user_id", "item_id"
    )
    user_items = Staged(deduplicate_rows(user_items))
    weights = user_items.rows.groupBy("item_id").agg(
        (1 / F.log1p(F.count("*"))).alias("weight")
    )
    user_items = user_items.succeeded_by(user_items.join(weights, "item_id"))
    initial_vectors = user_items.rows.withColumn(
        "signs", F.xxhash64("item_id", F.lit(seed))
    )
    accounts = Staged(_aggregate_unit_vectors(initial_vectors, "user_id", "signs"))
    items = accounts.succeeded_by(
        _aggregate_unit_vectors(
            user_items.join(accounts.rows, "user_id"), "item_id", "vector"
        )
    )
    accounts = _aggregate_unit_vectors(
        user_items.join(items.rows, "item_id"), "user_id", "vector"
    )
    return accounts.withColumn(
        "vector", F.transform("vector", lambda x: (x * 127).cast("byte"))
    )


def _normalize_in_chunks(vectors) -> list[np.ndarray]:
    """L2-normalize vectors and split them into chunks small enough to compare to all centroids."""
    points = np.stack(vectors).astype(float)
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
    return np.array_split(points, len(points) // 250 + 1)


def _fit_centroids(accounts: DataFrame, seed: int) -> np.ndarray | None:
    """Fit spherical k-means on a bounded sample, with k near sqrt(number of distinct vectors)."""
    num_distinct = accounts.agg(F.approx_count_distinct("probe")).first()[0]
    num_cells = min(math.isqrt(num_distinct) + 1, MAX_CELLS)
    sample_hash = F.xxhash64("probe", F.lit(seed))
    sample_size = _SAMPLE_PER_CELL * num_cells
    candidates = accounts.where(
        F.pmod(sample_hash, F.lit(num_distinct + 1)) < 2 * sample_size
    )
    sample = (
        candidates.select("probe", "vector")
        .distinct()
        .orderBy(sample_hash)
        .limit(sample_size)
        .toPandas()
    )
    if sample.empty:
        return None
    chunks = _normalize_in_chunks(sample.vector)
    sums = np.concatenate(chunks)[:num_cells] + _COSINE_TOLERANCE
    for _ in range(_FITTING_PASSES):
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        sums = _COSINE_TOLERANCE * centroids
        for chunk in chunks:
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
    return centroids


def _assign_cell(centroids: np.ndarray) -> Column:
    """Return the ``cell`` of each vector's nearest centroid and the ``angle`` to that centroid."""

    @F.pandas_udf("cell int, angle double")
    def find_nearest_cell(vectors: pd.Series) -> pd.DataFrame:
        cosines = (chunk @ centroids.T for chunk in _normalize_in_chunks(vectors))
        return pd.concat(
            pd.DataFrame(
                {
                    "cell": c.argmax(axis=1),
                    "angle": np.arccos(c.max(axis=1).clip(-1, 1)),
                }
            )
            for c in cosines
        )

    return find_nearest_cell("vector")


def _find_candidate_cells(centroids: np.ndarray, radii: np.ndarray) -> Column:
    """Find the cells, other than a row's own, that may hold a vector with cosine >= ``to_beat``.

    A cell's vectors lie within its radius of its centroid, and beyond the hyperplane halfway
    between that centroid and the row's own. Either bound can prune the cell. Returns one bitmask
    per cell group.
    """
    bits = 1 << np.arange(len(centroids)) % _CELLS_PER_GROUP
    group_starts = np.arange(0, len(centroids), _CELLS_PER_GROUP)

    @F.pandas_udf("array<bigint>")
    def build_cell_masks(
        vectors: pd.Series, own_cells: pd.Series, to_beat: pd.Series
    ) -> pd.Series:
        cell_masks = []
        for chunk in _normalize_in_chunks(vectors):
            rows = slice(len(cell_masks), len(cell_masks) + len(chunk))
            cosines = (chunk @ centroids.T).clip(-1, 1)
            own_cell = own_cells.to_numpy()[rows, None]
            centroid_dist = np.sqrt(
                np.maximum(
                    2 - 2 * centroids[own_cell[:, 0]] @ centroids.T, _COSINE_TOLERANCE
                )
            )
            plane_dist = (
                np.take_along_axis(cosines, own_cell, 1) - cosines
            ) / centroid_dist
            min_angle = np.maximum(
                np.arccos(cosines) - radii, np.arcsin(plane_dist.clip(0, 1))
            )
            is_candidate = (
                np.cos(min_angle) + _COSINE_TOLERANCE >= to_beat.to_numpy()[rows, None]
            )
            np.put_along_axis(is_candidate, own_cell, False, 1)
            cell_masks.extend(
                np.add.reduceat(is_candidate * bits, group_starts, axis=1)
            )
        return pd.Series(cell_masks)

    return build_cell_masks("vector", "cell", "to_beat")


def _in_blocks(indexed: DataFrame) -> DataFrame:
    """Split each cell group into blocks, each pairing a listed with an unlisted hash bucket."""
    sides = {"listed_part": F.col("listed"), "unlisted_part": ~F.col("listed")}
    bucket_counts = indexed.groupBy("district").agg(
        *(
            F.ceil(F.count_if(side) / BLOCK_ACCOUNTS).alias(name)
            for name, side in sides.items()
        )
    )
    # Safe to broadcast: there are fewer cell groups than MAX_CELLS.
    blocks = indexed.join(
        F.broadcast(bucket_counts.where(F.least(*sides) > 0)), "district"
    )
    for name, side in sides.items():
        bucket = F.pmod(F.xxhash64("vector"), name) + 1
        all_buckets = F.sequence(F.lit(1), name)
        blocks = blocks.withColumn(
            name, F.explode(F.when(side, F.array(bucket)).otherwise(all_buckets))
        )
    return blocks


def _select_candidates(
    cosines: np.ndarray, to_beat: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of each row's top ``k`` cosines that reach ``to_beat``, within tolerance."""
    rows = np.flatnonzero(cosines.max(axis=1) >= to_beat - _FLOAT32_TOLERANCE)
    cosines, thresholds = cosines[rows], to_beat[rows]
    if cosines.shape[1] > k:
        thresholds = np.maximum(thresholds, np.partition(cosines, -k)[:, -k])
    row, column = np.nonzero(
        cosines >= (thresholds - _FLOAT32_TOLERANCE).astype("f4")[:, None]
    )
    return rows[row], column


def _select_top_k(
    queries: np.ndarray, neighbours: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the top ``k`` pairs per query, breaking ties by the lowest neighbour index."""
    order = np.lexsort((neighbours, -cosines, queries))
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
    ]
    return queries[top_indices], neighbours[top_indices], cosines[top_indices]


def _search_block(block: pa.Table, k: int) -> pa.Table:
    """Compare each cell's unlisted accounts with the query vectors whose bitmask includes the cell.

    Candidates are selected with float32 matrix products, then rescored with their exact cosine.
    """
    block = block.sort_by("user_id")
    is_listed, masks, to_beat = (
        block[name].to_numpy() for name in ("listed", "cells", "to_beat")
    )
    vectors = _to_matrix(block["vector"]).astype(float)
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1)
    unit_vectors = (vectors / norms[:, None]).astype("f4")
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for cell_bit in np.unique(masks[~is_listed]):
        in_cell = (masks & cell_bit) > 0
        members = np.flatnonzero(in_cell & ~is_listed)
        cell_queries = np.flatnonzero(in_cell & is_listed)
        targets = unit_vectors[members].T
        tile_size = _COSINES_PER_TILE // len(members) + 1
        for start in range(0, len(cell_queries), tile_size):
            tile = cell_queries[start : start + tile_size]
            row, column = _select_candidates(
                unit_vectors[tile] @ targets, to_beat[tile], k
            )
            queries, neighbours = tile[row], members[column]
            dot_products = (vectors[queries] * vectors[neighbours]).sum(axis=1)
            cosines = (dot_products / (norms[queries] * norms[neighbours])).clip(-1, 1)
            matches.append(_select_top_k(queries, neighbours, cosines, k))
    queries, neighbours, cosines = _select_top_k(
        *map(np.concatenate, zip(*matches, strict=True)), k
    )
    return pa.table(
        {
            "probe": block["probe"].take(queries),
            "lookalike_user_id": block["user_id"].take(neighbours),
            "similarity": cosines,
        }
    )


def _search_blocks(blocks: DataFrame, k: int, num_groups: int) -> DataFrame:
    """Find the top ``k`` unlisted accounts per block and query that may reach its ``to_beat``."""
    block_keys = ["district", "listed_part", "unlisted_part"]
    # Blocks are small but compute-intensive, so AQE must not coalesce their partitions.
    partitioned = blocks.repartition(
        max(get_shuffle_partitions(blocks.sparkSession), num_groups), *block_keys
    )
    return partitioned.groupBy(*block_keys).applyInArrow(
        lambda rows: _search_block(rows, k),
        "probe bigint, lookalike_user_id string, similarity double",
    )


def _rank_top_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("probe").orderBy(
        F.desc("similarity"), "lookalike_user_id"
    )
    return matches.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= k
    )


def find_nearest_unlisted(
    vectors: DataFrame, alerts: DataFrame, k: int = 5, seed: int = 0
) -> DataFrame:
    """Find each blacklisted account's exact ``k`` nearest unlisted accounts by cosine similarity.

    Every account is assigned to the cell of its nearest centroid. Each query (a listed account's
    vector) searches its own cell first, then every other cell that the bounds cannot prune.
    Queries are deduplicated, so many accounts that interact only with one bestseller cost little.
    """
    accounts = Staged(
        with_listed_flag(vectors, alerts).withColumn("probe", F.xxhash64("vector"))
    )
    listed = accounts.rows.where("listed")
    unlisted = accounts.rows.where(~F.col("listed"))
    centroids = _fit_centroids(unlisted, seed)
    if centroids is None:
        return create_empty_df(vectors.sparkSession, LOOKALIKE_SCHEMA)
    ship_library()

    # Ties are broken by lowest user_id, so only the first k accounts per vector can be returned.
    tie_rank = F.row_number().over(Window.partitionBy("probe").orderBy("user_id"))
    candidates = (
        unlisted.withColumn("nth", tie_rank).where(F.col("nth") <= k).drop("nth")
    )
    df = candidates.unionByName(
        listed.drop("user_id").distinct(), allowMissingColumns=True
    )
    indexed = Staged(
        df.withColumn("home", _assign_cell(centroids)).select(*df.columns, "home.*")
    ).rows
    radii = np.zeros(len(centroids))
    for cell, radius in (
        indexed.where(~F.col("listed")).groupBy("cell").agg(F.max("angle")).collect()
    ):
        radii[cell] = radius
    num_groups = math.ceil(len(centroids) / _CELLS_PER_GROUP)
    indexed = indexed.drop("angle").withColumns(
        {
            "district": F.floor(F.col("cell") / _CELLS_PER_GROUP),
            "cells": bit_mask(F.col("cell") % _CELLS_PER_GROUP),
            "to_beat": F.lit(-1.0),
        }
    )
    candidates = indexed.where(~F.col("listed"))
    queries = indexed.where("listed")

    own_cell_matches = Staged(
        _rank_top_matches(_search_blocks(_in_blocks(indexed), k, num_groups), k)
    ).rows
    thresholds = own_cell_matches.where(F.col("place") == k).selectExpr(
        "probe", "similarity as to_beat"
    )
    queries = queries.drop("district", "cells", "to_beat").join(
        thresholds, "probe", "left"
    )
    queries = queries.fillna({"to_beat": -1.0}).repartition(num_groups, "vector")
    query_masks = Staged(
        queries.withColumn("reach", _find_candidate_cells(centroids, radii))
    ).rows
    group_queries = query_masks.select(
        *queries.columns, F.posexplode("reach").alias("district", "cells")
    )
    search_input = candidates.unionByName(group_queries.where(F.col("cells") > 0))
    other_cell_matches = _search_blocks(_in_blocks(search_input), k, num_groups)
    top_matches = _rank_top_matches(
        own_cell_matches.drop("place").unionByName(other_cell_matches), k
    )
    lookalikes = accounts.join(top_matches, "probe").where("listed")
    return lookalikes.select(
        F.col("user_id").alias("listed_user_id"),
        "place",
        "lookalike_user_id",
        "similarity",
    )
