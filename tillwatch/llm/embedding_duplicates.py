"""Group near-duplicate embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots. The vector is added to the inverted
lists of the first few. Two vectors in the same list form a candidate pair if their signatures share
enough pivots, and candidates are verified by cosine similarity in double precision.

The pivots are seeded Gaussian points, ranked by inner product. The probability of sharing a pivot
therefore depends only on the angle between two vectors, not on the dimension or on how the data
cluster. Clustering would matter if pivots were sampled from a table with a huge duplicate group.
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import zero_if_null
from tillwatch.llm.components import find_connected_components, build_spanning_edges
from tillwatch.llm.workers import (
    to_list_array,
    map_groups,
    lengths_to_offsets,
    prepare_workers,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.staging import Staged
from tillwatch.session import get_shuffle_partitions

# Approximate number of vectors per block of an inverted list. A task compares two blocks at a time.
BLOCK_VECTORS = 1_000

MIN_PIVOTS, MAX_PIVOTS = 256, 65_536

# Limit on the number of vector-pivot inner products held in memory at once.
_MAX_PRODUCTS_PER_BATCH = 2**21


@lru_cache(maxsize=2)
def _generate_pivots(count: int, dimension: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimension, count), np.float32)


def _rows(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    matrix = _rows(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class PivotIndex:
    """Settings for computing pivot signatures and retrieving candidate pairs.

    ``pivots`` defaults to eight times the square root of the largest label's vector count, which
    balances the cost of computing signatures against the cost of comparisons. At a cosine
    similarity of 0.93 the defaults give a recall of about 98% or more with any number of pivots.
    Recall is higher for more similar pairs.
    """

    described_by: int = 16
    listed_under: int = 8
    min_shared: int = 3
    pivots: int | None = None
    seed: int = 1

    def sized_for(self, num_vectors: int) -> "PivotIndex":
        """Return a copy with the pivot count derived from ``num_vectors``, unless already set."""
        default_pivots = min(max(8 * math.isqrt(num_vectors), MIN_PIVOTS), MAX_PIVOTS)
        return replace(self, pivots=self.pivots or default_pivots)

    def describe(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's signature: the indices of its nearest pivots, nearest first."""
        dimensions = pc.list_value_length(vectors).to_numpy()
        k = self.described_by
        signatures = np.empty((len(vectors), k), np.int32)
        for dimension in np.unique(dimensions).tolist():
            indices = np.flatnonzero(dimensions == dimension)
            pivots = _generate_pivots(self.pivots, dimension, self.seed)
            for batch in np.array_split(
                indices, 1 + len(indices) * self.pivots // _MAX_PRODUCTS_PER_BATCH
            ):
                neg_products = (
                    -_to_scaled_matrix(vectors.take(batch)).astype(np.float32) @ pivots
                )
                nearest = np.argpartition(neg_products, k - 1)[:, :k]
                order = np.take_along_axis(neg_products, nearest, 1).argsort()
                signatures[batch] = np.take_along_axis(nearest, order, 1)
        return to_list_array(
            signatures.ravel(), lengths_to_offsets(np.full(len(vectors), k))
        )


def count_shared_pivots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Count the pivots that each signature in ``first`` shares with each one in ``second``."""
    pivots, inverse = np.unique(np.vstack([first, second]), return_inverse=True)
    incidence = np.zeros((len(pivots), len(second)), np.uint8)
    incidence[inverse[len(first) :], np.arange(len(second))[:, None]] = 1
    return sum(incidence[column] for column in inverse[: len(first)].T)


def _match_blocks(
    low: pa.Table, high: pa.Table, index: PivotIndex, min_cosine: float
) -> np.ndarray:
    """Return the match matrix of two blocks. Only a pair's first shared list reports the pair."""
    matches = np.zeros((len(low), len(high)), bool)
    if matches.size:
        low_pivots = _rows(low["pivots"])
        high_pivots = _rows(high["pivots"])
        indexed_pivots = low_pivots[:, : index.listed_under]
        earlier_pivots = np.where(
            indexed_pivots < low["pivot"][0].as_py(), indexed_pivots, -1
        )
        matches = count_shared_pivots(low_pivots, high_pivots) >= index.min_shared
        matches &= (
            count_shared_pivots(earlier_pivots, high_pivots[:, : index.listed_under])
            == 0
        )
        matches &= low["entry"].to_numpy()[:, None] != high["entry"].to_numpy()
    if matches.any():
        rows = np.flatnonzero(matches.any(axis=1))
        columns = np.flatnonzero(matches.any(axis=0))
        left = _to_scaled_matrix(low["vector"].take(rows))
        right = _to_scaled_matrix(high["vector"].take(columns))
        norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
        matches[np.ix_(rows, columns)] &= left @ right.T / norms >= min_cosine
    return matches


def _search_tile(tile: pa.Table, index: PivotIndex, min_cosine: float) -> pa.Table:
    """Return the tile's match counts (``entry``, ``links``) and spanning edges as separate rows."""
    low, high = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    matches = _match_blocks(low, high, index, min_cosine)
    block_counts = [(low, matches @ high["copies"].to_numpy())]
    if tile["low"][0] != tile["high"][0]:
        block_counts.append((high, low["copies"].to_numpy() @ matches))
    count_tables = [
        pa.table(
            {
                "entry": block["entry"].to_numpy()[counts > 0],
                "links": counts[counts > 0],
            }
        )
        for block, counts in block_counts
    ]
    rows, columns = np.nonzero(matches)
    edges = build_spanning_edges(
        low["vec_id"].to_numpy()[rows], high["vec_id"].to_numpy()[columns]
    )
    return pa.concat_tables(
        [*count_tables, edges], promote_options="default"
    ).combine_chunks()


def _search_inverted_lists(
    entries: DataFrame, index: PivotIndex, min_cosine: float
) -> DataFrame:
    """Build the inverted lists, one per label, dimension and pivot, and search them in tiles."""
    key_cols = ["label", "dimension", "pivot"]
    pivot = F.explode(F.slice("pivots", 1, index.listed_under))
    postings = entries.drop("digest").withColumns(
        {"dimension": F.size("vector"), "pivot": pivot}
    )
    sizes = postings.groupBy(*key_cols).count().filter("count > 1")
    block_counts = Staged(
        sizes.select(*key_cols, F.ceil(F.col("count") / BLOCK_VECTORS).alias("blocks"))
    )
    tiles = (
        lookup_join(postings, block_counts.rows, key_cols)
        .withColumn("block", F.pmod(F.xxhash64("entry"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("blocks", "partner")
        .repartition(
            get_shuffle_partitions(entries.sparkSession), *key_cols, "low", "high"
        )
    )
    search = partial(_search_tile, index=index, min_cosine=min_cosine)
    return map_groups(
        tiles,
        [*key_cols, "low", "high"],
        search,
        "entry long, links long, node long, other long",
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row is invalid for matching."""
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists("vector", lambda x: x != 0)
    is_valid &= F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    hashes = (
        F.xxhash64(F.lit(salt), "label", "vector").alias(salt)
        for salt in ("low", "high")
    )
    return F.when(is_valid, F.struct(*hashes))


def embedding_duplicate_groups(
    embeddings: DataFrame, min_cosine: float = 0.93, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Group rows (``vec_id``, ``embedding``, ``label``) into connected components by similarity.

    Only vectors with the same label and dimension are compared. For each row, returns ``vec_id``,
    ``n_links`` (the number of other rows found with cosine similarity of at least ``min_cosine``),
    ``component_id`` (the smallest id in its group) and ``kept`` (whether that is the row's own id).
    Identical vectors are indexed once, and pairs are counted per tile, never materialised as rows.

    A row has no matches if its label is null, or its vector is null, empty, zero or contains a
    null or non-finite value. Duplicate rows match each other, and rows that share an id share a
    component. A row with a null id has no matches, has no component and is kept. Other columns
    are ignored, and empty input produces empty output.
    """
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        vector.alias("vector"),
    ).withColumn("digest", _vector_digest())
    row_digests = Staged(vectors.select("vec_id", "label", "digest"))
    label_counts = row_digests.rows.groupBy("label").agg(
        F.count("digest").alias("vectors")
    )
    index = index.sized_for(label_counts.agg(zero_if_null(F.max("vectors"))).first()[0])

    prepare_workers()
    entries = Staged(
        vectors.filter("digest is not null")
        .groupBy("digest", "label", "vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn(
            "pivots", F.arrow_udf(lambda v: index.describe(v), "array<int>")("vector")
        )
        .withColumn("entry", F.monotonically_increasing_id())
    ).rows
    matches = Staged(_search_inverted_lists(entries, index, min_cosine)).rows

    entry_counts = (
        matches.filter("entry is not null")
        .groupBy("entry")
        .agg(F.sum("links").alias("links"))
    )
    digest_counts = entries.join(entry_counts, "entry", "left").select(
        "digest",
        F.col("vec_id").alias("first_copy"),
        (zero_if_null("links") + F.col("copies") - 1).alias("n_links"),
    )
    match_counts = row_digests.succeeded_by(
        row_digests.join(digest_counts.filter("n_links > 0"), "digest", "left").drop(
            "digest", "label"
        )
    )
    edges = matches.select("node", "other").union(
        match_counts.rows.select("vec_id", "first_copy")
    )
    components = find_connected_components(edges).withColumnRenamed("node", "vec_id")
    return match_counts.join(components, "vec_id", "left").select(
        "vec_id",
        zero_if_null("n_links").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )
