"""Group near-duplicate documents using MinHash LSH, verified by exact Jaccard similarity.

Every pair of documents that shares a bucket is covered without materialising the bucket's pairs:

1. Documents with identical shingle sets are deduplicated into one ``node``.
2. Each document is compared with one leader, the most central member of its buckets. This resolves
   a near-duplicate group of any size with one comparison per member.
3. In buckets that still span multiple components, a member is pruned if too few of its shingles
   occur in other components. This rules out documents that only share a passage.
4. The remaining members are compared in tiles of bounded size, which emit only spanning edges.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import quoted_col, row_hash
from tillwatch.llm.components import find_connected_components, build_spanning_edges
from tillwatch.llm.minhash import CirculantMinHash, ShingleSets
from tillwatch.llm.workers import (
    to_list_array,
    to_struct_array,
    map_groups,
    lengths_to_offsets,
    make_text_udf,
)
from tillwatch.operators.joins import hot_key_join, lookup_join, salted_join
from tillwatch.operators.staging import Staged
from tillwatch.session import get_shuffle_partitions

# Approximate limits on the shingles and documents per block. A tile compares two blocks.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 250_000, 250

# Documents that share fewer buckets than this with their leader are rarely similar and skip step 2.
_MIN_SHARED_BUCKETS = 3

# Shingles per chunk of the document-by-shingle matrix used to count intersections in a tile.
_MATRIX_COLUMNS = 2048

# Composite key that distinguishes rows even when ids are duplicated.
_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class Similarity:
    """The shingle width and Jaccard similarity threshold that define near duplicates."""

    shingle_words: int = 5
    min_percent: int = 75

    def reached_by(self, overlap, first_size, second_size):
        """Check the Jaccard threshold using integer arithmetic. Accepts columns or arrays."""
        return 100 * overlap >= self.min_percent * (first_size + second_size - overlap)


def _compute_sketches(
    docs: DataFrame, similarity: Similarity, minhash: CirculantMinHash
) -> DataFrame:
    """Return each row's ``_ROW_KEY`` and its shingle set's ``size``, ``digest`` and ``buckets``."""
    # Broadcast a fresh copy so each worker builds the permutation and frees it with the broadcast.
    minhash_bc = docs.sparkSession.sparkContext.broadcast(replace(minhash))

    def sketch_texts(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, similarity.shingle_words)
        offsets = lengths_to_offsets(np.full(len(texts), minhash_bc.value.bands))
        buckets = to_list_array(minhash_bc.value.buckets(sets).ravel(), offsets)
        return to_struct_array(size=sets.sizes, digest=sets.digests(), buckets=buckets)

    sketch_udf = make_text_udf(
        sketch_texts, "size long, digest binary, buckets array<long>"
    )
    return docs.withColumn("sketch", sketch_udf("text")).select(*_ROW_KEY, "sketch.*")


def _build_shingle_sets(
    docs: DataFrame, candidates: Staged, similarity: Similarity
) -> Staged:
    """Compute the full ``shingles`` of each candidate ``node``. Other texts are not tokenised."""

    def shingle_texts(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, similarity.shingle_words)
        return to_list_array(sets.hashes.view(np.int64), sets.offsets)

    texts = lookup_join(docs, candidates.rows.select("node", *_ROW_KEY), _ROW_KEY)
    shingles = make_text_udf(shingle_texts, "array<long>")("text").alias("shingles")
    sets = Staged(texts.select("node", shingles))
    has_duplicates = sets.count > candidates.count
    return sets.succeeded_by(sets.rows.distinct()) if has_duplicates else sets


def _find_candidates(distinct_sets: DataFrame) -> Staged:
    """Return documents with their shared ``buckets`` and ``centrality``, the total bucket size."""
    members = distinct_sets.withColumn("bucket", F.explode("buckets"))
    with Staged(
        members.groupBy("bucket").count().filter("count > 1")
    ) as shared_buckets:
        return Staged(
            lookup_join(
                members.drop("buckets", "digest"), shared_buckets.rows, ["bucket"]
            )
            .groupBy("node", "size", *_ROW_KEY)
            .agg(
                F.collect_set("bucket").alias("buckets"),
                F.sum("count").alias("centrality"),
            )
        )


def _assign_leaders(candidates: DataFrame) -> Staged:
    """Pair each ``node`` with its most frequent bucket ``leader``, if that leads enough of them."""
    members = candidates.select(
        "node", "centrality", F.explode("buckets").alias("bucket")
    )
    most_central = F.max(F.struct("centrality", "node")).alias("leader")
    with Staged(members.groupBy("bucket").agg(most_central)) as leaders:
        return Staged(
            lookup_join(members, leaders.rows, ["bucket"])
            .filter("node != leader.node")
            .groupBy("node", "leader")
            .count()
            .filter(F.col("count") >= _MIN_SHARED_BUCKETS)
            .groupBy("node")
            .agg(F.max(F.struct("count", "leader"))["leader"]["node"].alias("leader"))
        )


def _verify_pairs(pairs: Staged, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the node-leader pairs whose full shingle sets meet the similarity threshold."""
    node_sets = lookup_join(sets, pairs.rows, ["node"])
    leader_sets = lookup_join(
        sets.toDF("leader", "led_by"), pairs.rows, ["leader"], "semi"
    )
    joined = hot_key_join(node_sets, leader_sets, "leader", pairs.hot_keys("leader"))
    set_cols = (F.array_intersect("shingles", "led_by"), "shingles", "led_by")
    is_similar = similarity.reached_by(
        *(F.size(shingles).cast("long") for shingles in set_cols)
    )
    return joined.filter(is_similar).select("node", "leader").toDF("node", "other")


def _filter_unresolved_buckets(members: DataFrame) -> Staged:
    """Return members of buckets that may yield new edges, with the bucket's ``smallest`` set size.

    A bucket is unresolved if it spans multiple components and is not just an already compared
    node-leader pair. Buckets with identical members are deduplicated.
    """
    pair_xor = F.col("node").bitwiseXOR(F.col("leader"))
    already_compared = (F.count("*") == 2) & F.bit_xor("node").isin(
        F.min(pair_xor), F.max(pair_xor)
    )
    buckets = (
        members.groupBy("bucket")
        .agg(
            _has_multiple_components(),
            already_compared.eqNullSafe(True).alias("compared"),
            F.bit_xor(F.xxhash64("node")).alias("membership"),
            F.min("size").alias("smallest"),
        )
        .filter("several and not compared")
        .groupBy("membership", "smallest")
        .agg(F.min("bucket").alias("bucket"))
    )
    with Staged(buckets.drop("membership")) as unresolved:
        return Staged(lookup_join(members, unresolved.rows, ["bucket"]))


def _has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("several")


def _prune_by_similarity_bound(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> Staged:
    """Keep members with enough shingles ``shared`` with other components to meet the threshold."""
    documents = lookup_join(
        sets, members.select("node", "component").distinct(), ["node"]
    )
    occurrences = documents.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    max_overlap = F.least("shared", "size")
    can_match = similarity.reached_by(
        max_overlap, F.col("size"), F.greatest("smallest", max_overlap)
    )
    with Staged(
        occurrences.groupBy("shingle").agg(_has_multiple_components()).filter("several")
    ) as shared_shingles:
        shared_occurrences = lookup_join(
            occurrences, shared_shingles.rows.select("shingle"), ["shingle"], "semi"
        )
        counts = shared_occurrences.groupBy("node").agg(F.count("*").alias("shared"))
        return Staged(
            members.join(counts, "node").filter(can_match).drop("shared", "smallest")
        )


def _tiles(members: Staged) -> DataFrame:
    """Replicate each member to every tile (``bucket``, ``low``, ``high``) that uses its ``block``.

    A bucket's largest component gets dedicated blocks with negative ids. These need not be compared
    with each other, so a huge duplicate group with a few other members takes only linear work.
    """
    weight = F.sum(F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))).alias(
        "weight"
    )
    largest = F.max(F.struct("weight", "component"))
    layouts = (
        members.rows.groupBy("bucket", "component")
        .agg(weight)
        .groupBy("bucket")
        .agg(
            largest["component"].alias("largest"),
            F.ceil(largest["weight"] / BLOCK_SHINGLES).alias("own_blocks"),
            F.ceil((F.sum("weight") - largest["weight"]) / BLOCK_SHINGLES).alias(
                "blocks"
            ),
        )
    )
    in_largest = F.col("component") == F.col("largest")
    node_hash = F.xxhash64("node")
    block = F.when(in_largest, -1 - F.pmod(node_hash, "own_blocks")).otherwise(
        F.pmod(node_hash, "blocks")
    )
    partner_blocks = F.sequence(
        F.when(in_largest, 0).otherwise(-F.col("own_blocks")), F.col("blocks") - 1
    )
    return (
        members.join(layouts, "bucket")
        .withColumn("partner", F.explode(partner_blocks))
        .select("bucket", "node", "component", block.alias("block"), "partner")
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner")
    )


def _intersection_sizes(first: pa.ChunkedArray, second: pa.ChunkedArray) -> np.ndarray:
    """Return the intersection size of each set in ``first`` with every other set in ``second``."""
    shingles = [pc.list_flatten(sets).to_numpy() for sets in (first, second)]
    if first is second:
        distinct, frequencies = np.unique(shingles[0], return_counts=True)
        shared = distinct[frequencies > 1]
    else:
        shared = np.intersect1d(*shingles)

    def iter_incidence_chunks(sets: pa.ChunkedArray, values: np.ndarray):
        columns = pc.index_in(values, pa.array(shared)).fill_null(-1).to_numpy()
        rows = pc.list_parent_indices(sets).to_numpy()
        for start in range(0, len(shared), _MATRIX_COLUMNS):
            matrix = np.zeros(
                (len(sets), min(_MATRIX_COLUMNS, len(shared) - start)), np.float32
            )
            in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix

    counts = np.zeros((len(first), len(second)), np.int64)
    for left, right in zip(
        iter_incidence_chunks(first, shingles[0]),
        iter_incidence_chunks(second, shingles[1]),
    ):
        counts += (left @ right.T).astype(np.int64)
    return counts


def _find_edges_in_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    low, high = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    first = low["shingles"]
    second = first if len(low) == len(high) == len(tile) else high["shingles"]
    sizes = [pc.list_value_length(sets).to_numpy() for sets in (first, second)]
    overlaps = _intersection_sizes(first, second)
    rows, columns = np.nonzero(
        similarity.reached_by(overlaps, sizes[0][:, None], sizes[1])
    )
    return build_spanning_edges(
        low["component"].to_numpy()[rows], high["component"].to_numpy()[columns]
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _compare_in_tiles(
    members: Staged, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    tile_key = ["bucket", "low", "high"]
    tiles = salted_join(_tiles(members), sets, ["node"])
    partitioned = tiles.repartition(
        get_shuffle_partitions(sets.sparkSession), *tile_key
    )
    find_edges = partial(_find_edges_in_tile, similarity=similarity)
    return map_groups(partitioned, tile_key, find_edges, "node long, other long")


def _compute_components(
    docs: DataFrame, distinct_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute the connected components formed by similar sets that share a bucket."""
    candidates = _find_candidates(distinct_sets)
    sets = _build_shingle_sets(docs, candidates, similarity)
    with _assign_leaders(candidates.rows) as pairs:
        components = find_connected_components(
            _verify_pairs(pairs, sets.rows, similarity)
        )
        assignments = _with_component(candidates.rows, components).join(
            pairs.rows, "node", "left"
        )
        bucket = F.explode("buckets").alias("bucket")
        members = _filter_unresolved_buckets(
            assignments.select("node", "component", "leader", "size", bucket)
        )
    if members.count:
        with members, _prune_by_similarity_bound(
            members.rows, sets.rows, similarity
        ) as remaining:
            members = _filter_unresolved_buckets(remaining.rows)
    with candidates, sets, members:
        if not members.count:
            return components
        member_sets = lookup_join(
            sets.rows, members.rows.select("node").distinct(), ["node"], "semi"
        )
        with Staged(_compare_in_tiles(members, member_sets, similarity)) as edges:
            return (
                find_connected_components(edges.rows.union(components))
                if edges.count
                else components
            )


def _assign_component_ids(distinct_sets: DataFrame, components: DataFrame) -> Staged:
    """Map each ``digest`` in a multi-row group to its ``component_id``, the smallest ``doc_id``."""
    sets = distinct_sets.select("node", "digest", "doc_id", "copies")
    with Staged(_with_component(sets, components)) as assignments:
        groups = assignments.rows.groupBy("component").agg(
            F.min("doc_id").alias("component_id"), F.sum("copies").alias("rows")
        )
        members = assignments.join(groups.filter("rows > 1"), "component")
        return Staged(members.select("digest", "component_id"))


def _select_with_row_key(docs: DataFrame, content: Column) -> DataFrame:
    text_hash = F.xxhash64("text", F.col("text").isNull()).alias("text_hash")
    return docs.select(F.col("doc_id").cast("long"), text_hash, content)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Group rows (``doc_id``, ``text``) into connected components of near duplicates.

    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    group), ``kept`` (whether that is the row's own id) and ``text_hash``. Words are split on ASCII
    whitespace, and ASCII letters are lowercased. Shingles are compared by their 64-bit hashes.

    A null, empty or blank text has no shingles and forms a singleton group. Texts are never
    truncated. Rows that share an id are each evaluated on their own text. A row with a null id has
    no matches, has no component and is kept. Other columns are ignored, and empty input produces
    empty output.
    """
    docs = _select_with_row_key(docs, F.col("text").cast("string"))
    sketches = Staged(_compute_sketches(docs, similarity, minhash))
    distinct_sets = Staged(
        sketches.rows.filter("doc_id is not null and size > 0")
        .groupBy("digest", "size", "buckets")
        .agg(F.min(F.struct(*_ROW_KEY)).alias("first"), F.count("*").alias("copies"))
        .select("digest", "size", "buckets", "first.*", "copies")
        .withColumn("node", F.monotonically_increasing_id())
    )
    with distinct_sets:
        components = _compute_components(docs, distinct_sets.rows, similarity)
        groups = _assign_component_ids(distinct_sets.rows, components)

    doc_id = F.col("doc_id")
    component_id = F.when(
        doc_id > F.col("component_id"), F.col("component_id")
    ).otherwise(doc_id)
    return sketches.join(groups.rows, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(doc_id).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. All rows with a null id are retained.
    """
    groups = near_duplicate_groups(docs, similarity, minhash).filter(
        "doc_id is not null"
    )
    duplicate_counts = (
        groups.groupBy(*_ROW_KEY, "kept").count().filter("not kept or count > 1")
    )
    duplicate_keys = Staged(duplicate_counts.drop("count"), repeated=F.count_if("kept"))
    keyed_docs = _select_with_row_key(
        docs, F.struct(*map(quoted_col, docs.columns)).alias("record")
    )
    deduped = lookup_join(keyed_docs, duplicate_keys.rows, _ROW_KEY, "anti")
    if duplicate_keys.totals["repeated"]:
        exact_duplicates = lookup_join(
            keyed_docs, duplicate_keys.rows.filter("kept"), _ROW_KEY, "semi"
        )
        deduped = deduped.union(
            exact_duplicates.groupBy(*_ROW_KEY).agg(
                F.min_by("record", row_hash(keyed_docs))
            )
        )
    return deduped.select("record.*")
