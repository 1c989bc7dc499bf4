"""Shuffle a corpus into shards with a two-pass external shuffle, using only DataFrame functions.

The first pass uses seeded hashes to scatter records uniformly across buckets that fit in memory.
The second applies a Fisher-Yates shuffle to each bucket and writes it. Concatenating a shard's
buckets gives a uniformly random permutation of its records.
"""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.columns import zero_if_null
from tillwatch.llm.records import with_distribution_key
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.files import Location
from tillwatch.sources.inputs import create_literal_df

_MANIFEST = "_manifest.json"


def assign_shard(key: Column, shards: int, seed: int = 0) -> Column:
    """Assign a shard by rendezvous hashing. Adding a shard moves keys only to the new shard."""
    shard_ids = F.sequence(F.lit(0), F.lit(shards - 1))
    weights = F.transform(shard_ids, lambda shard: F.xxhash64(F.lit(seed), key, shard))
    return (F.array_position(weights, F.array_max(weights)) - 1).cast("int")


def swap_index(bucket: Column, step: Column, seed: int) -> Column:
    """Return the index in ``[0, step]`` that the bucket's shuffle swaps with index ``step``."""
    return F.pmod(F.xxhash64(F.lit(seed), bucket, step), step + 1).cast("int")


def shuffled_position(bucket: Column, index: Column, size: Column, seed: int) -> Column:
    """Map ``index`` to its position after a Fisher-Yates shuffle of a bucket of ``size`` records.

    Each record's position is tracked independently, so no array of records is built or copied. A
    record first moves at its own step, then whenever a later step selects its current position.
    """

    def apply_swap(position: Column, step: Column) -> Column:
        return F.when(
            (swap_index(bucket, step, seed) == position) & (step > index), step
        ).otherwise(position)

    return F.aggregate(
        F.sequence(index, size - 1), swap_index(bucket, index, seed), apply_swap
    )


def _scatter_to_buckets(
    docs_df: DataFrame, shards: int, buckets_per_shard: int, seed: int
) -> DataFrame:
    """Bucket the records within each shard and repartition by bucket range (``part``)."""
    num_partitions = min(
        get_shuffle_partitions(docs_df.sparkSession), shards * buckets_per_shard
    )
    return (
        with_distribution_key(docs_df, seed)
        .withColumn("shard", assign_shard(F.col("record.doc_id"), shards, seed))
        .withColumn(
            "bucket",
            F.col("shard").cast("long") * buckets_per_shard
            + F.pmod("lot", F.lit(buckets_per_shard)),
        )
        .withColumn(
            "part",
            F.expr(f"int(bucket * {num_partitions} div {shards * buckets_per_shard})"),
        )
        .repartitionById(num_partitions, F.col("part"))
    )


def _shuffle_buckets(bucketed_df: DataFrame, seed: int) -> DataFrame:
    """Shuffle each bucket and number each partition's records in shuffled order (``serial``)."""
    bucket_window = Window.partitionBy("part", "bucket").orderBy("lot")
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed_df.withColumns(
            {
                "place": F.row_number().over(bucket_window) - 1,
                "size": F.count("*").over(unbounded_window).cast("int"),
            }
        )
        .withColumn(
            "place",
            shuffled_position(F.col("bucket"), F.col("place"), F.col("size"), seed),
        )
        .sortWithinPartitions("shard", "bucket", "place")
        .select(
            "record", "part", F.monotonically_increasing_id().alias("serial"), "shard"
        )
    )


def write_shards(
    docs_df: DataFrame,
    folder: Location,
    shards: int = 8,
    seed: int = 0,
    bucket_rows: int = 512,
    bucket_bytes: int = 32 * 2**20,
) -> None:
    """Write documents (``doc_id``, ``text``, ...) to a new folder as randomly ordered shards.

    Each ``shard=N`` partition holds Parquet files ordered by name. Shard assignment depends only on
    the id, so adding a shard moves rows only to the new one. Buckets average at most
    ``bucket_rows`` rows and ``bucket_bytes`` of text. The same rows and seed produce the same order
    on any cluster.

    Every row is written exactly once, including duplicates and rows with nulls or with empty or
    very long text. All null ids go to the same shard. Input columns are nested in a ``record``
    struct to avoid name collisions. Empty input produces a folder with no shards.
    """
    row_count, text_bytes = docs_df.agg(
        F.count("*"), zero_if_null(F.sum(F.octet_length("text")))
    ).first()
    buckets_per_shard = max(
        1, math.ceil(max(row_count / bucket_rows, text_bytes / bucket_bytes) / shards)
    )
    shuffled_df = _shuffle_buckets(
        _scatter_to_buckets(docs_df, shards, buckets_per_shard, seed), seed
    )
    shuffled_df.write.partitionBy("shard").parquet(folder.uri)

    written_df = docs_df.sparkSession.read.schema(shuffled_df.schema).parquet(
        folder.uri
    )
    file_stats_df = written_df.groupBy("shard", "part").agg(
        F.min("serial"), F.count("*")
    )
    rows_per_shard, file_offsets = Counter(), []
    for shard, part, first_serial, count in sorted(file_stats_df.collect()):
        file_offsets.append(
            {
                "shard": shard,
                "part": part,
                "shift": rows_per_shard[shard] - first_serial,
            }
        )
        rows_per_shard[shard] += count
    (folder / _MANIFEST).write_note(
        {"schema": shuffled_df.schema.jsonValue(), "files": file_offsets}
    )


def read_shards(folder: Location) -> DataFrame:
    """Read shards as ``shard``, ``slot`` (zero-based position in the shard) and ``record``."""
    manifest = (folder / _MANIFEST).read_note()
    if manifest is None:
        raise FileNotFoundError(f"{folder.uri} holds no finished shards")
    records_df = folder.spark.read.schema(
        StructType.fromJson(manifest["schema"])
    ).parquet(folder.uri)
    offsets_df = create_literal_df(
        folder.spark, manifest["files"], "shard int, part int, shift long"
    )
    slot = (F.col("serial") + F.col("shift")).alias("slot")
    return records_df.join(F.broadcast(offsets_df), ["shard", "part"]).select(
        "shard", slot, "record"
    )
