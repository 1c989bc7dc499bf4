"""Best-fit packing of documents into training sequences, planned from a chunk length histogram.

Chunks of equal length are interchangeable, as are sequences with equal remaining capacity. The plan
therefore operates on counts, and its size depends on the sequence length, not the corpus size.
Each chunk is then assigned to a planned slot by its rank among chunks of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.records import with_distribution_key
from tillwatch.llm.tokenizing import DocumentEncoder
from tillwatch.llm.workers import (
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    expand_run_indices,
    split_by_text_bytes,
)
from tillwatch.operators.staging import Staged
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.inputs import create_literal_df

SEQUENCE_LENGTH = 2048


class SlotRun(NamedTuple):
    """Slots for consecutive ranks of one length, laid out identically in consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_LENGTH
) -> list[SlotRun]:
    """Plan a best-fit decreasing packing for ``histogram[length]`` chunks of each length.

    Uses exactly the same sequences as placing the chunks one at a time. Each length splits groups
    of equivalent sequences at most twice and opens at most one new group, so there are never more
    than three groups per length.
    """
    runs, num_sequences = [], 0
    groups: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence id, sequence count)
    for length, num_chunks in sorted(histogram.items(), reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} fits no sequence of {capacity}"
            )
        rank = 0
        while remaining := num_chunks - rank:
            best_fit_index = bisect_left(groups, (length,))
            if best_fit_index < len(groups):
                free_space, first_id, group_size = groups.pop(best_fit_index)
            else:
                free_space = capacity
                first_id = num_sequences
                group_size = -(-remaining // (capacity // length))
                num_sequences += group_size
            per_sequence = min(free_space // length, remaining)
            num_used = min(group_size, remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    num_used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            insort(groups, (free_space - per_sequence * length, first_id, num_used))
            if num_used < group_size:
                insort(groups, (free_space, first_id + num_used, group_size - num_used))
    return runs


def split_into_chunks(
    docs_df: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and split those longer than one sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` (little-endian unsigned
    32-bit integers). Only a document's first chunk may be shorter than ``capacity``.

    Null or empty text yields one chunk holding the end token id. Rows with null or duplicate ids
    are encoded normally. Other columns are ignored, and empty input produces empty output.
    """

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        token_ids, offsets = encoder.encode(texts)
        doc_lengths = np.diff(offsets)
        chunk_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        chunk_indices = expand_run_indices(np.zeros_like(chunk_counts), chunk_counts)
        ends = (
            doc_lengths[doc_indices]
            - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "token_ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
            }
        )

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_by_text_bytes(batch["text"]):
                yield chunk_batch(*batch[start:end].columns)

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    return map_batches(
        texts_df,
        chunk_partition,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def _rank_within_length(chunks_df: DataFrame, lane_counts_df: DataFrame) -> DataFrame:
    """Rank chunks from 0 within each length, salting by ``lane`` so no length is a hot key."""
    lane_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    rank_in_lane = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("lot")) - 1
    )
    # A task gets only about one lane per length, so hash join instead of sorting the chunks twice.
    offsets_df = lane_counts_df.withColumn("before", lane_offset).hint("shuffle_hash")
    return chunks_df.join(offsets_df, ["length", "lane"]).select(
        "record", "length", (F.col("before") + rank_in_lane).alias("rank")
    )


def assign_slots(chunks_df: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk (``doc_id``, ``length``, ...) a ``sequence_id`` and an ``offset`` in it.

    Existing columns with those two names are replaced; all others are preserved. Ties in length
    are broken by a hash of the whole row, and duplicate chunks each get a slot. Empty input
    produces empty output.
    """
    spark = chunks_df.sparkSession
    staged_chunks = Staged(chunks_df.drop("sequence_id", "offset"))
    lane = F.pmod("lot", F.lit(get_shuffle_partitions(spark))).alias("lane")
    salted_df = with_distribution_key(staged_chunks.rows).select(
        "*", "record.length", lane
    )
    lane_counts_df = Staged(salted_df.groupBy("length", "lane").count()).rows

    runs = plan_slots(
        dict(lane_counts_df.groupBy("length").sum("count").collect()), capacity
    )
    schema = ", ".join(f"{name} long" for name in SlotRun._fields)
    plan_df = create_literal_df(spark, (run._asdict() for run in runs), schema)
    return (
        _rank_within_length(salted_df, lane_counts_df)
        .join(F.broadcast(plan_df), "length")
        .withColumn("slot", F.col("rank") - F.col("first_rank"))
        .filter("slot >= 0 and slot < pieces")
        .selectExpr(
            "record.*",
            "first_sequence + slot div per_sequence as sequence_id",
            "first_offset + slot % per_sequence * length as offset",
        )
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per sequence: ``token_ids``, ``doc_ids`` and ``lengths``."""
    chunk = F.struct("offset", "doc_id", "length", "token_ids")
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk)).alias("p")
    )
    return sequences_df.select(
        "sequence_id",
        F.aggregate("p.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "token_ids"
        ),
        F.col("p.doc_id").alias("doc_ids"),
        F.col("p.length").alias("lengths"),
    )
