"""Test histogram-based packing against per-chunk best-fit packing, and verify exact round trips."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import make_edge_case_documents, with_conflicting_columns
from tests.support import row_multiset
from tillwatch.llm import queries
from tillwatch.llm.packing import (
    assemble_sequences,
    assign_slots,
    split_into_chunks,
    plan_slots,
)


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            n for n, used in enumerate(sequence_lengths) if used + length <= capacity
        ]
        if candidates:
            sequence_lengths[
                max(candidates, key=sequence_lengths.__getitem__)
            ] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def expected_pieces(docs: list[tuple], tokenize, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in docs:
        token_ids = np.array(tokenize(text), "<u4")
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return chunks


def validate_sequence_lengths(chunks, capacity: int) -> list[int]:
    """Assert that chunks are contiguous and within capacity, and return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(chunks):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(
        rng.sample(range(1, 65), rng.randrange(1, 30)), k=rng.randrange(500)
    )
    slots = [
        (run.first_sequence + row, run.first_offset + column * run.length, run.length)
        for run in plan_slots(Counter(lengths), 64)
        for row, column in (
            divmod(slot, run.per_sequence) for slot in range(run.pieces)
        )
    ]
    assert sorted(slot[2] for slot in slots) == sorted(lengths)
    assert validate_sequence_lengths(slots, 64) == reference_best_fit(lengths, 64)


def test_plan_stays_small_for_a_trillion_chunks():
    assert (
        len(plan_slots({length: 10**11 // length for length in range(1, 2049)}))
        < 10_000
    )


def test_rejects_chunk_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="fits no sequence"):
        plan_slots({65: 1}, 64)


def test_edge_case_and_duplicate_rows_round_trip(table, encoder, ids_of):
    docs = (
        make_edge_case_documents()
        + [(20, "tie")] * 400
        + [(21, " a" * 63), (22, " a" * 64)]
    )
    packed_df = assign_slots(
        split_into_chunks(with_conflicting_columns(table(docs)), encoder, 64), 64
    )
    assert row_multiset(packed_df.drop("sequence_id", "offset")) == row_multiset(
        expected_pieces(docs, ids_of, 64)
    )
    assert validate_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect(), 64
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(
            chunk.token_ids
        )


def test_sample_corpus_matches_reference_packing(spark, corpus, corpus_dir, ids_of):
    chunks = expected_pieces(corpus("documents", "doc_id", "text"), ids_of, 2048)
    actual = queries.packed_pieces(spark, corpus_dir)
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert row_multiset(actual.drop("sequence_id", "offset")) == row_multiset(expected)
    sequence_lengths = validate_sequence_lengths(
        actual.select("sequence_id", "offset", "length").collect(), 2048
    )
    assert sequence_lengths == reference_best_fit([chunk[3] for chunk in chunks], 2048)


def test_empty_input(table, encoder):
    assert not assemble_sequences(
        assign_slots(split_into_chunks(table([]), encoder))
    ).collect()
