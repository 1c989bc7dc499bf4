"""Tests for token files: lossless round trip, Arrow layout and orphan files from failed tasks."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_edge_case_documents, with_conflicting_columns
from tests.support import row_multiset
from tillwatch.llm import queries
from tillwatch.llm.token_files import (
    TokenFile,
    list_token_files,
    read_token_files,
    write_token_files,
)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("sequence_length", [1, 16, 500_000])
def test_edge_case_rows_round_trip_in_order(
    table, folder, encoder, ids_of, sequence_length
):
    docs = make_edge_case_documents() + [(20, "Go!")] * 300
    write_token_files(
        with_conflicting_columns(table(docs)), folder, encoder, sequence_length
    )
    actual = read_token_files(folder).orderBy("start").collect()
    expected = row_multiset((doc_id, packed(ids_of(text))) for doc_id, text in docs)
    assert row_multiset((row.doc_id, row.token_ids) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in docs if doc_id),
    ]
    starts = accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    assert [row.start for row in actual] == list(starts)


def test_sequence_reads_are_zero_copy(table, folder, encoder, ids_of):
    text = "Sequences of equal length. " * 9
    write_token_files(table([(1, text)]), folder, encoder, sequence_length=16)
    (file_info,) = list_token_files(folder)
    path = str(Path(folder.uri, file_info.file))
    assert pa.ipc.open_stream(path).schema.field("input_ids").type == pa.list_(
        pa.uint16(), 16
    )

    allocated_before = pa.total_allocated_bytes()
    token_file = TokenFile(path)
    sequences = [token_file[index] for index in range(len(token_file))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert not any(ids.flags.owndata for ids, _ in sequences)
    assert len(sequences) == file_info.sequences
    assert [
        token_id for ids, mask in sequences for token_id in ids[mask.to_pylist()]
    ] == ids_of(text)


def test_ignores_orphan_files_and_rejects_overwrite(table, folder, encoder):
    write_token_files(table([(1, "kept")]), folder, encoder)
    # Simulate a truncated file left by a failed task.
    Path(folder.uri, "part-000000-lost.arrows").write_bytes(b"\xff\xff")
    assert [row.doc_id for row in read_token_files(folder).collect()] == [1]
    with pytest.raises(FileExistsError):
        write_token_files(table([]), folder, encoder)


def test_stored_token_ids_match_reference_on_sample_corpus(
    spark, corpus, corpus_dir, ids_of
):
    docs = [
        (doc_id, ids_of(text))
        for doc_id, text in sorted(corpus("documents", "doc_id", "text"))
    ]
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(packed(ids)))
        for (doc_id, ids), start in zip(docs, starts)
    ]
    assert row_multiset(queries.stored_token_ids(spark, corpus_dir)) == row_multiset(
        expected
    )


def test_empty_input_round_trips(table, folder, encoder):
    write_token_files(table([]), folder, encoder)
    assert not read_token_files(folder).collect()
