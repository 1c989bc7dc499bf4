"""Per-stage and end-to-end pipeline tests. All text, including toxic terms, is synthetic."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import (
    replace_random_words,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tillwatch.llm.queries import read_table
from tillwatch.operators.staging import Staged


@pytest.fixture
def store(table, folder):
    """Return a function that writes the three input tables and returns their directory."""

    def write_tables(docs: list[tuple], labels: list[tuple], items: list[tuple]) -> str:
        docs_df = with_conflicting_columns(
            table(docs, "doc_id long, text string, lang string")
        )
        docs_df.write.parquet(f"{folder.uri}/documents.parquet")
        table(labels, "doc_id long, toxic int").write.parquet(
            f"{folder.uri}/labels.parquet"
        )
        table(items, "item_id long, text string").write.parquet(
            f"{folder.uri}/benchmark.parquet"
        )
        return folder.uri

    return write_tables


def test_each_stage_removes_only_expected_documents(spark, store, ids_of):
    rng = random.Random(3)
    clean = [(n, random_text(rng, 80), "en") for n in range(100, 300)]
    toxic = [
        (n, f"grobnak {random_text(rng, 80)} zorgle", "en") for n in range(300, 360)
    ]
    duplicates = [
        (400, clean[0][1], "de"),
        (401, replace_random_words(rng, clean[1][1], 1), None),
    ]
    benchmark_text = random_text(rng, 20)
    contaminated = (500, f"{random_text(rng, 60)} {benchmark_text}", "en")
    edge_cases = [(*doc, None) for doc in make_edge_case_documents()]
    labels = [(n, int(n >= 300)) for n in range(100, 350)]
    input_dir = store(
        clean + toxic + duplicates + [contaminated] + edge_cases,
        labels,
        [(1, benchmark_text)],
    )

    docs = read_table(spark, input_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), removed in zip(
        filters, [toxic, [*duplicates, edge_cases[7]], [contaminated]], strict=True
    ):
        filtered_df = Staged(stage(spark, docs, input_dir)).rows
        assert filtered_df.dtypes == docs.dtypes
        before, after = (
            row_multiset(df.select("doc_id", "text", "lang"))
            for df in (docs, filtered_df)
        )
        assert before == after + row_multiset(removed)
        docs = filtered_df

    chunks = (
        pack(spark, docs, input_dir).filter("doc_id = 6").orderBy("piece").collect()
    )
    token_ids = np.frombuffer(b"".join(chunk.token_ids for chunk in chunks), "<u4")
    assert token_ids.tolist() == ids_of(edge_cases[5][1])


def test_empty_tables(spark, store):
    packed_df = corpus_pipeline.run(spark, store([], [], []))
    assert "sequence_id" in packed_df.columns
    assert not packed_df.collect()
