"""Test near-duplicate grouping against a brute-force pairwise comparison. All text is synthetic."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    replace_random_words,
    make_edge_case_documents,
    random_text,
    reference_connected_components,
    with_conflicting_columns,
    extract_words,
)
from tests.support import row_multiset
from tillwatch.llm import near_duplicates, queries
from tillwatch.llm.components import find_connected_components, build_spanning_edges
from tillwatch.llm.minhash import CirculantMinHash, ShingleSets
from tillwatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillwatch.operators import joins


def shingles(text: str | None) -> set[tuple]:
    words = extract_words(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}


def brute_force_groups(docs: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, set(map(hash, shingles(text)))) for doc_id, text in docs]
    components = reference_connected_components(
        (first_id, second_id)
        for (first_id, a), (second_id, b) in combinations(shingle_sets, 2)
        if None not in (first_id, second_id)
        and 0 < 3 * max(len(a), len(b)) <= 4 * min(len(a), len(b))
        and 7 * len(a & b) >= 3 * (len(a) + len(b))
    )
    groups = (
        (doc_id, len(hashes), components.get(doc_id, doc_id))
        for doc_id, hashes in shingle_sets
    )
    return [
        (doc_id, size, component, doc_id == component)
        for doc_id, size, component in groups
    ]


def make_near_duplicate_documents() -> list[tuple]:
    """Generate exact duplicates, chained edits, variants of one text and texts sharing a passage.

    Many pairs are close to the similarity threshold.
    """
    rng = random.Random(1)
    original = random_text(rng, 150)
    passage = random_text(rng, 80)
    texts = [random_text(rng, 120)]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 3))
    texts += [original] * 40 + [
        replace_random_words(rng, original, rng.randrange(1, 8)) for _ in range(60)
    ]
    texts += [f"{passage} {random_text(rng, rng.randrange(10, 45))}" for _ in range(60)]
    texts += ["a b c", "A  b\tC", "a b", "a b c d e f g h", "a b c d e f g", "É", "é"]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_signatures_are_minima_over_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(bands=4, rows=2, universe_bits=6)
    shingle_sets = ShingleSets.of(pa.array([random_text(random.Random(0), 12)]), 5)
    permutation = np.random.default_rng(minhash.seed).permutation(64)
    positions = minhash.positions(shingle_sets.hashes)
    expected = [np.roll(permutation, -shift)[positions].min() for shift in range(8)]
    assert minhash.signatures(shingle_sets).tolist() == [expected]


def test_signatures_estimate_jaccard_similarity():
    rng = random.Random(0)
    minhash = CirculantMinHash()
    errors = []
    for _ in range(200):
        text = random_text(rng, 300)
        pair = [text, replace_random_words(rng, text, 9)]
        signature_a, signature_b = minhash.signatures(ShingleSets.of(pa.array(pair), 5))
        a, b = map(shingles, pair)
        errors.append((signature_a == signature_b).mean() - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.05


def test_connected_components_of_chain_star_and_random_graphs(table):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(300), 300))) + [
        (999, n) for n in range(500, 700)
    ]
    edges += [
        (rng.randrange(1_000, 1_400), rng.randrange(1_000, 1_400)) for _ in range(300)
    ]
    expected = row_multiset(
        edge
        for edge in reference_connected_components(edges).items()
        if edge[0] != edge[1]
    )
    assert (
        row_multiset(find_connected_components(table(edges, "node long, other long")))
        == expected
    )
    assert (
        row_multiset(
            zip(*build_spanning_edges(*np.array(edges).T).to_pydict().values())
        )
        == expected
    )


def test_sample_corpus_matches_brute_force(spark, corpus, corpus_dir):
    expected = brute_force_groups(corpus("documents", "doc_id", "text"))
    assert row_multiset(queries.near_duplicates(spark, corpus_dir)) == row_multiset(
        expected
    )


def test_edge_cases_and_near_duplicates_with_small_tiles_and_salted_joins(
    table, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1_000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    docs = make_edge_case_documents() + make_near_duplicate_documents()
    actual = near_duplicate_groups(with_conflicting_columns(table(docs)))
    assert row_multiset(actual.drop("text_hash")) == row_multiset(
        brute_force_groups(docs)
    )


def test_large_near_duplicate_and_shared_passage_groups_skip_tiling(table, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "_tiles", lambda _: pytest.fail("pairs were compared")
    )
    rng = random.Random(2)
    original = random_text(rng, 200)
    passage = random_text(rng, 100)
    docs = [(n, replace_random_words(rng, original, 1)) for n in range(1_000)]
    docs += [(n, f"{passage} {random_text(rng, 25)}") for n in range(1_000, 2_000)]
    group_sizes = near_duplicate_groups(table(docs)).groupBy("component_id").count()
    assert row_multiset(group_sizes.select("count")) == {(1_000,): 1, (1,): 1_000}


def test_keeps_one_row_per_group_and_preserves_schema(table):
    rows = [
        (3, "same"),
        (3, "same"),
        (4, "SAME"),
        (5, "b"),
        (5, "a"),
        (6, None),
        (7, None),
    ]
    docs = with_conflicting_columns(table([*rows, (5, "same"), (None, "same")]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(3, "same"), (5, "a"), (5, "b"), (6, None), (7, None), (None, "same")]
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        expected
    )


def test_empty_input(table):
    assert not drop_near_duplicates(table([])).collect()
