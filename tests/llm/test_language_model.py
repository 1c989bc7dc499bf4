"""Test the Bloom-filter language model against exact counts. All text is synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    extract_words,
)
from tillwatch.llm import language_model, ngram_counts, queries
from tillwatch.llm.language_model import ModelSettings, NgramModel
from tillwatch.llm.log_frequency_filter import (
    SEGMENT_BITS,
    LogFrequencyFilter,
    build_segment,
    expected_counts,
    quantise_counts,
)

END = None


class ExactModel:
    """Reference model that applies ``NgramModel`` smoothing to quantised counts in a dictionary."""

    def __init__(self, texts: list[str | None], settings: ModelSettings):
        self.settings, self.counts = settings, Counter()
        for text in texts:
            self.counts.update(
                ngram for ngrams in self.ngrams(text) for ngram in ngrams
            )
        unigrams = [count for ngram, count in self.counts.items() if len(ngram) == 1]
        self.tokens = sum(unigrams)
        self.total = sum(unigrams) + len(unigrams) + 1
        rounded = expected_counts(quantise_counts(np.array(list(self.counts.values()))))
        self.rounded = Counter(dict(zip(self.counts, rounded.tolist())))

    def ngrams(self, text: str | None) -> list[list[tuple]]:
        tokens = [END, *extract_words(text), END]
        orders = range(1, self.settings.order + 1)
        ends = range(2, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in orders if n <= end] for end in ends
        ]

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        counts, score = [], 0.0
        for unigram, *higher_order_ngrams in self.ngrams(text):
            counts.append(self.counts[unigram])
            probability = (self.rounded[unigram] + 1) / self.total
            for ngram in higher_order_ngrams:
                if context_count := self.rounded[ngram[:-1]]:
                    weight = self.settings.max_weight / (
                        1 + self.settings.half_weight_count / context_count
                    )
                    probability += weight * (
                        self.rounded[ngram] / context_count - probability
                    )
            score += math.log10(probability)
        base_score = sum(math.log10((count + 1) / self.total) for count in counts)
        return len(counts), sum(map(bool, counts)), base_score, score


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 100_000), dtype=np.uint64)
    levels = quantise_counts(rng.zipf(2, len(keys)))
    num_words = 12 * int(levels.sum()) // 64 >> SEGMENT_BITS
    segment_ids = keys >> (64 - SEGMENT_BITS)
    masks = (segment_ids == segment_id for segment_id in range(2**SEGMENT_BITS))
    segments = (build_segment(keys[mask], levels[mask], num_words, 1) for mask in masks)
    bloom_filter = LogFrequencyFilter(b"".join(segments))
    assert (bloom_filter.levels(keys) >= levels).all()
    assert (bloom_filter.levels(keys) > levels).mean() < 0.02
    assert (bloom_filter.levels(absent_keys) > 0).mean() < 0.02


@pytest.mark.parametrize(
    "bounds",
    [{}, {"max_filter_bytes": 2**19, "max_broadcast_tokens": 10}],
    ids=["roomy", "tight"],
)
def test_edge_case_scores_match_exact_model_regardless_of_broadcast_limits(
    table, bounds
):
    rng = random.Random(0)
    settings = ModelSettings(order=3, bits_per_entry=2_000, **bounds)
    docs = [
        (n, random_text(rng, 30, vocabulary=12)) for n in range(100, 200)
    ] + make_edge_case_documents()
    train_docs = docs[50:105] + docs[106:]
    model = NgramModel(with_conflicting_columns(table(train_docs)), settings)
    assert model.filter_bytes <= settings.max_filter_bytes
    actual = sorted(
        row[1:] for row in model.score(with_conflicting_columns(table(docs))).collect()
    )
    exact_model = ExactModel([text for _, text in train_docs], settings)
    expected = sorted(exact_model.scores(text) for _, text in docs)
    assert np.array(actual)[:, :3] == pytest.approx(
        np.array(expected)[:, :3], rel=1e-10
    )
    assert np.array(actual)[:, 3] == pytest.approx(np.array(expected)[:, 3], rel=1e-3)


def test_rare_ngram_lookups_match_exact_model_across_blocks_and_partitions(
    table, monkeypatch
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(ngram_counts, "LANE_KEYS", 30)
    rng = random.Random(1)
    settings = ModelSettings(bits_per_entry=2_000, max_filter_bytes=2**17)
    train_docs = [(n, random_text(rng, 40, vocabulary=60)) for n in range(100)] + [
        (7, "w1 w2")
    ] * 300
    docs = [*train_docs, (None, None), (100, "never seen w3")]
    model = NgramModel(table(train_docs), settings)
    actual = sorted(row[1:] for row in model.score(table(docs)).collect())
    exact_model = ExactModel([text for _, text in train_docs], settings)
    assert (
        len(exact_model.counts) * settings.bits_per_entry
        > 8 * settings.max_filter_bytes
    )
    expected = sorted(exact_model.scores(text) for _, text in docs)
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-6)
    # The filter contains every n-gram in this text, so its block needs no rare n-gram lookups.
    assert model.score(table([(7, "w1 w2")])).first()[1:] == pytest.approx(
        exact_model.scores("w1 w2")
    )
    assert not model.score(table([])).collect()


def test_base_scores_are_exact_and_model_outperforms_baseline(
    spark, corpus, corpus_dir
):
    docs = sorted(corpus("documents", "doc_id", "text"))
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs]
    exact_model = ExactModel(
        [text for (_, text), is_held_out in zip(docs, held_out) if not is_held_out],
        ModelSettings(),
    )
    expected = np.array([exact_model.scores(text) for _, text in docs])
    actual = (
        queries.language_model_scores(spark, corpus_dir)
        .toPandas()
        .sort_values("doc_id")
    )
    assert actual.held_out.tolist() == held_out
    assert set(actual.train_tokens) == {exact_model.tokens}
    unigram_stats = actual[["n_tokens", "n_known", "base_score"]].to_numpy()
    assert unigram_stats == pytest.approx(expected[:, :3], rel=1e-10)
    assert actual.score.sum() == pytest.approx(expected[:, 3].sum(), rel=0.01)
    assert actual.score[held_out].sum() > actual.base_score[held_out].sum()


def test_word_order_affects_score(table):
    model = NgramModel(table([(n, "the cat sat on the mat") for n in range(50)]))
    scores_df = model.score(
        table([(1, "The cat sat on the mat"), (2, "mat the on sat cat the")])
    )
    fluent, scrambled = scores_df.orderBy("doc_id").collect()
    assert fluent.base_score == pytest.approx(scrambled.base_score)
    assert fluent.score > scrambled.score + 1


def test_empty_training_set_and_empty_input(table):
    model = NgramModel(table([]))
    assert model.score(table([(1, "a b")])).collect() == [(1, 3, 0, 0.0, 0.0)]
    assert not model.score(table([])).collect()
