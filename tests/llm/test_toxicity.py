"""Tests for the text CNN and threshold calibration. All texts and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tillwatch.llm import queries, text_cnn, toxicity
from tillwatch.llm.text_cnn import CnnSettings, TextCnn
from tillwatch.llm.toxicity import ToxicityFilter, ToxicitySettings, calibrate

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, toxic int"


def make_labelled_texts(
    count: int, positive: str, negative: str = ""
) -> tuple[list[str], np.ndarray]:
    rng = random.Random(count)
    labels = np.arange(count) % 3 == 0
    phrases = (positive if label else negative for label in labels)
    return [
        f"{random_text(rng, 10, 50)} {phrase} {random_text(rng, 10, 50)}"
        for phrase in phrases
    ], labels


def test_gradients_match_finite_differences():
    texts, labels = make_labelled_texts(30, "grobnak")
    texts, settings = pa.array(texts), CnnSettings(dimension=3, steps=0)
    model = TextCnn(texts, labels, settings)
    rng = np.random.default_rng(0)
    model._embeddings[:-1] = rng.normal(0, 0.1, model._embeddings[:-1].shape)
    buckets, word_indices, offsets = text_cnn._word_buckets(texts, settings.bucket_bits)
    embedding_indices = model._rows_of(buckets)[word_indices]
    layer_grads, row_indices, row_grads = model._gradients(
        embedding_indices, np.diff(offsets), labels
    )
    embedding_grads = np.zeros_like(model._embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)

    def compute_loss() -> float:
        return -np.log(np.abs(~labels - model.scores(texts))).sum()

    params = model._filters, model._filter_biases, model._weights, model._bias
    for param, gradient in zip(
        [*params, model._embeddings], [*layer_grads, embedding_grads]
    ):
        loss_before = compute_loss()
        step = 1e-4 * gradient / np.linalg.norm(gradient)
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (step * gradient).sum(), rel=0.05
        )


def test_wider_filters_learn_toxic_phrase_of_benign_words():
    texts, labels = make_labelled_texts(900, "get lost", "lost get")
    model = TextCnn(pa.array(texts[:600]), labels[:600])
    assert ((model.scores(pa.array(texts[600:])) >= 0.7) == labels[600:]).mean() > 0.95


def test_recall_and_false_positive_rate_on_multilingual_holdout(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    holdout_df = queries.toxicity_scores(spark, input_dir).where("held_out")
    holdout_df = holdout_df.join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    ).toPandas()
    assert ((holdout_df.score >= 0.7) == holdout_df.predicted).all()
    for predictions in (holdout_df.predicted, holdout_df.rejected):
        assert predictions[holdout_df.toxic == 1].mean() > 0.85
        assert predictions[holdout_df.toxic == 0].mean() < 0.01


def test_scores_are_independent_of_holdout_labels_and_language(
    spark, corpus_dir, folder
):
    docs_df, labels_df = (
        queries.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(queries.in_fold(1, 3), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{folder.uri}/labels.parquet"
    )
    docs_df = docs_df.withColumn("lang", F.lit("xx"))
    docs_df.repartition(3).write.parquet(f"{folder.uri}/documents.parquet")
    baseline_df, modified_df = (
        queries.toxicity_scores(spark, path) for path in (corpus_dir, folder.uri)
    )
    assert dict(baseline_df.select("doc_id", "score").collect()) == pytest.approx(
        dict(modified_df.select("doc_id", "score").collect()), abs=1e-5
    )


def test_calibrated_threshold_minimises_error_per_language(table):
    scores = {"shy": (0.105, 0.305), "loud": (0.845, 0.955), "plain": (0.1, 0.9)}
    rows = [
        (lang, label == 1, score, 1.0)
        for lang in scores
        for label, score in enumerate(scores[lang])
    ]
    scored_df = table(
        [*rows * 20, ("rare", True, 0.2, 1.0)],
        "lang string, toxic boolean, score double, weight double",
    )
    assert row_multiset(calibrate(scored_df)) == row_multiset(
        [("shy", 0.3), ("loud", 0.85), ("plain", 0.7)]
    )


def test_handles_edge_case_rows_and_limits_training_sample(table, monkeypatch):
    fit_calls = []
    monkeypatch.setattr(
        toxicity, "TextCnn", lambda *args: fit_calls.append(args) or TextCnn(*args)
    )
    texts, is_toxic = make_labelled_texts(900, "grobnak zorgle")
    docs = [(doc_id, text, "en") for doc_id, text in enumerate(texts, 100)]
    labels = [(doc_id, int(label)) for doc_id, label in enumerate(is_toxic, 100)]
    edge_cases = [(*doc, None) for doc in make_edge_case_documents()]
    labels += [(None, 1), (1, 0), (2, None), (100, 0), (5_000, 1)]
    settings = ToxicitySettings(sample_bytes=15_000)
    trained_filter = ToxicityFilter(
        table(docs + edge_cases, DOCUMENTS), table(labels, LABELS), settings
    )
    assert sum(len(text or "") + 64 for text in fit_calls[0][0].to_pylist()) <= 30_000

    toxic_doc = (50, f"{edge_cases[5][1]} GROBNAK, zorgle!", "unheard of")
    input_df = with_conflicting_columns(
        table([*edge_cases, toxic_doc, toxic_doc], DOCUMENTS)
    )
    scored_df = trained_filter.judge(input_df)
    assert row_multiset(scored_df.where("rejected").select("doc_id")) == {(50,): 2}
    assert (
        scored_df.where("score between 0 and 1 and threshold = 0.7").count()
        == len(edge_cases) + 2
    )
    filtered_df = trained_filter.drop_rejected(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert row_multiset(filtered_df.select("doc_id", "text", "lang")) == row_multiset(
        edge_cases
    )


def test_handles_empty_label_and_document_tables(table):
    docs_df = table([(1, "anything", "en")], DOCUMENTS)
    untrained_filter = ToxicityFilter(docs_df, table([], LABELS))
    assert untrained_filter.drop_rejected(docs_df).count() == 1
    assert not untrained_filter.judge(table([], DOCUMENTS)).collect()
