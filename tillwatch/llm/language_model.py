"""Score documents with an n-gram model whose counts are stored in a log-frequency Bloom filter.

The filter is broadcast, so documents are scored without shuffling them. It grows with the corpus up
to a configured size. Beyond that it holds only the more frequent n-grams, and blocks of texts look
up the rest in the stored counts, at four bytes per requested key and one per result. No n-gram is
ever pruned. An exact add-one unigram score is also computed as a baseline.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import zero_if_null
from tillwatch.llm.log_frequency_filter import (
    SEGMENT_BITS,
    LogFrequencyFilter,
    build_segment,
    expected_counts,
)
from tillwatch.llm.ngram_counts import (
    KeySpace,
    Tokens,
    count_ngrams,
    count_tokens,
    look_up_levels,
)
from tillwatch.llm.records import with_distribution_key
from tillwatch.llm.words import text_bytes
from tillwatch.llm.workers import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    map_batches,
    map_cogroups,
    map_groups,
    sum_runs,
    make_text_udf,
    split_by_text_bytes,
)
from tillwatch.operators.joins import salted_join
from tillwatch.operators.staging import Staged
from tillwatch.session import get_shuffle_partitions

# Approximate size of a block of texts. Each n-gram not in the filter is looked up once per block.
BLOCK_BYTES = 8 * 2**20

# Per-row overhead added to a text's byte length when sizing blocks.
_ROW_BYTES = 64

_SCORES_SCHEMA = "n_tokens long, score double, log_counts double, rare array<long>"


@dataclass(frozen=True)
class ModelSettings:
    """Model order, smoothing parameters and broadcast size limits.

    Smoothing uses Jelinek-Mercer interpolation. For a history seen c times, the relative
    frequencies get the weight ``max_weight * c / (c + half_weight_count)`` and the remaining weight
    goes to the next lower order. The lowest order uses add-one smoothing.

    With 12 ``bits_per_entry``, the false-positive rate is about 1%.
    """

    order: int = 2
    max_weight: float = 0.5
    half_weight_count: float = 200.0
    bits_per_entry: int = 12
    max_filter_bytes: int = 256 * 2**20
    max_broadcast_tokens: int = 1_000_000


def _find_min_level(
    histogram: dict[int, int], capacity: int, cumulative: bool
) -> tuple[int, int]:
    """Return the lowest cutoff level whose retained keys fit ``capacity``, and their entry count.

    Each key uses one entry or, if ``cumulative``, one per level from the cutoff up to its own.
    """
    for min_level in range(1, 65):
        retained = (
            (level - min_level + 1, count)
            for level, count in histogram.items()
            if level >= min_level
        )
        num_entries = sum(
            count * (num_levels if cumulative else 1) for num_levels, count in retained
        )
        if num_entries <= capacity:
            break
    return min_level, num_entries


def _collect_frequent_tokens(
    vocabulary: DataFrame, max_tokens: int
) -> tuple[pd.Series, int]:
    """Return all token counts at or above a cutoff chosen to fit ``max_tokens``, and the cutoff."""
    histogram = dict(vocabulary.groupBy(F.length(F.bin("count"))).count().collect())
    min_count = 2 ** (_find_min_level(histogram, max_tokens, cumulative=False)[0] - 1)
    frequent = vocabulary.where(F.col("count") >= min_count).toArrow()
    return (
        pd.Series(frequent["count"].to_numpy(), frequent["token"].to_numpy()),
        min_count,
    )


def _build_filter(
    ngrams: DataFrame, key_space: KeySpace, settings: ModelSettings
) -> LogFrequencyFilter:
    """Size the filter from the level histogram and build its segments on the executors."""
    histogram = dict(
        ngrams.select(F.posexplode("histogram")).groupBy("pos").sum("col").collect()
    )
    capacity = 8 * settings.max_filter_bytes // settings.bits_per_entry
    min_level, num_entries = _find_min_level(histogram, capacity, cumulative=True)
    segment_words = max(
        1, math.ceil(num_entries * settings.bits_per_entry / 64 / 2**SEGMENT_BITS)
    )

    def drop_rare_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                levels = np.frombuffer(batch["levels"][row].as_buffer(), np.uint8)
                keys = np.frombuffer(batch["keys"][row].as_buffer(), np.uint32)[
                    levels >= min_level
                ]
                offsets = np.array([0, len(keys)])
                columns = [
                    to_binary_array(keys, offsets),
                    to_binary_array(levels[levels >= min_level], offsets),
                ]
                yield pa.record_batch(
                    [batch["range"][row : row + 1], *columns], batch.schema.names
                )

    def build_segment_row(ranges: pa.Table) -> pa.Table:
        segment = build_segment(*key_space.unpacked(ranges), segment_words, min_level)
        return pa.table(
            {"segment": ranges["segment"][:1], "content": [segment.tobytes()]}
        )

    ranges = ngrams.drop("histogram")
    if min_level > 1:
        ranges = map_batches(
            ranges, drop_rare_keys, "range long, keys binary, levels binary"
        )
    ranges = ranges.withColumn(
        "segment", F.shiftright("range", key_space.range_bits - SEGMENT_BITS)
    )
    content = bytearray(8 * segment_words << SEGMENT_BITS)
    segment_bytes = 8 * segment_words
    with Staged(
        map_groups(
            ranges, ["segment"], build_segment_row, "segment long, content binary"
        )
    ) as segments:
        for segment_id, segment in segments.rows.toLocalIterator():
            content[segment_id * segment_bytes : (segment_id + 1) * segment_bytes] = (
                segment
            )
    return LogFrequencyFilter(content, min_level)


@dataclass(frozen=True)
class _ProbeResult:
    """Tokens, their distinct n-gram ``keys``, and the ``levels`` found for those keys.

    Row ``n - 1`` of ``places`` holds the index into ``keys`` of the n-gram ending at each token.
    """

    tokens: Tokens
    places: np.ndarray
    keys: np.ndarray
    levels: np.ndarray


def _missing_keys(probe_results: Iterable[_ProbeResult]) -> np.ndarray:
    return np.concatenate([result.keys[result.levels == 0] for result in probe_results])


@dataclass(frozen=True)
class _Scorer:
    """Executor-side model state and scoring logic."""

    settings: ModelSettings
    space: KeySpace
    add_one_total: int
    ngram_filter: Broadcast
    frequent_tokens: Broadcast

    def _probe(self, texts: pa.Array) -> _ProbeResult:
        tokens = Tokens.of(texts)
        key_indices, keys = pd.factorize(self.space.keys(tokens).ravel())
        key_indices = key_indices.astype(np.int32).reshape(self.space.order, -1)
        return _ProbeResult(
            tokens, key_indices, keys, self.ngram_filter.value.levels(keys)
        )

    def _probe_block(self, block: pa.Table) -> Iterator[_ProbeResult]:
        texts = block["text"].combine_chunks()
        return (
            self._probe(texts[start:end]) for start, end in split_by_text_bytes(texts)
        )

    def _probabilities(self, probe: _ProbeResult) -> np.ndarray:
        levels = probe.levels[probe.places]
        max_orders = probe.tokens.longest_orders()
        ngram_levels = levels[0]
        probabilities = (expected_counts(ngram_levels) + 1) / self.add_one_total
        for order, raw_levels in enumerate(levels[1:], 2):
            history_levels = np.roll(ngram_levels, 1) * (max_orders >= order)
            # No n-gram is more frequent than its prefix or suffix, so capping its level at theirs
            # removes many false positives.
            ngram_levels = np.minimum(
                raw_levels, np.minimum(history_levels, ngram_levels)
            )
            history_counts = expected_counts(history_levels)
            unit_weight = self.settings.max_weight / (
                history_counts + self.settings.half_weight_count
            )
            probabilities += unit_weight * (
                expected_counts(ngram_levels) - history_counts * probabilities
            )
        return np.minimum(probabilities, 1)

    def _scores(self, probe: _ProbeResult) -> pa.StructArray:
        tokens = probe.tokens
        frequent_counts = self.frequent_tokens.value
        hashes = tokens.hashes.view(np.int64)
        vocab_idx = frequent_counts.index.get_indexer(hashes)
        frequent_idx = np.flatnonzero(vocab_idx >= 0)
        rare_idx = np.flatnonzero(vocab_idx < 0)
        log_counts = np.log10(frequent_counts.to_numpy()[vocab_idx[frequent_idx]] + 1.0)
        return to_struct_array(
            n_tokens=np.diff(tokens.offsets),
            score=sum_runs(np.log10(self._probabilities(probe)), tokens.offsets),
            log_counts=sum_runs(
                log_counts, np.searchsorted(frequent_idx, tokens.offsets)
            ),
            rare=to_list_array(
                hashes[rare_idx], np.searchsorted(rare_idx, tokens.offsets)
            ),
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's model score, baseline term for frequent tokens, and rare tokens."""
        return self._scores(self._probe(texts))

    def questions(self, block: pa.Table) -> pa.Table:
        """Return the block's distinct keys that are missing from the filter, one row per range."""
        keys, _ = np.unique(_missing_keys(self._probe_block(block)), return_counts=True)
        ranges = pa.table(self.space.packed(keys))
        return ranges.append_column("block", pa.repeat(block["block"][0], len(ranges)))

    def score_block(self, block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        """Score a block like :meth:`score`, given the levels of the keys from :meth:`questions`."""
        probe_results = list(self._probe_block(block))
        _, inverse = np.unique(_missing_keys(probe_results), return_inverse=True)
        levels = text_bytes(lookup_results.sort_by("range")["levels"].combine_chunks())[
            0
        ][inverse]
        for result in probe_results:
            missing = np.flatnonzero(result.levels == 0)
            result.levels[missing], levels = np.split(levels, [len(missing)])
        scores = pa.concat_arrays([self._scores(result) for result in probe_results])
        return pa.table({"doc_id": block["doc_id"].combine_chunks(), "scored": scores})


class NgramModel:
    """A language model built from all n-grams in the ``text`` column of the training data.

    A null or empty training text counts as one end token, and duplicate rows are each counted.
    If the training data is empty, every token has probability 1.
    """

    def __init__(
        self, training_df: DataFrame, settings: ModelSettings = ModelSettings()
    ):
        texts = training_df.select(F.col("text").cast("string"))
        vocabulary = Staged(count_tokens(texts), tokens=zero_if_null(F.sum("count")))
        self.training_tokens: int = vocabulary.totals["tokens"]
        frequent_counts, min_count = _collect_frequent_tokens(
            vocabulary.rows, settings.max_broadcast_tokens
        )
        self._rare_tokens = vocabulary.rows.where(F.col("count") < min_count)

        key_space = KeySpace.for_corpus(settings.order, self.training_tokens)
        ngrams = Staged(count_ngrams(texts, key_space))
        ngram_filter = _build_filter(ngrams.rows, key_space, settings)
        self.filter_bytes = len(ngram_filter.content)
        self._stored_counts = None
        if ngram_filter.lowest_level > 1:
            self._stored_counts = ngrams.rows
        else:
            ngrams.discard()

        broadcast = training_df.sparkSession.sparkContext.broadcast
        total = self.training_tokens + vocabulary.count + 1
        self._scorer = _Scorer(
            settings,
            key_space,
            total,
            broadcast(ngram_filter),
            broadcast(frequent_counts),
        )

    def _scored_in_blocks(self, docs: DataFrame) -> DataFrame:
        """Score in blocks, looking up n-grams too rare for the filter. Texts are shuffled once."""
        total_bytes = (
            docs.agg(F.sum(zero_if_null(F.octet_length("text")) + _ROW_BYTES)).first()[
                0
            ]
            or 1
        )
        block_id = F.pmod("lot", F.lit(math.ceil(total_bytes / BLOCK_BYTES))).alias(
            "block"
        )
        blocks = with_distribution_key(docs).select("record.*", block_id)
        blocks = blocks.repartition(get_shuffle_partitions(docs.sparkSession), "block")
        scorer = self._scorer
        requests = map_groups(
            blocks, ["block"], scorer.questions, "range long, keys binary, block long"
        )
        # A token plus its separator takes at least two bytes, which bounds the token count.
        lookup_results = look_up_levels(
            requests, self._stored_counts, scorer.space.lanes(total_bytes // 2)
        )
        output_schema = (
            f"doc_id {dict(docs.dtypes)['doc_id']}, scored struct<{_SCORES_SCHEMA}>"
        )
        return map_cogroups(
            blocks, lookup_results, ["block"], scorer.score_block, output_schema
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row (``doc_id``, ``text``).

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
        (the log10 probability from exact add-one unigram counts) and ``score`` (the log10
        probability under the n-gram model).

        A null, empty or blank text is scored as a single end token. Texts are never truncated. Rows
        with null or duplicate ids are each scored on their own text. Other columns are ignored, and
        empty input produces empty output.
        """
        docs = docs.select("doc_id", F.col("text").cast("string"))
        if self._stored_counts is None:
            score_udf = make_text_udf(self._scorer.score, _SCORES_SCHEMA)
            scored = docs.select("doc_id", score_udf("text").alias("scored"))
        else:
            scored = self._scored_in_blocks(docs)
        row_id = F.monotonically_increasing_id().alias("row")
        scores = Staged(scored.select(row_id, "doc_id", "scored.*")).rows

        rare_occurrences = scores.select("row", F.explode("rare").alias("token"))
        rare_totals = (
            salted_join(rare_occurrences, self._rare_tokens, ["token"])
            .groupBy("row")
            .agg(
                F.count("*").alias("known"),
                F.sum(F.log10(F.col("count") + 1)).alias("logs"),
            )
        )
        log_denominator = F.col("n_tokens") * math.log10(self._scorer.add_one_total)
        return (
            scores.withColumn("rare", F.size("rare"))
            .join(rare_totals, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") - F.col("rare") + zero_if_null("known")).alias(
                    "n_known"
                ),
                (F.col("log_counts") + zero_if_null("logs") - log_denominator).alias(
                    "base_score"
                ),
                "score",
            )
        )
