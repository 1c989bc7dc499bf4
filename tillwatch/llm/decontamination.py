"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton and broadcast. Documents are scanned within
their partitions, so the corpus is never shuffled. Words are split on ASCII punctuation, control
characters and spaces, lowercased (ASCII only) and compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillwatch.functions.columns import prevent_inlining, quoted_col
from tillwatch.llm.suffix_automaton import SuffixAutomaton
from tillwatch.llm.words import NON_ALPHANUMERIC, Words, combine_hashes
from tillwatch.llm.workers import to_list_array, make_text_udf
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.staging import Staged

_OVERLAP_SCHEMA = (
    "n_words long, longest_match long, spans array<struct<start: long, end: long>>, "
    "item_ids array<string>"
)

_Item = tuple[str | None, list[int]]


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for n-gram matching and span removal.

    A word matches if it is part of a run of ``window`` consecutive words from a benchmark item, or
    of a complete item shorter than ``window``. A document is contaminated when at least
    ``coverage_percent`` of its words match. All matched spans are removed from contaminated
    documents; elsewhere, only spans longer than ``max_span_words`` are removed.
    """

    window: int = 13
    coverage_percent: int = 5
    max_span_words: int = 50


class _OverlapScanner:
    """Suffix automaton over a block of items, with a vectorised prefilter that skips most words.

    Every bigram in a matching window also occurs in its item, so the automaton only needs to scan
    sufficiently long runs of known bigrams and words that match single-word items.
    """

    def __init__(self, items: list[_Item], window: int):
        self._automaton = SuffixAutomaton(items, window)
        min_window_by_bigram = {}
        for _, words in sorted(items, key=lambda item: -len(item[1])):
            bigrams = self._pair_hashes(np.array(words, np.int64)).tolist()
            min_window_by_bigram.update(dict.fromkeys(bigrams, min(window, len(words))))
        self._pairs = pd.Index(np.array(list(min_window_by_bigram), np.uint64))
        self._shortest_windows = np.array(list(min_window_by_bigram.values()), np.int64)
        self._whole_items = np.array(
            [words[0] for _, words in items if len(words) == 1], np.int64
        )

    @staticmethod
    def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
        return combine_hashes(hashes[:-1].view(np.uint64), hashes[1:].view(np.uint64))

    def _stretches(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, start, exclusive end) for each word range that may contain a match."""
        bigram_ids = self._pairs.get_indexer(self._pair_hashes(hashes))
        hits = np.flatnonzero(bigram_ids >= 0)
        run_ids = np.cumsum(np.diff(hits, prepend=-2) > 1)
        candidates = hits[
            np.bincount(run_ids)[run_ids] + 1
            >= self._shortest_windows[bigram_ids[hits]]
        ]
        is_candidate = np.isin(hashes, self._whole_items)
        is_candidate[candidates] = is_candidate[candidates + 1] = True

        positions = np.flatnonzero(is_candidate)
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        range_starts = np.flatnonzero(
            np.diff(positions + text_indices, prepend=-2) > 1
        ).tolist()
        for start, end in pairwise([*range_starts, len(positions)]):
            yield int(text_indices[start]), int(positions[start]), int(
                positions[end - 1]
            ) + 1

    def scan(self, texts: pa.Array, prior_overlaps: pa.StructArray) -> list[dict]:
        """Compute each text's overlap with this block and merge it with earlier blocks' results."""
        words = Words.split(texts, NON_ALPHANUMERIC)
        hashes = words.hashes().view(np.int64)
        overlaps = [
            prior or {"n_words": count, "longest_match": 0, "spans": [], "item_ids": []}
            for prior, count in zip(prior_overlaps.to_pylist(), words.counts.tolist())
        ]
        for text_idx, ranges in groupby(
            self._stretches(hashes, words.offsets), lambda r: r[0]
        ):
            overlap, windows = overlaps[text_idx], set()
            spans = [(span["start"], span["end"]) for span in overlap["spans"]]
            for _, start, stop in ranges:
                matches = self._automaton.matches(hashes[start:stop].tolist())
                for end, (state, match_len) in enumerate(
                    matches, start - words.offsets[text_idx] + 1
                ):
                    for window in self._automaton.windows_ending(state, match_len):
                        windows.add(window)
                        spans.append((end - window[1], end))
                        overlap["longest_match"] = max(
                            overlap["longest_match"], match_len
                        )
            item_ids = self._automaton.items_with(windows).union(
                overlap["item_ids"]
            ) - {None}
            overlap.update(spans=_merge_spans(spans), item_ids=sorted(item_ids))
        return overlaps


def _merge_spans(spans: list[tuple[int, int]]) -> list[dict]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def _iter_item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[_Item]]:
    """Yield hashed items in blocks of up to ``block_words`` words; longer items get a block each."""

    def hash_words(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, NON_ALPHANUMERIC)
        return to_list_array(words.hashes().view(np.int64), words.offsets)

    hashes = make_text_udf(hash_words, "array<long>")(F.col("text").cast("string"))
    block, word_count = [], 0
    for item_id, words in benchmark.select(
        F.col("item_id").cast("string"), hashes
    ).toLocalIterator():
        if block and word_count + len(words) > block_words:
            yield block
            block, word_count = [], 0
        if words:
            block.append((item_id, words))
            word_count += len(words)
    yield block


def _scan_item_block(df: DataFrame, items: list[_Item], window: int) -> DataFrame:
    scanner = df.sparkSession.sparkContext.broadcast(_OverlapScanner(items, window))
    arrow_type = to_arrow_type(StructType.fromDDL(_OVERLAP_SCHEMA))
    scan_udf = make_text_udf(
        lambda *cols: pa.array(scanner.value.scan(*cols), arrow_type), _OVERLAP_SCHEMA
    )
    return df.withColumn(
        "overlap", scan_udf(F.col("record.text").cast("string"), "overlap")
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, block_words: int
) -> DataFrame:
    """Return each input row as a ``record`` struct with its ``overlap`` across all items."""
    records = docs.select(F.struct(*map(quoted_col, docs.columns)).alias("record"))
    records = records.withColumn("digest", F.unhex(F.sha2("record.text", 256)))
    null_overlap = F.lit(None).cast(StructType.fromDDL(_OVERLAP_SCHEMA))
    blocks = _iter_item_blocks(benchmark, block_words)
    df = _scan_item_block(
        records.withColumn("overlap", null_overlap), next(blocks), rule.window
    )
    for items in blocks:
        # Stage only the overlaps of texts with matches, then join them back for the next pass.
        overlaps = df.select(
            "digest", prevent_inlining(F.col("overlap")).alias("overlap")
        )
        prior_df = Staged(overlaps.where(F.size("overlap.spans") > 0).distinct()).rows
        df = _scan_item_block(
            lookup_join(records, prior_df, ["digest"], "left"), items, rule.window
        )

    zero = F.lit(0).cast("long")
    n_hit = F.aggregate("overlap.spans", zero, lambda acc, span: acc + _length(span))
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= rule.coverage_percent * F.col("overlap.n_words")
    )
    overlap = (
        F.col("overlap")
        .withField("n_hit", n_hit)
        .withField("contaminated", is_contaminated)
    )
    return df.withColumn("overlap", overlap)


def _length(span: Column) -> Column:
    return span["end"] - span["start"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_words: int = 500_000,
) -> DataFrame:
    """Report each document's (``doc_id``, ``text``) overlap with the items (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``longest_match`` (among matches ending in a full window),
    ``spans`` (matched ranges, as word indices), ``item_ids`` (sorted strings), ``n_hit`` and
    ``contaminated``. Each automaton holds ``block_words`` benchmark words, at about 1 KB per word.
    Larger benchmarks take one pass per block and produce the same matches.

    Null or empty texts and items have no words and no matches. Texts are never truncated. Rows with
    null or duplicate IDs are evaluated independently. Duplicate item IDs are listed once, and items
    with a null ID are matched but not listed. Other columns are ignored. An empty benchmark
    produces no matches, and an empty corpus produces no rows.
    """
    return _compute_overlaps(
        docs.select("doc_id", "text"), benchmark, rule, block_words
    ).select("record.doc_id", "overlap.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_words: int = 500_000,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    overlaps = _compute_overlaps(docs, benchmark, rule, block_words)
    return overlaps.where("not overlap.contaminated").select("record.*")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.split(texts, NON_ALPHANUMERIC)
    cleaned = texts.to_pylist()
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            word_slice = slice(words.offsets[row], words.offsets[row + 1])
            starts = words.starts[word_slice] - words.text_starts[row]
            ends, content = starts + words.lengths[word_slice], cleaned[row].encode()
            keep_starts = [0, *(ends[span["end"] - 1] for span in row_spans)]
            keep_ends = [*(starts[span["start"]] for span in row_spans), len(content)]
            cleaned[row] = b"".join(
                content[a:b] for a, b in zip(keep_starts, keep_ends)
            ).decode()
    return pa.array(cleaned, pa.string())


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_words: int = 500_000,
) -> DataFrame:
    """Remove spans that exceed the rule's thresholds from ``text``, keeping all rows and columns.

    Each span is removed from its first character to its last. Surrounding text is unchanged.
    """
    spans_to_remove = F.filter(
        "overlap.spans",
        lambda span: F.col("overlap.contaminated")
        | (_length(span) > rule.max_span_words),
    )
    df = _compute_overlaps(docs, benchmark, rule, block_words).withColumn(
        "cuts", spans_to_remove
    )
    text_to_clean = F.when(F.size("cuts") > 0, F.col("record.text").cast("string"))
    text = F.coalesce(
        make_text_udf(_remove_spans, "string")(text_to_clean, "cuts"), "record.text"
    )
    return df.select(F.col("record").withField("text", text).alias("record")).select(
        "record.*"
    )
