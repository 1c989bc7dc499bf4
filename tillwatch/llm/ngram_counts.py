"""Exact word n-gram counts for a corpus, keyed by hash.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The end token
also serves as the left context of the first word.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.log_frequency_filter import SEGMENT_BITS, quantise_counts
from tillwatch.llm.words import Words, combine_hashes, mix64, text_bytes
from tillwatch.llm.workers import (
    to_binary_array,
    map_batches,
    map_cogroups,
    map_groups,
    expand_run_indices,
    split_by_text_bytes,
)

# Sentinel used as the hash of the end token.
_END_TOKEN = np.uint64(int.from_bytes(b" end "))

# Keys buffered per task for map-side aggregation, which reduces skew from frequent keys.
_COMBINER_BUFFER_KEYS = 4_000_000

# Approximate number of n-gram occurrences aggregated in each key range.
_OCCURRENCES_PER_RANGE = 2**20

# Approximate limit on the keys a task looks up at a time in one lane (salt bucket) of a range.
LANE_KEYS = 2**23


@dataclass(frozen=True)
class Tokens:
    """Flattened token hashes for a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize and hash the texts. A null, empty or blank text yields only the end token."""
        words = Words.split(texts)
        hashes = mix64(np.insert(words.hashes(), words.offsets[1:], _END_TOKEN))
        return cls(hashes, words.offsets + np.arange(len(words.offsets)))

    def longest_orders(self) -> np.ndarray:
        """Return the order of the longest n-gram ending at each token, within its text."""
        counts = np.diff(self.offsets)
        return expand_run_indices(np.full_like(counts, 2), counts)


@dataclass(frozen=True)
class KeySpace:
    """Key layout for n-grams up to ``order``, using the top ``range_bits + 32`` bits of each hash.

    The number of ranges scales with the corpus, keeping the collision rate under 1 in 4,000, far
    below a Bloom filter's error rate. Within its range, a key takes only four bytes.
    """

    order: int
    range_bits: int

    @classmethod
    def for_corpus(cls, order: int, tokens: int) -> "KeySpace":
        """Create a key space sized for the given corpus token count."""
        num_ranges = max(2**SEGMENT_BITS, order * tokens / _OCCURRENCES_PER_RANGE)
        return cls(order, math.ceil(math.log2(num_ranges)))

    @property
    def _unused_bits(self) -> np.uint64:
        return np.uint64(32 - self.range_bits)

    def keys(self, tokens: Tokens) -> np.ndarray:
        """Return a matrix whose row ``n - 1`` holds the key of the n-gram ending at each token."""
        ngram_hashes = [tokens.hashes]
        for _ in range(1, self.order):
            ngram_hashes.append(
                combine_hashes(np.roll(ngram_hashes[-1], 1), tokens.hashes)
            )
        return np.stack(ngram_hashes) >> self._unused_bits << self._unused_bits

    def lanes(self, tokens: int) -> int:
        """Return the number of lanes (salt buckets) per range for looking up this many tokens."""
        return max(1, math.ceil(self.order * tokens / 2**self.range_bits / LANE_KEYS))

    def packed(self, keys: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
        """Pack sorted keys and any associated 32-bit values into one row per range."""
        shifted_keys = keys >> self._unused_bits
        range_ids = (shifted_keys >> np.uint64(32)).view(np.int64)
        offsets = np.append(np.flatnonzero(np.diff(range_ids, prepend=-1)), len(keys))
        columns = {
            name: to_binary_array(array.astype(np.uint32), offsets)
            for name, array in {"keys": shifted_keys, **values}.items()
        }
        return pa.record_batch({"range": range_ids[offsets[:-1]], **columns})

    def unpacked(self, ranges: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Unpack :func:`count_ngrams` rows into full keys and their quantised levels."""
        levels, offsets = text_bytes(ranges["levels"].combine_chunks())
        high_bits = np.repeat(
            ranges["range"].to_numpy().view(np.uint64), np.diff(offsets)
        )
        low_bits = _unpack_uint32(ranges["keys"])
        return (high_bits << np.uint64(32) | low_bits) << self._unused_bits, levels


def _unpack_uint32(binaries: pa.ChunkedArray) -> np.ndarray:
    return text_bytes(binaries.combine_chunks())[0].view(np.uint32)


def _iter_token_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[Tokens]:
    for batch in batches:
        for start, end in split_by_text_bytes(batch["text"]):
            yield Tokens.of(batch["text"][start:end])


def _flush_key_counts(buffer: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Clear the buffer and return its distinct keys and counts, using an in-place sort."""
    keys = np.concatenate(buffer)
    buffer.clear()
    keys.sort()
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _preaggregate_counts(
    slices: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted distinct keys and partial counts for every few million input keys."""
    buffer, num_buffered = [], 0
    for keys in slices:
        buffer.append(keys)
        num_buffered += len(keys)
        if num_buffered >= _COMBINER_BUFFER_KEYS:
            num_buffered = 0
            yield _flush_key_counts(buffer)
    if buffer:
        yield _flush_key_counts(buffer)


def count_tokens(texts: DataFrame) -> DataFrame:
    """Count the tokens in the ``text`` column, returning ``token`` (64-bit hash) and ``count``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, counts in _preaggregate_counts(
            tokens.hashes for tokens in _iter_token_slices(batches)
        ):
            yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    partial_counts_df = map_batches(texts, count_partition, "token long, count long")
    return partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))


def count_ngrams(texts: DataFrame, key_space: KeySpace) -> DataFrame:
    """Count all n-grams in the ``text`` column and quantise the totals.

    Returns one row per ``range`` with packed ``keys``, packed ``levels`` and a ``histogram`` of
    the number of keys at each level.
    """

    def extract_keys(tokens: Tokens) -> np.ndarray:
        orders = np.arange(1, key_space.order + 1)[:, None]
        return key_space.keys(tokens)[orders <= tokens.longest_orders()]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _preaggregate_counts(
            map(extract_keys, _iter_token_slices(batches))
        ):
            yield key_space.packed(keys, counts=counts)

    def merge_counts(partials: pa.Table) -> pa.Table:
        keys = _unpack_uint32(partials["keys"]).astype(np.uint64)
        counts = _unpack_uint32(partials["counts"])
        pairs = np.sort(keys << np.uint64(32) | counts)
        keys = (pairs >> np.uint64(32)).view(np.int64)
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        levels = quantise_counts(
            np.add.reduceat(pairs.astype(np.uint32), run_starts, dtype=np.int64)
        )
        return pa.table(
            {
                "range": partials["range"][:1],
                "keys": [keys[run_starts].astype(np.uint32).tobytes()],
                "levels": [levels.tobytes()],
                "histogram": [np.bincount(levels)],
            }
        )

    partial_counts_df = map_batches(
        texts, count_partition, "range long, keys binary, counts binary"
    )
    return map_groups(
        partial_counts_df,
        ["range"],
        merge_counts,
        "range long, keys binary, levels binary, histogram array<long>",
    )


def look_up_levels(
    requests_df: DataFrame, ngrams_df: DataFrame, num_lanes: int
) -> DataFrame:
    """Look up requests (``block``, ``range``, packed ``keys``) in :func:`count_ngrams` output.

    Returns ``block``, ``range`` and ``levels``: one byte per requested key, 0 if unseen. Requests
    are salted into ``num_lanes`` groups per range, and the range's counts are replicated to each.
    """

    def look_up_group(requests: pa.Table, ngrams: pa.Table) -> pa.Table:
        key_bytes, offsets = text_bytes(requests["keys"].combine_chunks())
        indices = pd.Index(_unpack_uint32(ngrams["keys"])).get_indexer(
            key_bytes.view(np.uint32)
        )
        levels = np.append(
            text_bytes(ngrams["levels"].combine_chunks())[0], np.uint8(0)
        )
        results = requests.select(["block", "range"]).combine_chunks()
        return results.append_column(
            "levels", to_binary_array(levels[indices], offsets // 4)
        )

    all_lanes = F.explode(F.sequence(F.lit(0), F.lit(num_lanes - 1).cast("long")))
    return map_cogroups(
        requests_df.withColumn("lane", F.pmod("block", F.lit(num_lanes))),
        ngrams_df.select("range", "keys", "levels", all_lanes.alias("lane")),
        ["range", "lane"],
        look_up_group,
        "block long, range long, levels binary",
    )
