"""Shingle sets and their Circulant MinHash signatures (Li and Li, 2022).

Classic MinHash needs one permutation per signature coordinate. Here an initial permutation removes
any structure in the set, and circular shifts of a second one by 0, 1, 2, ... positions give all
coordinates. The hash values for a shingle are therefore contiguous in a single lookup table.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillwatch.llm.words import Words, combine_hashes, mix64
from tillwatch.llm.workers import lengths_to_offsets, expand_run_indices, sum_runs

# Number of shingles looked up per batch, which bounds memory use for very long texts.
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit shingle hashes of each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build shingles of ``width`` consecutive words, or of all words if a text has fewer."""
        words = Words.split(texts)
        word_counts = words.counts
        # Zero-pad each text so that a short text's only shingle does not overlap the next text.
        starts = lengths_to_offsets(word_counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[expand_run_indices(starts[:-1], word_counts)] = words.hashes()
        window_hashes = padded[: starts[-1]]
        for shift in range(1, width):
            window_hashes = combine_hashes(
                window_hashes, padded[shift : shift + starts[-1]]
            )

        sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
        hashes = window_hashes[expand_run_indices(starts[:-1], sizes)]
        offsets = lengths_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
        is_first[offsets[:-1][sizes > 0]] = True
        unique_indices = np.flatnonzero(is_first)
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each text."""
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per text. Identical shingle sets have the same digest."""
        hash_sums = [
            sum_runs(hashes, self.offsets)
            for hashes in (self.hashes, mix64(self.hashes))
        ]
        buffer = pa.py_buffer(np.stack(hash_sums, axis=1))
        digests = pa.Array.from_buffers(pa.binary(16), len(self.sizes), [None, buffer])
        return digests.cast(pa.binary())


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures of ``bands * rows`` coordinates, with one LSH bucket per band.

    Two sets with Jaccard similarity s share no bucket with probability
    ``(1 - s ** rows) ** bands``. With the defaults, that is one in 190,000 at 0.75 and one in
    20 million at 0.8.
    """

    bands: int = 32
    rows: int = 4
    universe_bits: int = 22
    seed: int = 1

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Apply the first permutation: a seeded 64-bit bijection truncated to ``universe_bits``."""
        return (
            combine_hashes(hashes, self.seed) >> np.uint64(64 - self.universe_bits)
        ).view(np.int64)

    @cached_property
    def _shifted(self) -> np.ndarray:
        """A view in which ``[p, k]`` is the second permutation at ``p + k``, with wraparound."""
        num_shifts = self.bands * self.rows
        universe_size = 2**self.universe_bits
        table = np.arange(universe_size + num_shifts - 1, dtype=np.int32)
        np.random.default_rng(self.seed).shuffle(table[:universe_size])
        table[universe_size:] = table[: num_shifts - 1]
        return sliding_window_view(table, num_shifts)

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one signature per set: its minimum under each shift of the second permutation."""
        shifted = self._shifted
        positions = self.positions(sets.hashes)
        signatures = np.full(
            (len(sets.sizes), shifted.shape[1]), len(shifted), np.int32
        )
        for signature, (start, end) in zip(signatures, pairwise(sets.offsets.tolist())):
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                values = shifted[
                    positions[batch_start : min(end, batch_start + _SHINGLE_BATCH_SIZE)]
                ]
                np.minimum(signature, values.min(axis=0), out=signature)
        return signatures

    def buckets(self, sets: ShingleSets) -> np.ndarray:
        """Return one row of LSH buckets per set, hashing each band's number and coordinates."""
        banded = (
            self.signatures(sets).astype(np.uint64).reshape(-1, self.bands, self.rows)
        )
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            buckets = combine_hashes(buckets, banded[:, :, row])
        return buckets.view(np.int64)
