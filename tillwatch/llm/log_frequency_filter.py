"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits each.

Each count is quantised to a level, ``floor(log2(count)) + 1``. A key is inserted once for each
level up to its own, and is looked up by probing successive levels until the first miss. A level is
never underestimated, and is overestimated by d with probability ``false_positive_rate ** d``.
"""

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.words import combine_hashes
from tillwatch.llm.workers import release_memory, expand_run_indices

# The filter has 2 ** 10 independently built segments. A key's top bits select its segment.
SEGMENT_BITS = 10

# Bits set per entry. They all fall in one 64-bit word, so a probe needs a single memory read.
_BITS_SET = 5


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Return the level of each count: 0 for 0, 1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(counts.astype(np.float64))[1].astype(np.uint8)


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    lower_bounds = 2.0 ** np.arange(63)
    return np.concatenate([[0], (3 * lower_bounds - 1) / 2]).take(levels)


def _compute_bit_masks(keys: np.ndarray, levels: np.ndarray | int, segment_words: int):
    """Return the word index within the segment and the bit mask for each key and level."""
    hashes = combine_hashes(keys, levels)
    masks = np.zeros_like(hashes)
    for bit in range(_BITS_SET):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * bit) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(segment_words) >> np.uint64(32)).view(
        np.int64
    ), masks


def build_segment(
    keys: np.ndarray, levels: np.ndarray, segment_words: int, lowest_level: int
) -> np.ndarray:
    """Build one segment, inserting each key at every level from ``lowest_level`` up to its own."""
    repeats = np.maximum(levels.astype(np.int64) - lowest_level + 1, 0)
    entry_levels = expand_run_indices(
        np.full_like(repeats, lowest_level), repeats
    ).view(np.uint64)
    segment = np.zeros(segment_words, np.uint64)
    np.bitwise_or.at(
        segment,
        *_compute_bit_masks(np.repeat(keys, repeats), entry_levels, segment_words)
    )
    return segment


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A filter stored as concatenated segments. Keys below ``lowest_level`` are excluded."""

    content: bytes | bytearray
    lowest_level: int = 1

    def __setstate__(self, state: dict) -> None:
        # The worker unpickling the filter may still hold memory allocated while building it.
        release_memory()
        self.__dict__.update(state)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level using repeated membership probes, or 0 if it is not found."""
        words = np.frombuffer(self.content, np.uint64)
        segment_words = len(words) >> SEGMENT_BITS
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(self.lowest_level, 64):
            word_indices, masks = _compute_bit_masks(keys, level, segment_words)
            word_indices += (keys >> np.uint64(64 - SEGMENT_BITS)).view(
                np.int64
            ) * segment_words
            hits = np.flatnonzero(words[word_indices] & masks == masks)
            if not len(hits):
                break
            active_indices = active_indices[hits]
            keys = keys[hits]
            levels[active_indices] = level
        return levels
