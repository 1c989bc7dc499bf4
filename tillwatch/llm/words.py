"""Vectorised word splitting and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.llm.workers import lengths_to_offsets, expand_run_indices

# Word separators. Bytes of non-ASCII characters are always treated as part of a word.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine a hash and another value into an order-dependent hash."""
    return mix64(first * _GOLDEN_GAMMA + second)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def read_uint64(
    content: bytes, positions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read ``lengths`` bytes (at most eight) from each position as a little-endian uint64.

    ``content`` must be padded so that eight bytes are readable at every position.
    """
    strided_view = np.ndarray((len(content) - 7,), "<u8", content, strides=(1,))
    return strided_view[positions] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, with A-Z lowercased.

    Text ``n`` contains the words from ``offsets[n]`` up to ``offsets[n + 1]``. ``starts`` and
    ``text_starts`` are byte offsets into ``content``, which holds the concatenated texts.
    """

    content: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split texts into words on the separator bytes. A null text has no words."""
        raw, text_starts = text_bytes(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        content = raw.tobytes().translate(translation_table) + b" " * 8
        in_word = np.frombuffer(content, np.uint8, len(raw) + 1) != ord(" ")
        continues_word = np.zeros_like(in_word)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:])
        continues_word[text_starts] = False
        starts = np.flatnonzero(in_word > continues_word)
        ends = np.flatnonzero(in_word[:-1] > continues_word[1:]) + 1
        return cls(
            content,
            text_starts,
            starts,
            ends - starts,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def prefixes(self, width: int) -> np.ndarray:
        """Return the first ``width`` bytes (at most eight) of each word, packed into a uint64."""
        return read_uint64(self.content, self.starts, np.minimum(self.lengths, width))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(read_uint64(self.content, self.starts, self.lengths))
        hashes += self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, chunk_counts)
        offsets = 8 * expand_run_indices(np.ones_like(chunk_counts), chunk_counts)
        chunks = read_uint64(
            self.content,
            self.starts[word_indices] + offsets,
            self.lengths[word_indices] - offsets,
        )
        chunks = combine_hashes(mix64(chunks), offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            chunks, lengths_to_offsets(chunk_counts)[:-1]
        )
        return hashes
