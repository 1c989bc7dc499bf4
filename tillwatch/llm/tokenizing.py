"""Encode batches of texts as token ids with the ``tokenizers`` library.

A byte-level BPE tokenizer encodes each word, number and run of punctuation independently, and these
repeat often in prose. Texts are therefore split at guaranteed pre-tokenizer boundaries, and each
distinct piece is encoded once and cached. The ids are identical to those from encoding the whole
text. All other tokenizer types receive whole texts.
"""

import os
from dataclasses import dataclass
from functools import cached_property, reduce
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillwatch.llm.words import WHITESPACE, combine_hashes, read_uint64, text_bytes
from tillwatch.llm.workers import (
    to_binary_array,
    lengths_to_offsets,
    expand_run_indices,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each worker caches up to 2 ** 20 pieces of up to 23 bytes, and their token ids, in at most 64 MB.
_MEMORY_BITS = 20
_KEY_BYTES = 23
_MEMORY_IDS = 2**23

_OTHER, _SPACE, _LETTER, _MARK = range(4)


def _classify_byte(code: int) -> int:
    if code in WHITESPACE:
        return _SPACE
    if not ord("!") <= code <= ord("~"):
        return _OTHER
    return _LETTER if chr(code).isalpha() else _MARK


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _find_safe_split_points(raw: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions where the byte-level split pattern always starts a match.

    These are ASCII whitespace after a known non-whitespace character, and ASCII digits and
    punctuation after an ASCII letter. No earlier match looks ahead past such a position.
    """
    kinds = np.frombuffer(raw.tobytes().translate(_BYTE_CLASSES), np.uint8)
    non_space = kinds >= _LETTER
    # These UTF-8 lead bytes cover U+00C0 to U+07FF, a range that contains no whitespace.
    non_space[1:] |= (raw[:-1] >= 0xC3) & (raw[:-1] <= 0xDF)
    is_split = np.zeros(len(raw) + 1, bool)
    is_split[1:-1] = (kinds[1:] == _SPACE) & non_space[:-1] | (kinds[1:] == _MARK) & (
        kinds[:-1] == _LETTER
    )
    return is_split


def _supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not getattr(tokenizer.model, "dropout", None)
    )


class _PieceCache:
    """A direct-mapped cache of token ids for short pieces, keyed by their exact bytes.

    Each row holds a key of three 64-bit words, then the piece's offset in ``ids`` and token count.
    """

    def __init__(self, id_type: np.dtype):
        self._rows = np.zeros((2**_MEMORY_BITS, 4), np.uint64)
        self.ids = np.empty(_MEMORY_IDS, id_type)
        self._used = 0

    @staticmethod
    def keys(raw: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Key each piece by its length and first 23 bytes. Longer pieces' keys are never stored."""
        content = raw.tobytes() + bytes(24)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        keys = [
            read_uint64(content, starts + skip, lengths - skip) for skip in (0, 8, 16)
        ]
        keys[2] = keys[2] << np.uint64(8) | np.minimum(lengths, _KEY_BYTES + 1).view(
            np.uint64
        )
        return keys

    @staticmethod
    def _slots(keys: list[np.ndarray]) -> np.ndarray:
        return (reduce(combine_hashes, keys) >> np.uint64(64 - _MEMORY_BITS)).view(
            np.int64
        )

    def reserve(self, ids: int) -> None:
        """Reserve space for ``ids`` more token ids, clearing the cache if necessary."""
        if self._used + ids > len(self.ids):
            self._rows[:], self._used = 0, 0
            self.ids = np.empty(max(_MEMORY_IDS, ids), self.ids.dtype)

    def find(self, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return a (start, count) pair for every piece, and the indices of the cache misses."""
        rows = self._rows.take(self._slots(keys), axis=0)
        is_hit = (
            (rows[:, 0] == keys[0]) & (rows[:, 1] == keys[1]) & (rows[:, 2] == keys[2])
        )
        return rows.view(np.int32)[:, 6:], np.flatnonzero(~is_hit)

    def add(
        self, keys: list[np.ndarray], ids: pa.ListArray, indices: np.ndarray
    ) -> np.ndarray:
        """Cache ``ids[indices[n]]`` for each piece ``n`` and return the (start, count) pairs."""
        offsets = ids.offsets.to_numpy() + self._used
        self.ids[self._used : offsets[-1]] = ids.values.to_numpy()
        self._used = int(offsets[-1])
        spans = np.stack([offsets[:-1], np.diff(offsets)], axis=1).astype(np.int32)[
            indices
        ]
        rows = np.column_stack([*keys, spans.view(np.uint64)])
        is_cacheable = keys[2].astype(np.uint8) <= _KEY_BYTES
        self._rows[self._slots(keys)[is_cacheable]] = rows[is_cacheable]
        return spans


class _Encoder:
    """A per-worker tokenizer with a piece cache."""

    def __init__(self, tokenizer_json: str, vocabulary_size: int):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._piecewise = _supports_piecewise_encoding(self._tokenizer)
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._memory = _PieceCache(np.min_scalar_type(vocabulary_size - 1))

    def _cuts(
        self, texts: pa.Array, raw: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_split = _find_safe_split_points(raw)
        content = raw.tobytes()
        for token in self._added:
            if token.encode() in content:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_split[text_offsets[row] : text_offsets[row + 1]] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _ask_library(self, pieces: pa.Array) -> pa.ListArray:
        texts = pieces.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        raw, text_offsets = text_bytes(texts)
        if not self._piecewise:
            ids = self._ask_library(to_binary_array(raw, text_offsets))
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        piece_offsets = self._cuts(texts, raw, text_offsets)
        keys = self._memory.keys(raw, piece_offsets)
        self._memory.reserve(len(raw))
        spans, misses = self._memory.find(keys)
        uncached = to_binary_array(raw, piece_offsets).take(misses).dictionary_encode()
        spans[misses] = self._memory.add(
            [key[misses] for key in keys],
            self._ask_library(uncached.dictionary),
            uncached.indices.to_numpy(),
        )
        starts, counts = spans.T.astype(np.int64, order="C")
        ids = self._memory.ids[expand_run_indices(starts, counts)]
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(piece_offsets, text_offsets)],
        )


@dataclass
class _TokenizerDefinition:
    """The broadcast tokenizer JSON. A worker's encoder is freed with its copy of this object."""

    text: str
    vocabulary_size: int

    @cached_property
    def encoder(self) -> _Encoder:
        """The encoder, which is built on first use."""
        return _Encoder(self.text, self.vocabulary_size)


@dataclass(frozen=True)
class DocumentEncoder:
    """Tokenizes documents in Spark tasks, appending ``end_id`` to each."""

    definition: Broadcast
    vocabulary_size: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = 0
    ) -> Self:
        """Load a tokenizer file, from ``TOKENIZER_DIR`` by default, and broadcast it.

        As in ``tokenizers``, a special token's literal text in a document encodes as that token.
        """
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        tokenizer_json = file.read_text("utf-8")
        vocab_size = (
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        )
        return cls(
            spark.sparkContext.broadcast(
                _TokenizerDefinition(tokenizer_json, vocab_size)
            ),
            vocab_size,
            end_id,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and document offsets. Null texts yield only ``end_id``."""
        ids, offsets = self.definition.value.encoder.encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
            "<u4", copy=False
        )
        return terminated_ids, offsets + np.arange(len(offsets))
