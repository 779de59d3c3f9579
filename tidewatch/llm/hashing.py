"""Vectorized 64-bit hashing of byte, character and word sequences over batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewatch.llm.batches import (
    flatten_bytes,
    counts_to_offsets,
    offsets_to_parent_indices,
)

BASE = 0x9E3779B97F4A7C15
# The multipliers of the SplitMix64 finalizer.
MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

GAP, LETTER, IDEOGRAPH = range(3)
_CHAR_CLASSES = np.array(
    [LETTER if chr(code_point).isalnum() else GAP for code_point in range(0x10001)],
    np.uint8,
)
# Kana and Han are written without spaces, so tokenize each character as a word.
_CHAR_CLASSES[0x3040:0xA000] *= IDEOGRAPH


class KarpRabin:
    """Polynomial rolling hash that uses prefix sums to hash any span of ``symbols`` in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            (symbols + np.uint64(1)) * _powers(BASE, len(symbols)), out=self._sums[1:]
        )
        self._scales = _powers(pow(BASE, -1, 1 << 64), len(symbols))

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix_bits((self._sums[stops] - self._sums[starts]) * self._scales[starts])

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``length`` symbols."""
        sums = self._sums[length:] - self._sums[:-length]
        return mix_bits(sums * self._scales[: len(sums)])


class WordHashes(NamedTuple):
    """Flattened word hashes for a batch of texts, with ``offsets`` marking the text boundaries."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply avalanche mixing to each value in place, so that every output bit depends on all input bits."""
    for multiplier in MIX_MULTIPLIERS:
        values *= np.uint64(multiplier)
        values ^= values >> np.uint64(31)
    return values


def lower_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, pad it with a space on both sides, and return the flattened code points and text offsets."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    return np.frombuffer(
        "".join(padded).encode("utf-32-le"), np.uint32
    ), counts_to_offsets(list(map(len, padded)))


def hash_words(texts: pa.Array) -> WordHashes:
    """Tokenize ``texts`` into runs of letters and digits and hash each word, ignoring case."""
    return _find_words(texts)[0]


def hash_words_with_spans(texts: pa.Array) -> tuple[WordHashes, np.ndarray, np.ndarray]:
    """Return ``hash_words(texts)`` with each word's start and stop byte offsets in ``flatten_bytes(texts)``."""
    words, padded_starts, padded_stops = _find_words(texts)
    char_boundaries = np.flatnonzero(
        np.append((flatten_bytes(texts)[0] & 0xC0) != 0x80, True)
    )
    padding = 2 * offsets_to_parent_indices(words.offsets) + 1
    return (
        words,
        char_boundaries[padded_starts - padding],
        char_boundaries[padded_stops - padding],
    )


def _find_words(texts: pa.Array) -> tuple[WordHashes, np.ndarray, np.ndarray]:
    code_points, offsets = lower_code_points(texts)
    char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
    is_boundary = (char_classes[1:] != LETTER) | (char_classes[:-1] != LETTER)
    starts, stops = (
        np.flatnonzero(is_boundary & (side != GAP)) + 1
        for side in (char_classes[1:], char_classes[:-1])
    )
    return (
        WordHashes(
            KarpRabin(code_points).spans(starts, stops),
            np.searchsorted(starts, offsets),
        ),
        starts,
        stops,
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
