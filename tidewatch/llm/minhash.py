"""Word shingling, MinHash LSH band keys (Broder, 1997) and exact Jaccard similarity."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tidewatch.llm.batches import counts_to_offsets, ranges
from tidewatch.llm.hashing import KarpRabin, WordHashes, mix_bits

MAX_HASHES = 96
MATRIX_COLUMNS = 2_048


class Banding(NamedTuple):
    """LSH banding parameters. Two sets collide if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float) -> Banding:
        """Return the most selective banding that reaches ``recall`` at ``threshold`` in about ``MAX_HASHES`` hashes."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1.")

        def make_banding(rows: int) -> Banding:
            return cls(
                math.ceil(
                    math.log1p(-recall) / math.log1p(-min(threshold**rows, recall))
                ),
                rows,
            )

        candidates = map(make_banding, range(MAX_HASHES, 1, -1))
        return next(
            (
                banding
                for banding in candidates
                if banding.bands * banding.rows <= MAX_HASHES
            ),
            make_banding(1),
        )

    def recall_at(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: WordHashes) -> np.ndarray:
        """Return one row per text with one key per band. Every text must have at least one shingle."""
        hashes = shingles.hashes.astype(np.uint32)
        multipliers = (
            mix_bits(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        keys = np.empty((len(shingles.offsets) - 1, self.bands), np.uint64)
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows)
        ):
            key = np.full(len(keys), band << 32, np.uint64)
            for multiplier in band_multipliers:
                key = mix_bits(
                    key
                    + np.minimum.reduceat(hashes * multiplier, shingles.offsets[:-1])
                )
            keys[:, band] = key
        return keys.view(np.int64)


def hash_shingles(words: WordHashes, length: int) -> WordHashes:
    """Hash each text's shingles of ``length`` words. A shorter text yields one shingle, or none if it has no words."""
    word_counts = np.diff(words.offsets)
    lengths = np.clip(word_counts, 1, length)
    counts = word_counts - lengths + 1
    starts = ranges(words.offsets[:-1], counts)
    return WordHashes(
        KarpRabin(words.hashes).spans(starts, starts + np.repeat(lengths, counts)),
        counts_to_offsets(counts),
    )


def jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise Jaccard similarities by multiplying the incidence matrix of ``sets`` by its transpose."""
    sizes = np.array(list(map(len, sets)))
    set_indices = np.repeat(np.arange(len(sets)), sizes)
    _, elements, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # An element that occurs in only one set contributes to no intersection, so it needs no column.
    is_shared = frequencies[elements] > 1
    set_indices = set_indices[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[elements[is_shared]]

    intersections = np.zeros((len(sets), len(sets)))
    num_columns = columns.max(initial=-1) + 1
    for chunk_start in range(0, num_columns, MATRIX_COLUMNS):
        incidence = np.zeros(
            (len(sets), min(MATRIX_COLUMNS, num_columns - chunk_start)), np.float32
        )
        in_chunk = (columns >= chunk_start) & (columns < chunk_start + MATRIX_COLUMNS)
        incidence[set_indices[in_chunk], columns[in_chunk] - chunk_start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)
