"""Fuzzy hash keys for 64-bit fingerprints using the perfect Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. A fingerprint is split
into three segments, and each key concatenates the codewords of a subset of them. By the pigeonhole principle,
some subset contains few of the bits in which two similar fingerprints differ. Each fingerprint emits the keys
of all words within half that distance, so both emit the key of a word midway between them.
"""

from itertools import combinations, product

import numpy as np

LENGTH, PARITY_BITS, RADIUS = 23, 11, 3
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
MAX_RADIUS = 2

# The (bit offset, width) of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(PARITY_BITS, LENGTH)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - PARITY_BITS)
    return words


def _build_correction_tables() -> list[np.ndarray]:
    """Build one lookup table of error patterns per search radius, indexed by syndrome.

    XORing a word with its error patterns gives the codewords that words within the radius decode to.
    """
    bit_masks = [1 << bit for bit in range(LENGTH)]
    errors = np.array(
        [
            sum(bits)
            for weight in range(RADIUS + MAX_RADIUS + 1)
            for bits in combinations(bit_masks, weight)
        ]
    )
    tables = []
    for radius in range(MAX_RADIUS + 1):
        patterns = errors[np.bitwise_count(errors) <= RADIUS + radius]
        counts = np.bincount(compute_syndromes(patterns))[:, None]
        indices = np.cumsum(counts, axis=0) - counts + np.arange(counts.max()) % counts
        tables.append(
            patterns[np.argsort(compute_syndromes(patterns), kind="stable")][
                indices
            ].astype(np.int32)
        )
    return tables


_CORRECTION_TABLES = _build_correction_tables()


def find_nearby_codewords(words: np.ndarray, radius: int) -> np.ndarray:
    """Return one row per word with the 12-bit codeword indices that words within ``radius`` bits decode to.

    Rows may contain duplicates.
    """
    return (
        words[:, None] ^ _CORRECTION_TABLES[radius][compute_syndromes(words)]
    ) >> PARITY_BITS


def get_required_radius(max_distance: int, num_segments: int) -> int:
    """Return half the worst-case Hamming distance over the ``num_segments`` closest segments, rounded up.

    In the worst case, the differing bits are spread as evenly as possible across all segments.
    """
    return (
        sum((max_distance + i) // len(SEGMENTS) for i in range(num_segments)) + 1
    ) // 2


def compute_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int, num_segments: int
) -> np.ndarray:
    """Return one row of keys per fingerprint. Fingerprints within ``max_distance`` bits share at least one key.

    Rows may contain duplicates. At distance 4, a row has about 29 distinct keys with two segments and 120 with three.
    """
    radius = get_required_radius(max_distance, num_segments)
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    radius_splits = [
        radii
        for radii in product(range(radius + 1), repeat=num_segments)
        if sum(radii) == radius
    ]
    key_arrays = []
    for (subset_idx, subset), radii in product(
        enumerate(combinations(segments, num_segments)), radius_splits
    ):
        keys = np.full((len(fingerprints), 1), subset_idx)
        for segment, segment_radius in zip(subset, radii):
            indices = find_nearby_codewords(segment, segment_radius)
            keys = (
                keys[:, :, None] << LENGTH - PARITY_BITS | indices[:, None, :]
            ).reshape(len(keys), -1)
        key_arrays.append(keys)
    return np.hstack(key_arrays)
