"""Greedy string tiling with running Karp-Rabin hashes (Wise, 1993)."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from tidewatch.llm.hashing import KarpRabin


class Tile(NamedTuple):
    """A match of ``length`` tokens, with its start position in each sequence."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask of the tokens already covered by tiles."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = KarpRabin(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all unmarked windows of ``length`` tokens."""
        prefix_sums = np.append(0, np.cumsum(self.marked))
        starts = np.flatnonzero(prefix_sums[length:] == prefix_sums[:-length])
        return starts, self._hashes.spans(starts, starts + length)


def greedy_string_tiling(
    item_tokens: np.ndarray, doc_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Find non-overlapping matches of at least ``min_match`` tokens, longest first, allowing transpositions.

    Ties are broken by earliest position in the item, then by earliest position in the document.
    """
    item = _TokenSequence(item_tokens)
    doc = _TokenSequence(doc_tokens)

    def has_no_match(length: int) -> bool:
        return set(item.free_windows(length)[1].tolist()).isdisjoint(
            doc.free_windows(length)[1].tolist()
        )

    tiles = []
    lengths = range(min_match, min(len(item_tokens), len(doc_tokens)) + 1)
    while num_feasible := bisect_left(lengths, True, key=has_no_match):
        tiles += _mark_matches(item, doc, lengths[num_feasible - 1])
        lengths = lengths[: num_feasible - 1]
    return tiles


def _mark_matches(item: _TokenSequence, doc: _TokenSequence, length: int) -> list[Tile]:
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item.free_windows(
        length
    ), doc.free_windows(length)
    is_shared = np.isin(item_hashes, doc_hashes)
    tiles = []
    for item_start, window_hash in zip(
        item_starts[is_shared].tolist(), item_hashes[is_shared]
    ):
        item_span = slice(item_start, item_start + length)
        if item.marked[item_span].any():
            continue
        for doc_start in doc_starts[doc_hashes == window_hash].tolist():
            doc_span = slice(doc_start, doc_start + length)
            if not doc.marked[doc_span].any() and np.array_equal(
                item.tokens[item_span], doc.tokens[doc_span]
            ):
                item.marked[item_span] = doc.marked[doc_span] = True
                tiles.append(Tile(item_start, doc_start, length))
                break
    return tiles
