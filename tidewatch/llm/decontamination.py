"""Detect documents contaminated with benchmark test items, even when an item's passages are reordered.

Items are sent to tasks in blocks of bounded size, so the corpus is never shuffled. Each task joins documents
and items on shared seeds (n-grams of ``min_match`` words). Tiles consist of seeds, so seed coverage is an upper
bound: greedy string tiling computes the exact coverage only for pairs whose seeds cover enough of the item.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidewatch.llm.batches import (
    make_list_array,
    map_texts,
    counts_to_offsets,
    ranges,
    run_bounds,
    make_struct_array,
)
from tidewatch.llm.columns import sanitize_text
from tidewatch.llm.hashing import KarpRabin, WordHashes, hash_words
from tidewatch.llm.staging import stage
from tidewatch.llm.tiling import Tile, greedy_string_tiling

FILTER_SLOTS_PER_SEED = 16
_TILES_TYPE = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))


@dataclass(frozen=True)
class Benchmark:
    """Benchmark test ``items`` and the thresholds for matching documents against them.

    A document matches an item if tiles of at least ``min_match`` words cover at least a ``min_coverage`` fraction
    of the item's words. Case and punctuation are ignored. Items and documents with fewer than ``min_match`` words,
    including null and empty ones, never match. Items are deduplicated.
    """

    items: DataFrame
    min_match: int = 4
    min_coverage: float = 0.5
    id_column: str = "item_id"
    text_column: str = "text"
    # Soft limit: a block exceeds it by at most one item. Each block costs one scan of the corpus.
    block_characters: int = 8_000_000


def find_overlaps(
    docs: DataFrame,
    benchmark: Benchmark,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id, ``item_id``, ``coverage`` and ``tiles`` for each matching document-item pair.

    Tile positions are zero-based word offsets. Ids are passed through, so they may be null or duplicated.
    Texts are never truncated and other columns are ignored. The result is empty if either input is empty.
    """
    block_overlaps = (
        stage(docs.select(id_column, F.inline(block.overlaps(docs[text_column]))))
        for block in _iter_item_blocks(benchmark)
    )
    return reduce(DataFrame.union, block_overlaps)


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, text_column: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, preserving duplicate rows."""
    for block_idx, block in enumerate(_iter_item_blocks(benchmark)):
        # Stage between blocks so that a task holds only one block in memory.
        docs = (stage(docs) if block_idx else docs).where(
            F.size(block.overlaps(F.col(text_column))) == 0
        )
    return docs


def mark_contaminated(
    docs: DataFrame, benchmark: Benchmark, text_column: str = "text"
) -> DataFrame:
    """Add a boolean ``contaminated`` column that flags the rows of ``docs`` matching any benchmark item."""
    docs = docs.withColumn("contaminated", F.lit(False))
    for block_idx, block in enumerate(_iter_item_blocks(benchmark)):
        has_match = F.size(block.overlaps(F.col(text_column))) > 0
        docs = (stage(docs) if block_idx else docs).withColumn(
            "contaminated", F.col("contaminated") | has_match
        )
    return docs


class _ItemBlock:
    """Word hashes for one block of benchmark items, with a seed index sorted by hash."""

    def __init__(
        self,
        items: Sequence[Row],
        id_type: DataType,
        min_match: int,
        min_coverage: float,
    ) -> None:
        self._id_type = id_type
        self._min_match = min_match
        self._min_coverage = min_coverage
        self._ids = pa.array([item_id for item_id, _ in items], to_arrow_type(id_type))
        self._words = hash_words(pa.array([text for _, text in items], pa.string()))
        hashes = KarpRabin(self._words.hashes).windows(min_match)
        starts = _filter_in_bounds_starts(np.argsort(hashes), self._words, min_match)
        self._seed_starts = starts
        self._seed_hashes = hashes[starts]
        self._filter = np.zeros(
            1 << (FILTER_SLOTS_PER_SEED * len(starts)).bit_length(), bool
        )
        self._filter[self._slots(self._seed_hashes)] = True

    def overlaps(self, text: Column) -> Column:
        tile_schema = ", ".join(f"{name} int" for name in Tile._fields)
        overlap_schema = f"item_id {self._id_type.simpleString()}, coverage double, tiles array<struct<{tile_schema}>>"
        return map_texts(
            sanitize_text(text), self._overlaps, f"array<struct<{overlap_schema}>>"
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._filter) - 1

    def _overlaps(self, texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        hashes = KarpRabin(words.hashes).windows(self._min_match)
        starts = _filter_in_bounds_starts(
            np.flatnonzero(self._filter[self._slots(hashes)]), words, self._min_match
        )
        seed_indices = np.searchsorted(self._seed_hashes, hashes[starts])
        starts = starts[
            self._seed_hashes.take(seed_indices, mode="clip") == hashes[starts]
        ]
        bounds = np.searchsorted(starts, words.offsets)

        matches = [
            (doc_idx, *overlap)
            for doc_idx in np.flatnonzero(np.diff(bounds)).tolist()
            for overlap in self._tile(
                words.of(doc_idx), hashes[starts[bounds[doc_idx] : bounds[doc_idx + 1]]]
            )
        ]
        doc_indices, item_indices, coverages, tiles = (
            zip(*matches) if matches else ([],) * 4
        )
        overlaps = make_struct_array(
            item_id=self._ids.take(pa.array(item_indices, pa.int64())),
            coverage=pa.array(coverages, pa.float64()),
            tiles=pa.array(tiles, _TILES_TYPE),
        )
        return make_list_array(
            overlaps,
            counts_to_offsets(
                np.bincount(np.array(doc_indices, int), minlength=len(texts))
            ),
        )

    def _tile(
        self, doc_words: np.ndarray, shared_seeds: np.ndarray
    ) -> Iterator[tuple[int, float, list[Tile]]]:
        for item_idx in self._candidates(np.unique(shared_seeds)).tolist():
            item_words = self._words.of(item_idx)
            tiles = greedy_string_tiling(item_words, doc_words, self._min_match)
            coverage = sum(tile.length for tile in tiles) / len(item_words)
            if coverage >= self._min_coverage:
                yield item_idx, coverage, tiles

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of items that would reach ``min_coverage`` if every occurrence of ``seeds`` were tiled."""
        lower, upper = (
            np.searchsorted(self._seed_hashes, seeds, side)
            for side in ("left", "right")
        )
        starts = np.sort(self._seed_starts[ranges(lower, upper - lower)])
        seed_item_indices = np.searchsorted(self._words.offsets, starts, "right") - 1
        run_starts = run_bounds(seed_item_indices)[:-1]
        added_coverage = np.minimum(
            np.diff(starts, prepend=-self._min_match), self._min_match
        )
        item_indices = seed_item_indices[run_starts]
        item_lengths = (
            self._words.offsets[item_indices + 1] - self._words.offsets[item_indices]
        )
        return item_indices[
            np.add.reduceat(added_coverage, run_starts) / item_lengths
            >= self._min_coverage
        ]


def _filter_in_bounds_starts(
    starts: np.ndarray, words: WordHashes, length: int
) -> np.ndarray:
    """Return the ``starts`` whose window of ``length`` words does not cross into the next text."""
    return starts[
        starts + length
        <= words.offsets[np.searchsorted(words.offsets, starts, "right")]
    ]


def _iter_item_blocks(benchmark: Benchmark) -> Iterator[_ItemBlock]:
    """Fetch benchmark items one block at a time. Always yields at least one block, which may be empty."""
    if benchmark.min_match < 1 or not 0 < benchmark.min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1."
        )
    items = benchmark.items.select(
        benchmark.id_column, sanitize_text(benchmark.text_column)
    ).distinct()
    block_args = items.schema[0].dataType, benchmark.min_match, benchmark.min_coverage
    block, char_count = [], 0
    for item in items.toLocalIterator():
        if char_count >= benchmark.block_characters:
            yield _ItemBlock(block, *block_args)
            block, char_count = [], 0
        block.append(item)
        char_count += len(item[1]) + 1
    yield _ItemBlock(block, *block_args)
