"""Split texts into overlapping segments so that identical byte windows get the same anchor (Li et al., 2013).

A window's anchor (minimizer) is its lowest-hash substring among those ``slack`` bytes shorter than the window.
Adjacent windows usually share an anchor, and those that do form a segment. Each window is in exactly one segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from tidewatch.llm.batches import (
    flatten_bytes,
    make_list_array,
    map_texts,
    run_bounds,
    make_struct_array,
)
from tidewatch.llm.hashing import KarpRabin

# More slack gives fewer segments but shorter anchors, causing more collisions between unrelated segments.
MAX_SLACK = 144
CHUNK_WINDOWS = 1 << 15
SEGMENT_TYPE = (
    "struct<start int, stop int, size int, anchor_offset int, anchor long, digest long>"
)


class WindowShape(NamedTuple):
    """A window's ``length`` in bytes and its ``slack``, the difference between window and anchor length."""

    length: int
    slack: int

    @classmethod
    def of(cls, length: int) -> WindowShape:
        if length < 1:
            raise ValueError("length must be positive.")
        return cls(length, min(length // 2, MAX_SLACK))

    @property
    def anchor_length(self) -> int:
        return self.length - self.slack

    def tighter(self) -> WindowShape:
        """Return a shape with longer anchors. At zero slack they are whole windows, shared only by equal segments."""
        return self._replace(slack=self.slack // 4)


def extract_segments(data: Column, shape: WindowShape) -> Column:
    """Split binary ``data`` into segments, each with an ``anchor`` hash and a ``digest`` of all ``size`` bytes.

    Consecutive identical segments, as in periodic text, are merged into one that keeps the last ``stop``.
    """
    return map_texts(
        data, lambda texts: _segment_texts(texts, shape), f"array<{SEGMENT_TYPE}>"
    )


def _segment_texts(texts: pa.Array, shape: WindowShape) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    anchors = np.empty(max(len(data) - shape.length + 1, 0), np.uint32)
    for start in range(0, len(anchors), CHUNK_WINDOWS):
        chunk = data[start : start + CHUNK_WINDOWS + shape.length - 1]
        anchors[start : start + CHUNK_WINDOWS] = start + find_anchor_positions(
            chunk, shape
        )

    # Windows starting at or after these limits would cross into the next text.
    limits = np.maximum(offsets[1:] - shape.length + 1, offsets[:-1])
    bounds = np.unique(np.concatenate([run_bounds(anchors), offsets, limits]))
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] < limits[text_indices]
    starts = bounds[:-1][in_bounds]
    stops = bounds[1:][in_bounds] + shape.length - 1
    digests = _compute_digests(data, starts, stops)
    text_starts = offsets[text_indices[in_bounds]]

    runs = run_bounds(text_starts, digests)
    first_indices = runs[:-1]
    last_indices = runs[1:] - 1
    starts = starts[first_indices]
    text_starts = text_starts[first_indices]
    segments = make_struct_array(
        start=(starts - text_starts).astype(np.int32),
        stop=(stops[last_indices] - text_starts).astype(np.int32),
        size=(stops[first_indices] - starts).astype(np.int32),
        anchor_offset=(anchors[starts] - starts).astype(np.int32),
        anchor=_compute_digests(
            data, anchors[starts], anchors[starts] + shape.anchor_length
        ),
        digest=digests[first_indices],
    )
    return make_list_array(segments, np.searchsorted(starts, offsets))


def find_anchor_positions(data: np.ndarray, shape: WindowShape) -> np.ndarray:
    """Find anchors with a doubling sliding minimum. Each key's low 32 bits hold its position, so ties go leftmost."""
    keys = KarpRabin(data).windows(shape.anchor_length) << np.uint64(32)
    keys |= np.arange(len(keys), dtype=np.uint64)
    width = 1
    while step := min(width, shape.slack + 1 - width):
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return keys.astype(np.uint32)


def _compute_digests(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    slices = map(
        data.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    return np.fromiter(map(xxh3_64_intdigest, slices), np.uint64, len(starts)).view(
        np.int64
    )
