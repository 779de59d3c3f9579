"""A byte-level double-array trie (Aoe, 1989), with search vectorized over all start positions."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

ALPHABET_SIZE = 256
ROOT = 0
EMPTY = -1


class Matches(NamedTuple):
    """Key matches as parallel arrays: ``data[starts[i]:stops[i]]`` is the key for ``values[i]``."""

    starts: np.ndarray
    stops: np.ndarray
    values: np.ndarray


class DoubleArrayTrie(NamedTuple):
    """A trie where the transition to ``child = base[node] + byte`` is valid if ``check[child] == node``."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie using first-fit slot allocation. Keys must be non-empty and values non-negative."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1" * ALPHABET_SIZE)
        queue = deque([(ROOT, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                base[node] = _allocate_base(occupied, list(children))
            for byte, child_keys in children.items():
                check[base[node] + byte] = node
                queue.append((base[node] + byte, depth + 1, child_keys))
        size = len(occupied) + ALPHABET_SIZE
        return cls(
            _to_dense_array(base, size, 0),
            _to_dense_array(check, size, EMPTY),
            _to_dense_array(value, size, EMPTY),
        )

    def matches(self, data: np.ndarray) -> Matches:
        """Find all key occurrences in the byte array ``data``, shortest first."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.full(len(data), ROOT, np.int32)
        results, length = [(starts[:0],) * 3], 0
        while len(starts):
            next_nodes = self.base[nodes] + data.take(starts + length, mode="clip")
            active = np.flatnonzero(
                (self.check[next_nodes] == nodes) & (starts < len(data) - length)
            )
            starts = starts[active]
            nodes = next_nodes[active]
            length = length + 1
            values = self.value[nodes]
            terminal = np.flatnonzero(values != EMPTY)
            results.append(
                (starts[terminal], starts[terminal] + length, values[terminal])
            )
        return Matches(*map(np.concatenate, zip(*results)))


def _allocate_base(occupied: bytearray, labels: list[int]) -> int:
    """Find a base offset with a free slot for every label and reserve those slots. ``labels`` must be ascending."""
    # Earlier free slots are too fragmented to fit nodes with multiple children.
    slot = 0 if len(labels) == 1 else max(0, len(occupied) - 4 * ALPHABET_SIZE)
    if occupied.rfind(1) + 2 * ALPHABET_SIZE > len(occupied):
        occupied.extend(bytes(2 * ALPHABET_SIZE))
    while True:
        slot = occupied.find(0, slot + 1)
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            break
    for label in labels:
        occupied[base + label] = 1
    return base


def _to_dense_array(
    values_by_index: Mapping[int, int], size: int, default: int
) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(values_by_index)] = list(values_by_index.values())
    return array
