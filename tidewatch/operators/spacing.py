"""Selection chain summaries that let a hot key's slices be processed in parallel.

A chain selects a row, then the first row at least a fixed interval after it, and so on.
A deadline from an earlier slice expires within one interval of this slice's first row. A chain can therefore
enter only at a timestamp in that interval or the first one after it, and is precomputed for each entry point.
"""

from bisect import bisect_left
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class SelectedRow(NamedTuple):
    """A selected row and the number of rows that follow it in its slice."""

    time: int
    position: int
    rows_after: int


class SelectionChains(NamedTuple):
    """A slice's first timestamp, row count and precomputed chains.

    ``ways`` lists entry times in ascending order, each followed by the fields of its chain's last ``SelectedRow``.
    """

    first_time: int
    size: int
    ways: list[list[int]]

    def last_pick(self, deadline: int | None) -> SelectedRow | None:
        """Return the last row selected by the chain resuming at ``deadline``, or ``None`` if it selects none.

        Without a deadline, the chain starts at the slice's first row.
        """
        index = (
            0
            if deadline is None
            else bisect_left(self.ways, deadline, key=itemgetter(0))
        )
        return SelectedRow(*self.ways[index][1:]) if index < len(self.ways) else None


def extend_chains(
    chains: SelectionChains | None,
    times: list[int],
    positions: list[int],
    interval: int,
) -> SelectionChains:
    """Extend ``chains`` with a slice's next batch of rows, which must not be empty."""
    first_time, size, previous_entries = chains or (times[0], 0, [])
    timestamps = np.array(times)
    end_indices = _find_chain_ends(timestamps, interval)
    row_entries = np.column_stack(
        [
            timestamps,
            timestamps[end_indices],
            np.take(positions, end_indices),
            len(timestamps) - 1 - end_indices,
        ]
    )

    entries = np.array(previous_entries, dtype=np.int64).reshape(-1, 4)
    entries[:, 3] += len(timestamps)
    resume_indices = np.searchsorted(timestamps, entries[:, 1] + interval)
    resumes_in_batch = resume_indices < len(timestamps)
    entries[resumes_in_batch, 1:] = row_entries[resume_indices[resumes_in_batch], 1:]

    previous_times = np.append(
        previous_entries[-1][0] if previous_entries else first_time - 1, timestamps[:-1]
    )
    entries = np.vstack(
        [
            entries,
            row_entries[previous_times < np.minimum(timestamps, first_time + interval)],
        ]
    )
    # Deduplicate adjacent entries whose chains end at the same row, keeping the latest.
    has_distinct_end = np.append(np.diff(entries[:, 3]) != 0, True)
    return SelectionChains(
        first_time, size + len(timestamps), entries[has_distinct_end].tolist()
    )


def _find_chain_ends(timestamps: np.ndarray, interval: int) -> np.ndarray:
    """Return the end index of the chain through each row. Uses pointer jumping, doubling the steps on each pass."""
    indices = np.arange(len(timestamps))
    next_indices = np.maximum(
        np.searchsorted(timestamps, timestamps + interval), indices + 1
    )
    end_indices = np.where(next_indices < len(timestamps), next_indices, indices)
    for _ in range(len(timestamps).bit_length()):
        end_indices = end_indices[end_indices]
    return end_indices
