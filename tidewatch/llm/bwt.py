"""Build the Burrows-Wheeler transform and longest common prefix (LCP) array of many short strings, column by column.

This follows Bauer, Cox and Rosone (2013) and its LCP extension by Cox et al. (2016). The strings
are right-aligned, and pass ``j`` inserts each string's suffix of length ``j`` among the sorted
shorter suffixes. Each row represents one suffix and stores its preceding symbol and its LCP with
the previous row. Each pass sequentially reads one file of rows and writes the next.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from tidewatch.llm.staging import resolve_task_file_system

# A symbol is a byte plus one, reserving 0 as the start-of-string sentinel. The input must not contain the byte 0xFF.
START = 0
SYMBOLS = 256
MAX_PREFIX = 254
CHUNK_ROWS = 1 << 17


class SuffixArray(NamedTuple):
    """Sorted suffixes: each one's string index, offset and LCP with the previous suffix, capped at ``MAX_PREFIX``."""

    strings: np.ndarray
    offsets: np.ndarray
    prefixes: np.ndarray


class _Insertions(NamedTuple):
    """The ascending target ``rows`` for the next suffixes of ``strings``, and their LCPs with both neighbours."""

    rows: np.ndarray
    strings: np.ndarray
    above: np.ndarray
    below: np.ndarray


class _Chunk(NamedTuple):
    symbols: np.ndarray
    prefixes: np.ndarray
    is_new: np.ndarray


def suffix_array(
    strings: Sequence[bytes], scratch: str, chunk_rows: int = CHUNK_ROWS
) -> SuffixArray:
    """Sort all suffixes, including empty ones, using temporary files next to ``scratch``. Ties sort by string index."""
    lengths = np.array([len(string) for string in strings])
    padded = b"".join(
        string[::-1].ljust(lengths.max() + 1, b"\xff") for string in strings
    )
    columns = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(len(strings), -1).T
    ) + np.uint8(1)

    string_ids = np.arange(len(strings))
    zero_lcps = np.zeros(len(strings), np.uint8)
    insertions = _Insertions(string_ids, string_ids, zero_lcps, zero_lcps)
    num_rows = 0
    with _temp_directory(scratch) as (fs, folder):
        fs.open_output_stream(f"{folder}/0").close()
        for pass_index, column in enumerate(columns):
            num_rows += len(insertions.rows)
            source, target = f"{folder}/{pass_index}", f"{folder}/{pass_index + 1}"
            with fs.open_input_stream(source) as reader, fs.open_output_stream(
                target
            ) as writer:
                chunks = _insert(
                    reader,
                    writer,
                    num_rows,
                    insertions,
                    column[insertions.strings],
                    chunk_rows,
                )
                insertions = _compute_next_insertions(
                    chunks, insertions.strings, len(strings)
                )
            fs.delete_file(source)
        with fs.open_input_stream(target) as final_reader:
            symbols, lcps = _unpack(np.frombuffer(final_reader.read(), np.uint16))
    return SuffixArray(*_locate(symbols, lengths), lcps)


@contextmanager
def _temp_directory(scratch: str) -> Iterator[tuple[FileSystem, str]]:
    fs, folder = resolve_task_file_system(f"{scratch}-{uuid.uuid4().hex}")
    fs.create_dir(folder)
    try:
        yield fs, folder
    finally:
        fs.delete_dir(folder)


def _pack(symbols: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    return lcps.astype(np.uint16) << 8 | symbols


def _unpack(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return rows.astype(np.uint8), (rows >> 8).astype(np.uint8)


def _insert(
    reader: BinaryIO,
    writer: BinaryIO,
    num_rows: int,
    insertions: _Insertions,
    symbols: np.ndarray,
    chunk_rows: int,
) -> Iterator[_Chunk]:
    """Copy rows from ``reader`` to ``writer``, merging in ``insertions`` and yielding each chunk as it is written."""
    inserted_rows = _pack(symbols, insertions.above)
    for start in range(0, num_rows, chunk_rows):
        stop = min(start + chunk_rows, num_rows)
        in_chunk, preceding = (
            slice(*np.searchsorted(insertions.rows, [start - shift, stop - shift]))
            for shift in (0, 1)
        )
        positions = insertions.rows[in_chunk] - start
        is_new = np.zeros(stop - start, bool)
        is_new[positions] = True

        rows = np.empty(stop - start, np.uint16)
        rows[~is_new] = np.frombuffer(
            reader.read(rows.itemsize * (len(rows) - len(positions))), np.uint16
        )
        rows[positions] = inserted_rows[in_chunk]
        successors = insertions.rows[preceding] + 1 - start
        rows[successors] = _pack(rows[successors] & 0xFF, insertions.below[preceding])
        writer.write(rows)
        yield _Chunk(*_unpack(rows), is_new)


def _compute_next_insertions(
    chunks: Iterable[_Chunk], string_ids: np.ndarray, num_empty_suffixes: int
) -> _Insertions:
    """Compute the next pass's insertions by extending each newly inserted suffix with its preceding symbol.

    Rows with the same symbol keep their relative order (LF mapping), so the target row follows from the symbol's
    rank, and its LCPs from the minimum LCP up to the nearest row with that symbol on either side. Those rows may
    be in other chunks, so the last row for each symbol is carried over to the next chunk.
    """
    symbols, lcp_above, lcp_below = np.zeros((3, len(string_ids)), np.uint8)
    ranks = np.zeros(len(string_ids), np.int64)
    symbol_counts = np.zeros(SYMBOLS, np.int64)
    carryover = _Chunk(symbols[:0], symbols[:0], np.zeros(0, bool))
    pending_indices = ranks[:0]
    num_seen = 0
    for chunk in chunks:
        rows = _Chunk(*map(np.concatenate, zip(carryover, chunk)))
        neighbours = _find_symbol_neighbours(rows)
        indices = np.append(
            pending_indices,
            np.arange(num_seen, num_seen + len(neighbours.rows) - len(pending_indices)),
        )
        new_indices = indices[len(pending_indices) :]
        num_pending = len(pending_indices)
        previous_lcps, next_lcps = _compute_neighbour_lcps(rows.prefixes, neighbours)

        symbol_counts[carryover.symbols] -= 1
        symbols[new_indices] = rows.symbols[neighbours.rows[num_pending:]]
        ranks[new_indices] = (
            symbol_counts[symbols[new_indices]] + neighbours.ranks[num_pending:]
        )
        lcp_above[new_indices], lcp_below[indices] = (
            previous_lcps[num_pending:],
            next_lcps,
        )
        symbol_counts += neighbours.counts

        min_lcps = np.minimum.reduceat(
            rows.prefixes, np.append(0, neighbours.lasts[:-1] + 1)
        )
        carryover = _Chunk(
            rows.symbols[neighbours.lasts], min_lcps, rows.is_new[neighbours.lasts]
        )
        pending_indices = indices[neighbours.next == neighbours.rows]
        num_seen = num_seen + len(new_indices)

    symbol_counts[START] = num_empty_suffixes
    order = np.argsort(symbols, kind="stable")[np.count_nonzero(symbols == START) :]
    positions = (np.cumsum(symbol_counts) - symbol_counts)[symbols] + ranks
    return _Insertions(
        positions[order], string_ids[order], lcp_above[order], lcp_below[order]
    )


class _SymbolNeighbours(NamedTuple):
    """Each new row's symbol rank and nearest rows with the same symbol, or the row itself where there is none."""

    rows: np.ndarray
    ranks: np.ndarray
    previous: np.ndarray
    next: np.ndarray
    # Over all rows in the chunk: each symbol's count, and the rows that hold a symbol's last occurrence.
    counts: np.ndarray
    lasts: np.ndarray


def _find_symbol_neighbours(chunk: _Chunk) -> _SymbolNeighbours:
    order = np.argsort(chunk.symbols, kind="stable")
    starts = np.searchsorted(
        chunk.symbols, np.arange(SYMBOLS, dtype=np.uint8), sorter=order
    )
    stops = np.append(starts[1:], len(order))
    positions = np.flatnonzero(chunk.is_new.take(order))
    positions = positions[np.argsort(order[positions])]
    rows = order[positions]
    first = starts[chunk.symbols[rows]]
    last = stops[chunk.symbols[rows]] - 1
    previous_rows = order[np.maximum(positions - 1, first)]
    next_rows = order[np.minimum(positions + 1, last)]
    last_occurrences = np.sort(order[stops[stops > starts] - 1])
    return _SymbolNeighbours(
        rows,
        positions - first,
        previous_rows,
        next_rows,
        stops - starts,
        last_occurrences,
    )


def _compute_neighbour_lcps(
    lcps: np.ndarray, neighbours: _SymbolNeighbours
) -> np.ndarray:
    """Return each extended suffix's LCP with its ``previous`` and ``next`` neighbour, or 0 if there is none."""
    bounds = np.column_stack([neighbours.previous, neighbours.rows, neighbours.next])
    # Reverse the rows so that the ranges between one row's bounds and the next row's are empty.
    min_lcps = np.minimum.reduceat(
        np.append(lcps, np.uint8(0)), bounds[::-1].ravel() + 1
    ).reshape(-1, 3)[::-1]
    return (np.minimum(min_lcps[:, :2] + 1, MAX_PREFIX) * (np.diff(bounds) > 0)).T


def _locate(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Recover each row's string index and offset by following the LF mapping from every string's empty suffix."""
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
        len(symbols), dtype=np.int32
    )
    string_ids, offsets = np.empty((2, len(symbols)), np.int32)
    rows = active_ids = np.arange(len(lengths))
    for suffix_length in range(lengths.max() + 1):
        string_ids[rows], offsets[rows] = (
            active_ids,
            lengths[active_ids] - suffix_length,
        )
        has_more = lengths[active_ids] > suffix_length
        rows = lf_mapping[rows[has_more]]
        active_ids = active_ids[has_more]
    return string_ids, offsets
