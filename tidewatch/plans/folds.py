"""Parallel execution of sequential, stateful per-key Python logic.

Rows are processed in sorted Arrow batches, so memory usage doesn't grow with a key's size.

Each row's result depends on the state accumulated from all earlier rows, which would normally force
a hot key into a single task. Two strategies avoid that, and both match the results of a single pass.

A fold with a ``SliceSummarizer`` first aggregates each slice of a hot key into a small summary. The
summaries determine each slice's initial state, and all slices then run in parallel.

Other folds usually converge: a moving average reaches the same state after enough rows, regardless
of its initial state. Each slice therefore warms up on the rows just before it, and its warm-up state
is validated against the previous slice's final state. On a mismatch, the key is reprocessed without
that boundary. Only a fold that has no summarizer and never converges falls back to one slice per key.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import eq, itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.plans.arrow import (
    OutputBlock,
    build_keyed_schema,
    map_sorted_partitions,
    stretches,
    to_list,
)
from tidewatch.plans.groups import get_last_rows_per_key
from tidewatch.plans.slices import (
    SLICE_COL,
    SlicedFrame,
    slice_at_boundaries,
    whole_keys,
)
from tidewatch.settings import WARM_UP_ROWS
from tidewatch.storage import materialize

STATE_COL = "_state"
WARM_UP_GROWTH_FACTOR = 4

_WARM_UP_COL = "_warm_up"
_IS_LAST_COL = "_is_last"
_SLICE_END_COL = "_end"
_SLICE_END_TYPE = f"struct<{SLICE_COL}: int, {_IS_LAST_COL}: boolean, _assumed: string, {STATE_COL}: string>"

# The updated state and the emitted results, as one sequence per column.
FoldResult = tuple[Any, Sequence[Sequence]]


@dataclass(frozen=True)
class SliceSummarizer:
    """Callbacks that summarize a slice's effect on the state without knowing its initial state.

    ``summarize(summary, rows)`` updates a slice's summary, initially ``None``, with its next rows.
    ``skip(state, summary)`` returns the slice's final state given its initial ``state``.
    Summaries are serialized as JSON.
    """

    summarize: Callable[[Any, dict[str, list]], Any]
    skip: Callable[[Any, Any], Any]


@dataclass(frozen=True)
class Fold:
    """Stateful logic that processes each key's rows in order and emits results matching ``schema``.

    ``advance(key, state, rows)`` receives the key's next rows, as one list per column name.
    ``close(key, state)`` is called after the last available rows. State starts as ``None`` and must be
    JSON-serializable. ``agree`` checks whether a warm-up state is equivalent to the actual state.
    """

    advance: Callable[[tuple, Any, dict[str, list]], FoldResult]
    schema: str
    close: Callable[[tuple, Any], FoldResult] | None = None
    shortcut: SliceSummarizer | None = None
    agree: Callable[[Any, Any], bool] = eq


def run_fold(
    sliced: SlicedFrame, fold: Fold, num_boundaries_to_drop: int = 1
) -> DataFrame:
    """Run ``fold``. Use ``get_emitted_rows`` and ``get_final_states`` to unpack the result.

    The input needs a ``STATE_COL`` column. It is null except on at most one row per key, which has null
    order columns and holds the initial state. Before a retry, ``num_boundaries_to_drop`` boundaries are
    dropped starting at each state mismatch. That number grows with every attempt to keep retries few.
    """
    if not sliced.cuts:
        return _fold_slices(sliced, fold)
    if fold.shortcut:
        return _fold_slices(_with_initial_states(sliced, fold.shortcut), fold)

    folded_df = materialize(_fold_slices(sliced, fold, _get_warm_up_rows(sliced)))
    mismatched_indexes = _find_mismatched_boundaries(sliced, folded_df, fold.agree)
    if not mismatched_indexes:
        return folded_df

    retry_key_hashes = {sliced.cuts[index].key_hash for index in mismatched_indexes}
    retry_boundaries, resume_index = [], 0
    for index, boundary in enumerate(sliced.cuts):
        if index in mismatched_indexes:
            resume_index = index + num_boundaries_to_drop
        if index >= resume_index and boundary.key_hash in retry_key_hashes:
            retry_boundaries.append(boundary)
    needs_retry = sliced.key_hash.isin(sorted(retry_key_hashes))
    resliced = slice_at_boundaries(
        sliced.unsliced().filter(needs_retry),
        sliced.keys,
        sliced.order,
        retry_boundaries,
    )
    return folded_df.filter(~needs_retry).unionByName(
        run_fold(resliced, fold, num_boundaries_to_drop * WARM_UP_GROWTH_FACTOR)
    )


def get_emitted_rows(folded_df: DataFrame) -> DataFrame:
    """Return the rows emitted by the fold, with their key columns."""
    return folded_df.filter(F.col(_SLICE_END_COL).isNull()).drop(_SLICE_END_COL)


def get_final_states(
    folded_df: DataFrame, keys: Iterable[str], with_cleared: bool
) -> DataFrame:
    """Return each key's final ``STATE_COL``, omitting ``None`` states unless ``with_cleared`` is set."""
    states_df = folded_df.filter(F.col(f"{_SLICE_END_COL}.{_IS_LAST_COL}")).select(
        *keys, f"{_SLICE_END_COL}.{STATE_COL}"
    )
    return (
        states_df
        if with_cleared
        else states_df.filter(F.col(STATE_COL) != json.dumps(None))
    )


def _find_mismatched_boundaries(
    sliced: SlicedFrame, folded_df: DataFrame, states_match: Callable[[Any, Any], bool]
) -> set[int]:
    """Return the indexes of boundaries where the states on either side differ or the next slice is missing."""
    slice_ends_df = folded_df.filter(
        sliced.is_cut & F.col(_SLICE_END_COL).isNotNull()
    ).select(*sliced.keys, f"{_SLICE_END_COL}.*")
    window = sliced.across().orderBy(SLICE_COL)
    is_next_missing = ~F.col(_IS_LAST_COL) & F.lead(SLICE_COL).over(window).isNull()
    transitions_df = slice_ends_df.select(
        SLICE_COL, is_next_missing, "_assumed", F.lag(STATE_COL).over(window)
    )
    mismatched_indexes = set()
    # There is one row per slice, so the number of boundaries limits the size of this collect.
    for slice_id, ends_early, *states in transitions_df.collect():
        if not (
            eq(*states) or (all(states) and states_match(*map(json.loads, states)))
        ):
            mismatched_indexes.add(slice_id - 1)
        elif ends_early:
            mismatched_indexes.add(slice_id)
    return mismatched_indexes


def _fold_slices(
    sliced: SlicedFrame, fold: Fold, warm_up_df: DataFrame | None = None
) -> DataFrame:
    """Fold each slice and return its results, plus an end marker row with its warm-up and final states."""
    keys = sliced.keys
    null_result = [[None]] * len(StructType.fromDDL(fold.schema))
    value_cols = [
        name
        for name in sliced.rows.columns
        if name not in (*sliced.partition, STATE_COL)
    ]

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            columns = {name: to_list(batch[name]) for name in value_cols}
            for values, positions in stretches(
                batch, [*keys, SLICE_COL, _IS_LAST_COL, STATE_COL, _WARM_UP_COL]
            ):
                *key, slice_id, is_last, saved_state, is_warm_up = values
                rows = {name: column[positions] for name, column in columns.items()}
                yield (tuple(key), slice_id, is_last), saved_state, is_warm_up, rows

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[OutputBlock]:
        for (key, slice_id, is_last), chunks in groupby(
            iter_chunks(batches), itemgetter(0)
        ):
            state = warm_up_state = None
            for _, saved_state, is_warm_up, rows in chunks:
                state, results = (
                    fold.advance(key, state, rows)
                    if saved_state is None
                    else (json.loads(saved_state), [])
                )
                if is_warm_up:
                    warm_up_state = json.dumps(state)
                else:
                    yield OutputBlock((*key, None), results)
            if is_last and fold.close:
                state, results = fold.close(key, state)
                yield OutputBlock((*key, None), results)
            yield OutputBlock(
                (*key, (slice_id, is_last, warm_up_state, json.dumps(state))),
                null_result,
            )

    flagged_df = sliced.rows.withColumn(_WARM_UP_COL, F.lit(False))
    if warm_up_df is not None:
        flagged_df = flagged_df.unionByName(
            warm_up_df.withColumn(_WARM_UP_COL, F.lit(True))
        )
    flagged_df = flagged_df.withColumn(_IS_LAST_COL, sliced.is_last)
    schema = build_keyed_schema(
        flagged_df, keys, f"{_SLICE_END_COL} {_SLICE_END_TYPE}, {fold.schema}"
    )
    return map_sorted_partitions(
        flagged_df, sliced.partition, sliced.order, process_partition, schema
    )


def _get_warm_up_rows(sliced: SlicedFrame) -> DataFrame:
    """Return the trailing rows of each non-final slice, reassigned to the next slice."""
    non_final_df = sliced.rows.filter(sliced.is_cut & ~sliced.is_last)
    trailing_df = get_last_rows_per_key(
        non_final_df, sliced.partition, sliced.order, WARM_UP_ROWS.of(non_final_df)
    )
    return trailing_df.withColumn(SLICE_COL, F.col(SLICE_COL) + 1)


def _with_initial_states(
    sliced: SlicedFrame, summarizer: SliceSummarizer
) -> SlicedFrame:
    """Replace each split key's saved state with one initial ``STATE_COL`` row per slice."""

    def propagate_state(key: tuple, state: Any, slices: dict[str, list]) -> FoldResult:
        initial_states = []
        for summary in slices["_summary"]:
            initial_states.append(json.dumps(state))
            state = summarizer.skip(state, json.loads(summary))
        return state, [slices["_number"], initial_states]

    def emit_last_slice_state(key: tuple, state: Any) -> FoldResult:
        return None, [[key[-1]], [json.dumps(state)]]

    is_saved_state = sliced.is_cut & F.col(STATE_COL).isNotNull()
    saved_states_df = sliced.rows.filter(is_saved_state).select(*sliced.keys, STATE_COL)
    summaries_df = _summarize_slices(sliced, summarizer).unionByName(
        saved_states_df, allowMissingColumns=True
    )
    by_key = whole_keys(
        summaries_df.withColumn("_last", sliced.last_slice),
        [*sliced.keys, "_last"],
        ["_number"],
    )
    propagated_df = get_emitted_rows(
        _fold_slices(
            by_key,
            Fold(propagate_state, "_number int, _start string", emit_last_slice_state),
        )
    )
    initial_states_df = propagated_df.select(
        *sliced.keys,
        F.col("_number").alias(SLICE_COL),
        F.col("_start").alias(STATE_COL),
    )
    return sliced.with_rows(
        sliced.rows.filter(~is_saved_state).unionByName(
            initial_states_df, allowMissingColumns=True
        )
    )


def _summarize_slices(sliced: SlicedFrame, summarizer: SliceSummarizer) -> DataFrame:
    """Return the ID (``_number``) and ``_summary`` of each non-final slice."""

    def update_summary(key: tuple, summary: Any, rows: dict[str, list]) -> FoldResult:
        return summarizer.summarize(summary, rows), []

    def emit_summary(key: tuple, summary: Any) -> FoldResult:
        return None, [[json.dumps(summary)]]

    hot_key_df = sliced.rows.filter(sliced.is_cut & F.col(STATE_COL).isNull())
    by_slice = whole_keys(
        hot_key_df.withColumnRenamed(SLICE_COL, "_number"),
        [*sliced.keys, "_number"],
        sliced.order,
    )
    summaries_df = get_emitted_rows(
        _fold_slices(by_slice, Fold(update_summary, "_summary string", emit_summary))
    )
    # Filtering out the last slice's input rows instead would make Spark compute every row's slice ID twice.
    return summaries_df.filter(F.col("_number") != sliced.last_slice)
