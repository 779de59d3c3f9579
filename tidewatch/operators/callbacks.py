"""Operators that run user-defined callbacks, for logic that cannot be written as a single column expression.

Python callbacks receive keys as tuples, rows as named tuples and timestamps as epoch microseconds. They
emit tuples matching ``schema``, whose columns follow the key columns in the output. State must be
JSON-serializable. Callbacks must be deterministic and free of side effects, since a task may run
more than once. Select only the required columns first to avoid converting unused ones.
"""

from bisect import insort
from collections import namedtuple
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import accumulate
from operator import eq
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.measures import Measures
from tidewatch.functions.times import END_OF_TIME
from tidewatch.operators.joins import join_control_as_of
from tidewatch.operators.ordered import with_lag
from tidewatch.operators.watermarks import EventTime
from tidewatch.operators.windows import (
    WINDOW_END_COL,
    emit_closed_window_rows,
    aggregate_closed_windows,
    assign_tumbling_window,
)
from tidewatch.plans.arrow import transpose_rows
from tidewatch.plans.folds import (
    STATE_COL,
    Fold,
    FoldResult,
    SliceSummarizer,
    get_emitted_rows,
    get_final_states,
    run_fold,
)
from tidewatch.plans.slices import SLICE_COL, SlicedFrame, slice_hot_keys, whole_keys
from tidewatch.settings import MIN_HOT_ROWS, MIN_SUMMARIZED_ROWS
from tidewatch.streaming.carry import NO_STATE, BatchState


class KeyContext:
    """Per-key callback context, holding the ``key``, a replaceable ``state``, timers and emitted results."""

    def __init__(
        self, key: tuple, state: Any = None, timers: Sequence[int] = ()
    ) -> None:
        self.key = key
        self.state = state
        self.timers = list(timers)
        self.results: list[tuple] = []

    def emit(self, *values: Any) -> None:
        self.results.append(values)

    def set_timer(self, deadline: int) -> None:
        """Register a timer for ``deadline``. A deadline that is registered twice fires only once."""
        if deadline not in self.timers:
            insort(self.timers, deadline)

    def cancel_timer(self, deadline: int) -> None:
        if deadline in self.timers:
            self.timers.remove(deadline)

    def cancel_timers(self) -> None:
        self.timers.clear()

    def fire(self, on_timer: Callable[["KeyContext", int], None], until: int) -> None:
        """Call ``on_timer`` for each timer due at or before ``until``, including any that the callback registers."""
        while self.timers and self.timers[0] <= until:
            on_timer(self, self.timers.pop(0))


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    fold: Fold,
    carry: BatchState = NO_STATE,
    aggregated: bool = False,
) -> DataFrame:
    """Run ``fold`` over each key's rows in order. Hot key detection is skipped for input ``aggregated`` by time."""
    min_rows = MIN_SUMMARIZED_ROWS if fold.shortcut else MIN_HOT_ROWS
    sliced = (
        whole_keys(df, keys, order_cols)
        if aggregated
        else slice_hot_keys(df, keys, order_cols, smallest=min_rows)
    )
    return fold_slices(sliced, fold, carry)


def fold_slices(
    sliced: SlicedFrame, fold: Fold, carry: BatchState = NO_STATE
) -> DataFrame:
    """Run ``fold`` over input that is already sliced. See ``fold_by_key``."""
    slot = carry.slot("fold")
    # A close callback may act on any key, e.g. when a timer fires. Without one, load state only for keys in this batch.
    if not fold.close:
        slot.narrow_to(sliced.rows, sliced.keys)
    seeded_df = slot.union(
        sliced.rows.withColumn(STATE_COL, F.lit(None).cast("string"))
    )
    seeded_df = seeded_df.withColumn(
        SLICE_COL, F.coalesce(SLICE_COL, sliced.first_slice)
    )
    folded_df = carry.reuse_for_keeping(run_fold(sliced.with_rows(seeded_df), fold))
    slot.keep(get_final_states(folded_df, sliced.keys, with_cleared=not fold.close))
    return get_emitted_rows(folded_df)


def rolling_reduce(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    reducer: Callable[[Any, Any], Any],
    order_cols: Sequence[str] = ("seq",),
    carry: BatchState = NO_STATE,
    *,
    associative: bool = False,
    equals: Callable[[Any, Any], bool] = eq,
) -> DataFrame:
    """Return each row's keys and ``order_cols``, with ``value_col`` replaced by ``reducer(accumulator, value)``.

    A key's first value initializes its accumulator. The reducer does not have to be associative or commutative.
    Set ``associative`` if it is, like a sum, so hot keys can be split even though results depend on the full history.
    If the effect of old values decays to rounding error, like in a moving average, pass ``equals`` to compare results.
    """

    def process_batch(key: tuple, acc: Any, batch: dict[str, list]) -> FoldResult:
        reduced = list(accumulate(batch[value_col], reducer, initial=acc))[
            -len(batch[value_col]) :
        ]
        return reduced[-1], [*(batch[name] for name in order_cols), reduced]

    def combine(acc: Any, partial: Any) -> Any:
        return partial if acc is None else reducer(acc, partial)

    def summarize(acc: Any, batch: dict[str, list]) -> Any:
        return combine(acc, reduce(reducer, batch[value_col]))

    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in df.select(*order_cols, value_col).dtypes
    )
    fold = Fold(
        process_batch,
        schema,
        shortcut=SliceSummarizer(summarize, combine) if associative else None,
        agree=equals,
    )
    return fold_by_key(
        df.select(*keys, *order_cols, value_col), keys, order_cols, fold, carry
    )


def keyed_process(
    df: DataFrame,
    keys: Sequence[str],
    on_row: Callable[[KeyContext, Any], None],
    on_timer: Callable[[KeyContext, int], None],
    schema: str,
    time_col: str = "arrived_at",
    order_col: str = "seq",
    *,
    drain: bool = False,
    condensed_from: DataFrame | None = None,
    carry: BatchState = NO_STATE,
) -> DataFrame:
    """Call ``on_row`` for each key's rows, ordered by ``time_col`` and ``order_col``, and ``on_timer`` for due timers.

    A timer fires before any row, of any key, with an equal or later ``time_col``. Time stops advancing at the
    end of the input. With ``drain`` it advances until no timers remain, so timers must not re-register
    indefinitely. If ``df`` is pre-aggregated to a few rows per key and timestamp, pass the original
    input as ``condensed_from``, which is then used to advance time.
    """
    source_df = df if condensed_from is None else condensed_from
    now = END_OF_TIME if drain and carry.final else carry.latest(source_df, time_col)
    row_type = namedtuple("Row", df.drop(*keys).columns, rename=True)

    def process_batch(
        key: tuple, saved_state: Any, batch: dict[str, list]
    ) -> FoldResult:
        context = KeyContext(key, *(saved_state or ()))
        for timestamp, row in zip(batch[time_col], map(row_type, *batch.values())):
            context.fire(on_timer, timestamp)
            on_row(context, row)
        return (context.state, context.timers), transpose_rows(context.results)

    def fire_due_timers(key: tuple, saved_state: Any) -> FoldResult:
        context = KeyContext(key, *saved_state)
        context.fire(on_timer, now)
        return (context.state, context.timers), transpose_rows(context.results)

    fold = Fold(process_batch, schema, fire_due_timers)
    return fold_by_key(
        df,
        keys,
        [time_col, order_col],
        fold,
        carry,
        aggregated=condensed_from is not None,
    )


@dataclass(frozen=True)
class WindowedRows:
    """All ``rows`` of a set of windows, exposed as a DataFrame so that no window has to fit in a single task."""

    rows: DataFrame
    keys: Sequence[str]
    carry: BatchState = NO_STATE

    @property
    def group(self) -> list[str]:
        """The grouping columns that identify a row's key and window."""
        return [*self.keys, WINDOW_END_COL]

    def remember(self, summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Save ``columns`` of each window's summary row in per-key state, adding the prior values as ``previous_*``."""
        return with_lag(
            whole_keys(summary_df, self.keys, [WINDOW_END_COL]), columns, self.carry
        ).unsliced()

    def process(
        self,
        summary_df: DataFrame,
        on_window: Callable[[KeyContext, Any], None],
        schema: str,
    ) -> DataFrame:
        """Call ``on_window(context, summary)`` on each window's summary row in order, keeping state across windows."""
        summary_type = namedtuple(
            "Summary", summary_df.drop(*self.keys).columns, rename=True
        )

        def process_batch(key: tuple, state: Any, batch: dict[str, list]) -> FoldResult:
            context = KeyContext(key, state)
            for summary in map(summary_type, *batch.values()):
                on_window(context, summary)
            return context.state, transpose_rows(context.results)

        return fold_by_key(
            summary_df,
            self.keys,
            [WINDOW_END_COL],
            Fold(process_batch, schema),
            self.carry,
            aggregated=True,
        )


WindowFunction = Callable[[WindowedRows], DataFrame]


def window_apply(
    df: DataFrame,
    keys: Sequence[str],
    size: timedelta,
    window_fn: WindowFunction,
    time_col: str = "ts",
) -> DataFrame:
    """Apply ``window_fn`` to all stored rows of each key and tumbling window, including late rows."""
    return window_fn(WindowedRows(assign_tumbling_window(df, size, time_col), keys))


def window_process(
    df: DataFrame,
    keys: Sequence[str],
    size: timedelta,
    window_fn: WindowFunction,
    event_time: EventTime = EventTime(),
    carry: BatchState = NO_STATE,
    *,
    measures: Measures | None = None,
) -> DataFrame:
    """Apply ``window_fn`` once to the on-time rows of each key and window, when the watermark closes the window.

    With ``measures``, rows are aggregated incrementally and ``window_fn`` receives one row per window.
    """
    if measures:
        return window_fn(
            WindowedRows(
                aggregate_closed_windows(
                    df, keys, size, measures, event_time, carry
                ).main,
                keys,
                carry,
            )
        )
    return window_fn(
        WindowedRows(
            emit_closed_window_rows(df, size, event_time, carry).main, keys, carry
        )
    )


def co_flat_map(
    df: DataFrame,
    control_df: DataFrame,
    on_control: Callable[[DataFrame, BatchState], DataFrame],
    on_rows: Callable[[DataFrame, BatchState], DataFrame],
    state_cols: Sequence[str],
    time_col: str = "arrived_at",
    where: Column | None = None,
    patience: timedelta | None = None,
    carry: BatchState = NO_STATE,
) -> DataFrame:
    """Process a data stream together with a control stream that sets state shared by all keys.

    ``on_control`` returns the control rows that update the state, with the new values in ``state_cols``.
    ``on_rows`` receives the rows matching ``where``, each joined with the state as of its ``time_col``, and
    returns the result. Both operate on DataFrames, so neither input has to pass through a single task.
    In streaming mode, ``patience`` limits how long a row is buffered when the control stream lags.
    """
    changes_df = on_control(control_df, carry)
    joined_df = join_control_as_of(
        df,
        control_df,
        state_cols,
        time_col,
        where=where,
        changes=changes_df,
        patience=patience,
        carry=carry,
    )
    return on_rows(joined_df, carry)
