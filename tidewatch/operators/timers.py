"""Timers and throttling driven by recorded timestamps, so alerts are reproducible when a log is replayed."""

from bisect import bisect_left
from collections.abc import Sequence
from datetime import timedelta
from itertools import compress, count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.functions.columns import is_true
from tidewatch.functions.times import END_OF_TIME, micros, shift_timestamp
from tidewatch.operators.callbacks import fold_by_key, fold_slices
from tidewatch.operators.ordered import with_lag
from tidewatch.operators.spacing import SelectionChains, extend_chains
from tidewatch.plans.arrow import transpose_rows
from tidewatch.plans.folds import Fold, FoldResult, SliceSummarizer
from tidewatch.plans.slices import SlicedFrame, slice_hot_keys
from tidewatch.storage import materialize
from tidewatch.streaming.carry import NO_STATE, BatchState

# A pending timer's deadline and the position of the row that set it.
Timer = Sequence[int] | None


def throttle(
    df: DataFrame,
    keys: Sequence[str],
    cooldown: timedelta,
    clock: str = "arrived_at",
    order_col: str = "seq",
    carry: BatchState = NO_STATE,
) -> DataFrame:
    """Emit a row only if at least ``cooldown`` has elapsed since the last row emitted for its key.

    Returns the keys, ``clock`` and ``order_col`` of each emitted row, plus ``held_back``: the number of
    rows suppressed since the previous one.

    Each decision depends on the previous one, but hot keys can still be split; see ``spacing``.
    """
    carry.pin(pause=cooldown)
    cooldown_micros = micros(cooldown)

    def process_batch(
        key: tuple, state: list | None, batch: dict[str, list]
    ) -> FoldResult:
        times = batch[clock]
        next_allowed_at, suppressed_count = state or (times[0], 0)
        emitted, start = [], 0
        while (index := bisect_left(times, next_allowed_at, start)) < len(times):
            emitted.append(
                (
                    times[index],
                    batch[order_col][index],
                    suppressed_count + index - start,
                )
            )
            next_allowed_at = times[index] + cooldown_micros
            suppressed_count = 0
            start = index + 1
        return [next_allowed_at, suppressed_count + len(times) - start], transpose_rows(
            emitted
        )

    def summarize(
        chains: SelectionChains | None, batch: dict[str, list]
    ) -> SelectionChains:
        return extend_chains(chains, batch[clock], batch[order_col], cooldown_micros)

    def apply_summary(state: list | None, summary: list) -> list:
        (next_allowed_at, suppressed_count), chains = state or (
            None,
            0,
        ), SelectionChains(*summary)
        last_row = chains.last_pick(next_allowed_at)
        return (
            [last_row.time + cooldown_micros, last_row.rows_after]
            if last_row
            else [next_allowed_at, suppressed_count + chains.size]
        )

    schema = f"`{clock}` timestamp, `{order_col}` bigint, held_back bigint"
    fold = Fold(
        process_batch, schema, shortcut=SliceSummarizer(summarize, apply_summary)
    )
    return fold_by_key(
        df.select(*keys, clock, order_col), keys, [clock, order_col], fold, carry
    )


def detect_rising_trends(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    horizon: timedelta = rules.RISE_HORIZON,
    clock: str = "arrived_at",
    order_col: str = "seq",
    carry: BatchState = NO_STATE,
) -> DataFrame:
    """Emit an alert whenever a key's ``value_col`` has not decreased for ``horizon``.

    A rise (a value at or above the previous one) sets a timer unless one is pending; a decrease
    cancels it. A timer fires before any row at its deadline, and at the latest when the input ends.
    Returns the keys, the deadline as ``fired_at``, and ``set_by_seq``.
    """

    def prune_events(lagged: SlicedFrame) -> DataFrame:
        pruned_df = _select_timer_events(lagged, value_col, horizon)
        # Besides feeding the fold, these rows are read again to summarize hot-key slices and to save streaming state.
        return materialize(pruned_df) if lagged.cuts or not carry.final else pruned_df

    carry.pin(horizon=horizon)
    sliced = slice_hot_keys(
        df.select(*keys, clock, order_col, value_col), keys, [clock, order_col]
    )
    relevant_df = with_lag(sliced, [value_col], carry, prune_events).rows.filter(
        "_decides"
    )
    events_df = relevant_df.select(
        *sliced.partition,
        F.col(clock).alias("at"),
        "falls",
        F.col(order_col).alias("position"),
    )
    now = END_OF_TIME if carry.final else carry.latest(df, clock)
    return fold_slices(
        SlicedFrame(events_df, sliced.keys, ("at", "position"), sliced.cuts),
        _build_timer_fold(horizon, now),
        carry,
    )


def _build_timer_fold(horizon: timedelta, now: int | None) -> Fold:
    """Build a fold that sets a timer on a rise, cancels it on a decrease, and emits timers due by ``now``."""
    horizon_micros = micros(horizon)

    def process_batch(key: tuple, timer: Timer, batch: dict[str, list]) -> FoldResult:
        """Skip from each timer to its deadline or the next decrease, since events in between don't change the state."""
        times, fired, index = batch["at"], [], 0
        for decrease_index in [*compress(count(), batch["falls"]), len(times)]:
            while index < min(decrease_index + 1, len(times)):
                if timer and timer[0] <= times[index]:
                    fired.append(timer)
                    timer = None
                timer = (
                    None
                    if index == decrease_index
                    else timer
                    or (times[index] + horizon_micros, batch["position"][index])
                )
                index = (
                    bisect_left(times, timer[0], index + 1, decrease_index)
                    if timer
                    else index + 1
                )
        return timer, transpose_rows(fired)

    def fire_if_due(key: tuple, timer: Timer) -> FoldResult:
        return (
            (None, transpose_rows([timer]))
            if timer and timer[0] <= now
            else (timer, [])
        )

    def summarize(summary: tuple | None, batch: dict[str, list]) -> tuple:
        """Return whether the slice contains a decrease, and the timer chains for the rises after the last decrease."""
        (has_decrease, chains), start = summary or (False, None), 0
        if True in batch["falls"]:
            has_decrease = True
            chains = None
            start = len(batch["falls"]) - batch["falls"][::-1].index(True)
        rise_times = batch["at"][start:]
        return has_decrease, (
            extend_chains(chains, rise_times, batch["position"][start:], horizon_micros)
            if rise_times
            else None
        )

    def apply_summary(timer: Timer, summary: list) -> Timer:
        has_decrease, chains = summary
        timer = None if has_decrease else timer
        last_row = (
            SelectionChains(*chains).last_pick(timer[0] if timer else None)
            if chains
            else None
        )
        return (
            (last_row.time + horizon_micros, last_row.position) if last_row else timer
        )

    return Fold(
        process_batch,
        "fired_at timestamp, set_by_seq bigint",
        fire_if_due,
        SliceSummarizer(summarize, apply_summary),
    )


def _select_timer_events(
    lagged: SlicedFrame, value_col: str, horizon: timedelta
) -> DataFrame:
    """Filter all slices in parallel down to the rows that the sequential timer logic needs.

    A rise is dropped if the next decrease in its slice cancels it before the deadline, which makes that
    decrease redundant too. Only a slice's first decrease is kept, to cancel a timer from before the slice.
    Among the remaining rises with the same timestamp, only the first can set a timer.

    The selected rows are flagged in ``_decides``. Each slice's last row is also returned.
    """
    clock, order_col = lagged.order
    slice_window = lagged.within()
    is_decrease = F.col("falls")
    flagged_df = (
        lagged.rows.withColumn(
            "falls", F.col(value_col) < F.col(f"previous_{value_col}")
        )
        .withColumn("_fell_at", F.when(is_decrease, F.col(clock)))
        .withColumns(
            {
                "_next_fall": F.expr("lead(_fell_at) IGNORE NULLS").over(slice_window),
                "_falls_so_far": F.count("_fell_at").over(
                    slice_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_ends_slice": F.lead(F.lit(False), default=True).over(slice_window),
            }
        )
    )
    is_cancelled = is_true(F.col("_next_fall") < shift_timestamp(clock, horizon))
    is_first_decrease = is_decrease & (F.col("_falls_so_far") == 1)
    is_sustained_rise = ~is_decrease & ~is_cancelled
    first_rise_position = F.min(F.when(is_sustained_rise, F.col(order_col))).over(
        Window.partitionBy(*lagged.partition, clock)
    )
    return (
        flagged_df.filter(is_first_decrease | is_sustained_rise | F.col("_ends_slice"))
        .withColumn(
            "_decides",
            is_first_decrease
            | (is_sustained_rise & F.col(order_col).eqNullSafe(first_rise_position)),
        )
        .filter(F.col("_decides") | F.col("_ends_slice"))
        .select(*lagged.partition, clock, order_col, value_col, "falls", "_decides")
    )
