"""Keyed time windows, aligned to the epoch and identified by their exclusive ``window_end``."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import ColumnOrName, as_column
from tidewatch.functions.measures import (
    Measures,
    merge_partial_exprs,
    aggregate_exprs,
    total,
)
from tidewatch.functions.times import (
    MILLISECOND,
    shift_timestamp,
    window_close,
    window_end,
)
from tidewatch.operators.ordered import with_running_aggregates
from tidewatch.operators.routing import Outputs, side_output
from tidewatch.operators.watermarks import (
    WATERMARK_COL,
    EventTime,
    assign_window_watermark,
    is_window_closed,
)
from tidewatch.plans.slices import slice_hot_keys
from tidewatch.streaming.carry import NO_STATE, BatchState

WINDOW_END_COL = "window_end"
WINDOW_SECONDS_COL = "window_seconds"


def assign_tumbling_window(
    df: DataFrame, size: timedelta, time: str = "ts"
) -> DataFrame:
    """Add the ``window_end`` of the tumbling window of length ``size`` that contains each row."""
    return df.withColumn(WINDOW_END_COL, window_end(time, size))


def window_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    size: timedelta,
    *aggregates: Column,
    time: str = "ts",
) -> DataFrame:
    """Compute ``aggregates`` per key and window over all rows, including late arrivals."""
    return (
        assign_tumbling_window(df, size, time)
        .groupBy(*keys, WINDOW_END_COL)
        .agg(*aggregates)
    )


def window_average(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    size: timedelta,
    time: str = "ts",
    name: str = "average",
) -> DataFrame:
    """Compute the row count (``cnt``) and the mean of ``value_col`` per key and window."""
    return window_aggregate(
        df,
        keys,
        size,
        F.count("*").alias("cnt"),
        F.avg(value_col).alias(name),
        time=time,
    )


def roll_up(
    base_windows_df: DataFrame,
    keys: Sequence[str],
    sizes: Sequence[timedelta],
    *merge_exprs: Column,
) -> DataFrame:
    """Roll up per-window aggregates into windows of each of ``sizes``, identified by ``window_seconds``.

    Each size must be an integer multiple of the window size in ``base_windows_df``.
    """
    close_time = window_close(WINDOW_END_COL)
    parent_windows = [
        F.struct(
            F.lit(int(size.total_seconds())).alias(WINDOW_SECONDS_COL),
            window_end(close_time, size).alias("_end"),
        )
        for size in sizes
    ]
    exploded_df = base_windows_df.select("*", F.inline(F.array(*parent_windows)))
    return exploded_df.groupBy(
        WINDOW_SECONDS_COL, *keys, F.col("_end").alias(WINDOW_END_COL)
    ).agg(*merge_exprs)


def get_top_keys_per_window(
    df: DataFrame,
    keys: Sequence[str],
    rank_by: Sequence[str],
    size: timedelta,
    top_n: int,
    time: str = "ts",
) -> DataFrame:
    """Return the ``top_n`` keys per window, ranked by their maximum ``rank_by`` tuple, along with those columns."""
    key_max_df = window_aggregate(
        df, keys, size, F.max(F.struct(*rank_by)).alias("_peak"), time=time
    )
    ranked_df = key_max_df.withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy(WINDOW_END_COL).orderBy(F.desc("_peak"))
        ),
    )
    return ranked_df.filter(F.col("place") <= top_n).select(
        WINDOW_END_COL, "place", *keys, "_peak.*"
    )


def aggregate_closed_windows(
    df: DataFrame,
    keys: Sequence[str],
    size: timedelta,
    measures: Measures,
    event_time: EventTime = EventTime(),
    carry: BatchState = NO_STATE,
) -> Outputs:
    """Aggregate ``measures`` per key and window, emitting each result once, when the watermark closes the window.

    Rows that arrive after that are excluded and sent to the side output with their ``window_end``.
    """
    carry.pin(window=size)
    progress = event_time.progress(df, carry)
    on_time_df, late_df = _split_late(df, size, event_time, progress.before)
    partials_df = on_time_df.groupBy(*keys, WINDOW_END_COL).agg(
        *aggregate_exprs(measures)
    )
    return Outputs(
        _merge_and_emit_closed_windows(
            partials_df, keys, measures, progress.after, carry
        ),
        late_df,
    )


def aggregate_closed_sliding_windows(
    df: DataFrame,
    keys: Sequence[str],
    size: timedelta,
    slide: timedelta,
    measures: Measures,
    event_time: EventTime = EventTime(),
    carry: BatchState = NO_STATE,
) -> DataFrame:
    """Like ``aggregate_closed_windows``, with a window ending every ``slide``. Rows count only in windows still open.

    Rows that contribute to the same windows are pre-aggregated into panes, which are then exploded per window.
    """
    if size % slide:
        raise ValueError(
            f"The window size, {size}, must be a whole multiple of the slide, {slide}."
        )
    carry.pin(window=size, slide=slide)
    progress = event_time.progress(df, carry)
    offsets = [index * slide for index in range(size // slide)]
    first_window_end = window_end(event_time.time, slide)
    first_open_end = window_end(shift_timestamp(WATERMARK_COL, MILLISECOND), slide)
    panes_df = (
        assign_window_watermark(df, event_time, slide, offsets, progress.before)
        .withColumns(
            {
                "_first": F.greatest(first_window_end, first_open_end),
                "_last": shift_timestamp(first_window_end, size - slide),
            }
        )
        .filter(F.col("_first") <= F.col("_last"))
        .groupBy(*keys, "_first", "_last")
        .agg(*aggregate_exprs(measures))
    )
    window_ends = F.array(*(shift_timestamp("_last", -offset) for offset in offsets))
    exploded_df = panes_df.withColumn(WINDOW_END_COL, F.explode(window_ends)).filter(
        F.col(WINDOW_END_COL) >= F.col("_first")
    )
    partials_df = exploded_df.groupBy(*keys, WINDOW_END_COL).agg(
        *merge_partial_exprs(measures)
    )
    return _merge_and_emit_closed_windows(
        partials_df, keys, measures, progress.after, carry
    )


def emit_closed_window_rows(
    df: DataFrame,
    size: timedelta,
    event_time: EventTime = EventTime(),
    carry: BatchState = NO_STATE,
) -> Outputs:
    """Like ``aggregate_closed_windows``, but buffer the raw rows and emit them when their window closes."""
    carry.pin(window=size)
    progress = event_time.progress(df, carry)
    on_time_df, late_df = _split_late(df, size, event_time, progress.before)
    state_slot = carry.slot("window-rows")
    buffered_df = state_slot.union(on_time_df)
    is_closed = is_window_closed(WINDOW_END_COL, watermark=progress.after)
    state_slot.keep(buffered_df.filter(~is_closed))
    return Outputs(buffered_df.filter(is_closed), late_df)


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    lookback: timedelta,
    sum_cols: dict[str, ColumnOrName],
    time: str = "ts",
    order_col: str = "seq",
) -> DataFrame:
    """Add per-key rolling sums of integer columns over the ``lookback`` ending at each row's time, inclusive.

    Each row is added at its timestamp and subtracted one ``lookback`` later. A running total of these deltas
    has a constant cost per row, whereas a range frame would be quadratic in the number of rows per window.
    """

    def build_event(timestamp: Column, sign: int) -> Column:
        return F.struct(
            timestamp.alias("_at"),
            F.lit(sign == 0).alias("_reads"),
            F.lit(sign).alias("_sign"),
        )

    add_event = build_event(F.col(time), 1)
    read_event = build_event(F.col(time), 0)
    expire_event = build_event(shift_timestamp(time, lookback), -1)
    events_df = df.select("*", F.inline(F.array(add_event, read_event, expire_event)))
    delta_sums = {
        name: total(as_column(value_col) * F.col("_sign"))
        for name, value_col in sum_cols.items()
    }
    read_events_df = df.withColumns({"_at": F.col(time), "_reads": F.lit(True)})
    running_sums = with_running_aggregates(
        slice_hot_keys(
            events_df, keys, ["_at", "_reads", order_col], like=read_events_df
        ),
        delta_sums,
    )
    return running_sums.rows.filter("_reads").select(*df.columns, *sum_cols)


def _split_late(
    df: DataFrame, size: timedelta, event_time: EventTime, start: Column
) -> tuple[DataFrame, DataFrame]:
    watermarked_df = assign_tumbling_window(
        assign_window_watermark(df, event_time, size, start=start),
        size,
        event_time.time,
    )
    on_time_df, late_df = side_output(
        watermarked_df, is_window_closed(WINDOW_END_COL), divert=True
    )
    return on_time_df.drop(WATERMARK_COL), late_df.drop(WATERMARK_COL)


def _merge_and_emit_closed_windows(
    partials_df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    watermark: Column,
    carry: BatchState,
) -> DataFrame:
    """Merge ``partials_df`` into the open-window state and return the windows that ``watermark`` closes."""
    state_slot = carry.slot("window-totals")
    if state_slot.earlier.rows is not None:
        partials_df = (
            state_slot.union(partials_df)
            .groupBy(*keys, WINDOW_END_COL)
            .agg(*merge_partial_exprs(measures))
        )
    if carry.final:
        return partials_df
    totals_df = carry.reuse(partials_df)
    is_closed = is_window_closed(WINDOW_END_COL, watermark=watermark)
    state_slot.keep(totals_df.filter(~is_closed))
    return totals_df.filter(is_closed)
