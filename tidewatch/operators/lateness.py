"""Late data handling: flag late rows, route them to a side output, or update earlier results.

"Late" has two meanings. A row is *behind* if it is older than its watermark, and its window has
*closed* if the watermark has reached the window's last millisecond. Neither implies the other.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.functions.measures import (
    Measures,
    greatest,
    merge_partial_exprs,
    row_count,
    total,
)
from tidewatch.functions.times import window_close
from tidewatch.operators.ordered import with_running_aggregates
from tidewatch.operators.routing import Outputs, side_output
from tidewatch.operators.watermarks import (
    WATERMARK_COL,
    EventTime,
    assign_watermark,
    assign_window_watermark,
    is_window_closed,
    is_behind,
)
from tidewatch.operators.windows import (
    WINDOW_END_COL,
    aggregate_closed_windows,
    assign_tumbling_window,
)
from tidewatch.plans.slices import slice_hot_keys
from tidewatch.streaming.carry import (
    FROM_STATE_COL,
    NO_STATE,
    BatchState,
    drop_state_rows,
)


def route_late_readings(
    df: DataFrame,
    drop_late: bool = False,
    event_time: EventTime = EventTime(),
    carry: BatchState = NO_STATE,
) -> Outputs:
    """Copy rows behind the watermark to a side output. With ``drop_late``, also remove them from the main output."""
    watermarked_df = assign_watermark(df, event_time, carry)
    if drop_late:
        watermarked_df = carry.reuse(watermarked_df)
    on_time_df, late_df = side_output(
        watermarked_df, is_behind(event_time.time), divert=True
    )
    return Outputs(
        on_time_df.drop(WATERMARK_COL) if drop_late else df, late_df.drop(WATERMARK_COL)
    )


def window_count(
    df: DataFrame,
    keys: Sequence[str],
    size: timedelta = rules.COUNT_WINDOW,
    event_time: EventTime = EventTime(),
    carry: BatchState = NO_STATE,
) -> Outputs:
    """Count rows per key and window, routing rows whose window has already closed to the side output.

    Each result contains ``cnt`` and the highest arrival sequence number among the counted rows.
    """
    measures = {event_time.order: greatest(event_time.order), "cnt": row_count()}
    return aggregate_closed_windows(df, keys, size, measures, event_time, carry)


def aggregate_with_allowed_lateness(
    df: DataFrame,
    keys: Sequence[str],
    size: timedelta = rules.COUNT_WINDOW,
    lateness: timedelta = rules.ALLOWED_LATENESS,
    event_time: EventTime = EventTime(),
    carry: BatchState = NO_STATE,
    *,
    measures: Measures | None = None,
) -> DataFrame:
    """Fire each window when it closes, and again for every late row that arrives within the allowed ``lateness``.

    Each firing contains the keys, ``window_end``, cumulative ``measures``, the row count ``cnt`` and the late
    row count ``late_cnt``. ``late_seq`` is the arrival sequence number of the triggering row, or null for the
    on-time firing. ``fired_at`` is the latest close time of any window that the watermark had reached at
    that point, so sorting by ``fired_at`` and ``late_seq`` gives the firing order.
    """
    carry.pin(window=size, lateness=lateness)
    progress = event_time.progress(df, carry)
    # If the allowed lateness spans later windows, late firings must also be ordered relative to their close times.
    grace_periods = [*(i * size for i in range(lateness // size + 1)), lateness]
    windowed_df = assign_tumbling_window(df, size, event_time.time)
    watermarked_df = assign_window_watermark(
        windowed_df, event_time, size, grace_periods, progress.before
    )
    group_cols = [*keys, WINDOW_END_COL]
    is_late = is_window_closed(WINDOW_END_COL)
    all_measures = {
        "cnt": row_count(),
        "late_cnt": total(is_late.cast("long")),
        **(measures or {}),
    }
    accepted_df = watermarked_df.filter(
        ~is_window_closed(WINDOW_END_COL, lateness)
    ).select(
        *group_cols,
        F.when(is_late, F.col(event_time.order)).alias("late_seq"),
        F.when(is_late, F.col(WATERMARK_COL)).alias("fired_at"),
        *(measure.value.alias(name) for name, measure in all_measures.items()),
    )

    # Merge on-time rows and the aggregates from earlier micro-batches into one row per window.
    slot = carry.slot("lateness")
    partial_measures = {
        name: replace(measure, value=F.col(name))
        for name, measure in all_measures.items()
    }
    partials_df = (
        slot.union(accepted_df)
        .groupBy(*group_cols, "late_seq", "fired_at")
        .agg(*merge_partial_exprs(partial_measures))
    )
    if not carry.final:
        unexpired_df = carry.reuse(partials_df).filter(
            ~is_window_closed(WINDOW_END_COL, lateness, progress.after)
        )
        slot.keep(
            unexpired_df.groupBy(*group_cols).agg(
                *merge_partial_exprs(partial_measures)
            )
        )

    is_late_firing = F.col("late_seq").isNotNull()
    cumulative = with_running_aggregates(
        slice_hot_keys(
            partials_df,
            group_cols,
            ["late_seq"],
            like=accepted_df.filter(is_late_firing),
        ),
        partial_measures,
    )
    is_newly_closed = is_window_closed(
        WINDOW_END_COL, watermark=progress.after
    ) & ~is_window_closed(WINDOW_END_COL, watermark=progress.before)
    firings_df = cumulative.unsliced().filter(is_late_firing | is_newly_closed)
    return firings_df.withColumn(
        "fired_at", F.coalesce("fired_at", window_close(WINDOW_END_COL))
    )


def label_firings(
    firings_df: DataFrame,
    keys: Sequence[str],
    scope: Literal["key", "window"] = "key",
    carry: BatchState = NO_STATE,
) -> DataFrame:
    """Add a ``label`` marking each firing as the first for its key or window (per ``scope``), or as an update."""
    is_first_in_window = F.col("late_seq").isNull() | (F.col("cnt") == 1)
    if scope == "window":
        return firings_df.withColumn("label", _label(is_first_in_window))

    slot = carry.slot("fired-keys").narrow_to(carry.reuse_for_keeping(firings_df), keys)
    combined_df = slot.prepend(firings_df)
    slot.keep(combined_df.select(*keys).distinct())
    # Only a window's first firing can be the first for its key. Partition the rest separately to avoid skew.
    window_spec = Window.partitionBy(
        *keys, F.when(~is_first_in_window, F.col("late_seq"))
    )
    row_num = F.row_number().over(
        window_spec.orderBy(F.desc(FROM_STATE_COL), "fired_at", "late_seq")
    )
    return drop_state_rows(
        combined_df.withColumn("label", _label(is_first_in_window & (row_num == 1)))
    )


def _label(is_first: Column) -> Column:
    return F.when(is_first, rules.FIRST_FIRING).otherwise(rules.LATER_FIRING)
