"""Per-row watermarks, computed as of each row's arrival.

A row's watermark is the maximum event time of all rows that arrived before it, minus a delay.
Spark's built-in watermark advances once per micro-batch, so which rows count as late depends on timing.
This one advances per row and gives the same result for a live stream, a replay and a table.

The watermark is a step function of arrival order, with at most one step per distinct event time
regardless of row count. The steps are therefore computed first, and rows look them up without being
shuffled. Only when there are too many steps to collect are the rows shuffled, evenly, into arrival order.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.functions.columns import ColumnOrName, as_column, is_true
from tidewatch.functions.measures import greatest
from tidewatch.functions.numbers import floor_to
from tidewatch.functions.times import (
    MILLISECOND,
    gcd_duration,
    instant,
    micros,
    shift_timestamp,
    window_close,
    window_end,
)
from tidewatch.operators.ordered import with_running_aggregates
from tidewatch.plans.lookup import collect_if_small, lookup_as_of
from tidewatch.plans.slices import slice_hot_keys
from tidewatch.storage import materialize
from tidewatch.streaming.carry import NO_STATE, BatchState, ClockProgress

WATERMARK_COL = "watermark"


@dataclass(frozen=True)
class EventTime:
    """Event-time settings: the timestamp column, the unique arrival sequence column and the watermark delay."""

    time: str = "ts"
    order: str = "seq"
    delay: timedelta = rules.WATERMARK_DELAY

    def progress(self, df: DataFrame, carry: BatchState) -> ClockProgress:
        """Return the watermark before the first row of ``df`` and after the last."""
        carry.pin(delay=self.delay)
        return ClockProgress(
            *(
                shift_timestamp(max_time, -self.delay)
                for max_time in carry.progress(df, self.time)
            )
        )


def is_behind(time_col: ColumnOrName = "ts") -> Column:
    """Return whether a row is older than its watermark."""
    return is_true(as_column(time_col) < F.col(WATERMARK_COL))


def is_window_closed(
    end_col: ColumnOrName,
    grace_period: timedelta = timedelta(0),
    watermark: ColumnOrName = WATERMARK_COL,
) -> Column:
    """Return whether ``watermark`` is at least ``grace_period`` past the close of the window ending at ``end_col``."""
    return is_true(
        shift_timestamp(window_close(end_col), grace_period) <= as_column(watermark)
    )


def assign_watermark(
    df: DataFrame, event_time: EventTime = EventTime(), carry: BatchState = NO_STATE
) -> DataFrame:
    """Add each row's ``watermark``, which is null for the first row of the stream."""
    start = event_time.progress(df, carry).before
    position = F.col(event_time.order).cast("long")
    points_df = df.select(
        position.alias("position"), _watermark_micros(event_time).alias("level")
    ).dropna()
    candidates_df = (
        points_df.mapInArrow(_batch_running_max_steps, points_df.schema)
        .groupBy("level")
        .agg(F.min("position").alias("position"))
    )
    candidates = collect_if_small(candidates_df)
    if candidates is None:
        return _assign_watermark_by_shuffle(df, event_time, start)
    return df.withColumn(
        WATERMARK_COL, F.greatest(_lookup_watermark(df, position, candidates), start)
    )


def assign_window_watermark(
    df: DataFrame,
    event_time: EventTime,
    size: timedelta,
    grace_periods: Iterable[timedelta] = (timedelta(0),),
    start: Column | None = None,
) -> DataFrame:
    """Add a coarse ``watermark``, sufficient for ``is_window_closed`` on a row's own window with any of ``grace_periods``.

    It is rounded down to the window's close time plus a grace period, and is null before the earliest such
    threshold. No per-row search is needed: rows join a lookup table holding, for each window of length ``size``,
    the arrival position at which the watermark reached each threshold. ``start`` is the watermark before ``df``.
    """
    grace_periods = sorted(set(grace_periods), reverse=True)
    start = instant(None) if start is None else start
    windowed_df = df.withColumn(
        "_close", F.unix_micros(window_close(window_end(event_time.time, size)))
    )
    tick_micros = micros(MILLISECOND)
    coarse_watermark = (
        floor_to(
            _watermark_micros(event_time) + tick_micros,
            micros(gcd_duration(size, *grace_periods)),
        )
        - tick_micros
    )
    candidates_df = windowed_df.groupBy("_close", coarse_watermark.alias("level")).agg(
        F.min(event_time.order).alias("position")
    )
    candidates = collect_if_small(candidates_df.dropna())
    if candidates is None:
        watermarked_df = _assign_watermark_by_shuffle(windowed_df, event_time, start)
    else:
        watermarked_df = _assign_watermark_by_window(
            windowed_df, event_time, grace_periods, candidates, start
        )
    thresholds = [
        shift_timestamp(F.timestamp_micros("_close"), grace_period)
        for grace_period in grace_periods
    ]
    rounded_watermark = F.coalesce(
        *(
            F.when(F.col(WATERMARK_COL) >= threshold, threshold)
            for threshold in thresholds
        )
    )
    return watermarked_df.select(
        *df.drop(WATERMARK_COL).columns, rounded_watermark.alias(WATERMARK_COL)
    )


def assign_periodic_watermark(
    df: DataFrame, period_end_col: str, event_time: EventTime = EventTime()
) -> DataFrame:
    """Add a ``watermark`` that advances only between periods, based on rows with an earlier ``period_end_col``."""
    period_max_df = df.groupBy(period_end_col).agg(
        F.max(event_time.time).alias(event_time.time)
    )
    position = F.unix_micros(period_end_col)
    candidates = collect_if_small(
        period_max_df.select(
            position.alias("position"), _watermark_micros(event_time).alias("level")
        ).dropna()
    )
    if candidates is not None:
        return df.withColumn(WATERMARK_COL, _lookup_watermark(df, position, candidates))
    period_watermarks_df = _assign_watermark_by_shuffle(
        materialize(period_max_df),
        EventTime(event_time.time, period_end_col, event_time.delay),
        instant(None),
    )
    return df.join(
        period_watermarks_df.select(period_end_col, WATERMARK_COL), period_end_col
    )


def _watermark_micros(event_time: EventTime) -> Column:
    """Return a row's candidate watermark (event time minus delay) in epoch microseconds."""
    return F.unix_micros(event_time.time) - micros(event_time.delay)


def _running_max_steps(
    candidates: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and values of the candidates that raise the running maximum, in ascending order."""
    sorted_candidates = candidates.sort_by("position")
    watermarks, first_indices = np.unique(
        np.maximum.accumulate(sorted_candidates["level"].to_numpy()), return_index=True
    )
    return sorted_candidates["position"].to_numpy()[first_indices], watermarks


def _batch_running_max_steps(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the few candidates that raise their batch's running maximum, as only they can raise the global one."""
    for batch in batches:
        yield pa.record_batch(list(_running_max_steps(batch)), schema=batch.schema)


def _lookup_watermark(df: DataFrame, position: Column, candidates: pa.Table) -> Column:
    positions, watermarks = _running_max_steps(candidates)
    return F.timestamp_micros(
        lookup_as_of(
            df.sparkSession, position, positions, pa.array(watermarks), inclusive=False
        )
    )


def _assign_watermark_by_window(
    df: DataFrame,
    event_time: EventTime,
    grace_periods_desc: list[timedelta],
    candidates: pa.Table,
    start: Column,
) -> DataFrame:
    positions, watermarks = _running_max_steps(candidates)
    positions = np.append(positions, np.iinfo(np.int64).max)
    close_times = np.unique(candidates["_close"])
    crossing_positions, reached_thresholds = {}, []
    for index, grace_micros in enumerate(map(micros, grace_periods_desc)):
        crossing_positions[f"_passed_{index}"] = positions[
            np.searchsorted(watermarks, close_times + grace_micros)
        ]
        reached_thresholds.append(
            F.when(
                F.col(event_time.order) > F.col(f"_passed_{index}"),
                F.col("_close") + grace_micros,
            )
        )
    lookup_df = F.broadcast(
        df.sparkSession.createDataFrame(
            pa.table({"_close": close_times, **crossing_positions})
        )
    )
    watermark = F.greatest(F.timestamp_micros(F.coalesce(*reached_thresholds)), start)
    return df.join(lookup_df, "_close", "left").withColumn(WATERMARK_COL, watermark)


def _assign_watermark_by_shuffle(
    df: DataFrame, event_time: EventTime, start: Column
) -> DataFrame:
    measures = {
        WATERMARK_COL: greatest(F.timestamp_micros(_watermark_micros(event_time)))
    }
    sliced = with_running_aggregates(
        slice_hot_keys(df, [], [event_time.order]), measures, inclusive=False
    )
    return sliced.unsliced().withColumn(WATERMARK_COL, F.greatest(WATERMARK_COL, start))
