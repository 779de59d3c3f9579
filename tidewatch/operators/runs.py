"""Aggregation of consecutive rows into runs (gaps and islands): episodes, streaks and sessions."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.measures import (
    Measures,
    greatest,
    least,
    merge_partial_exprs,
    aggregate_exprs,
)
from tidewatch.functions.times import shift_timestamp, window_end
from tidewatch.plans.groups import repartition_if_needed, compute_num_partitions
from tidewatch.plans.slices import SLICE_COL, SlicedFrame, slice_hot_keys

# Returns whether the current row starts a new run. Takes accessors for the previous and current rows,
# each mapping a column name to its value.
RunStartPredicate = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]


def split_on_change(column: str) -> RunStartPredicate:
    """Start a new run whenever ``column`` changes."""
    return lambda previous, current: current(column) != previous(column)


def split_on_decrease(column: str) -> RunStartPredicate:
    """Start a new run whenever ``column`` decreases."""
    return lambda previous, current: current(column) < previous(column)


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    starts_run: RunStartPredicate,
    measures: Measures,
    where: Column | None = None,
) -> DataFrame:
    """Aggregate ``measures`` over each maximal run of a key's rows, returning one row per run matching ``where``.

    Each of ``columns`` yields ``first_<column>`` and ``last_<column>`` from the run's first and last rows,
    and ``next_<column>`` from the following row, if any. ``starts_run`` may reference only ``columns``.
    """
    run_filter = F.lit(True) if where is None else where
    num_partitions = compute_num_partitions(df)
    sliced = slice_hot_keys(df, keys, order, min_tasks=num_partitions)
    repartitioned = sliced.with_rows(
        repartition_if_needed(sliced.rows, sliced.partition, num_partitions)
    )
    runs_df = _aggregate_runs_within_slices(
        repartitioned, columns, starts_run, measures
    )
    if sliced.cuts:
        partial_runs_df = runs_df.withColumn(
            "_at_cut", sliced.is_cut & ((F.col("_run") == 1) | F.col("_ends_slice"))
        )
        candidates_df = partial_runs_df.filter(F.col("_at_cut") | run_filter)
        runs_df = _merge_runs_across_slices(
            sliced.with_rows(candidates_df),
            columns,
            starts_run,
            measures,
            num_partitions,
        )
    boundary_cols = (
        f"{prefix}_{name}" for prefix in ("first", "last", "next") for name in columns
    )
    return runs_df.filter(run_filter).select(*keys, *boundary_cols, *measures)


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Measures,
    time_col: str = "ts",
) -> DataFrame:
    """Return ``start_ts``, ``end_ts`` and ``measures`` per session. Inactivity of ``gap`` or more ends a session.

    A tumbling window of length ``gap`` cannot contain such a gap, so rows are pre-aggregated into those windows.
    A key's remaining row count then depends on how long it was active rather than on its input volume.
    """
    measures = {"start_ts": least(time_col), "end_ts": greatest(time_col), **measures}
    partials_df = df.groupBy(*keys, window_end(time_col, gap).alias("_block")).agg(
        *aggregate_exprs(measures)
    )
    key_window = Window.partitionBy(*keys).orderBy("_block")
    flagged_df = partials_df.withColumn(
        "_resumes",
        F.col("start_ts") >= shift_timestamp(F.lag("end_ts").over(key_window), gap),
    )
    numbered_df = flagged_df.withColumn(
        "_session", F.count_if("_resumes").over(key_window)
    )
    return (
        numbered_df.groupBy(*keys, "_session")
        .agg(*merge_partial_exprs(measures))
        .drop("_session")
    )


def get_gap_boundary_rows(
    df: DataFrame, keys: Sequence[str], gap: timedelta, clock: str, order: str = "seq"
) -> DataFrame:
    """Return the keys, ``clock`` and ``order`` of a subset of rows with the same gaps of at least ``gap`` as ``df``.

    The subset is the first and last row of each window of length ``gap``, pre-aggregated before the shuffle.
    """
    sort_key = F.struct(clock, order)
    boundaries = F.array_distinct(F.array(F.min(sort_key), F.max(sort_key))).alias(
        "_ends"
    )
    return (
        df.groupBy(*keys, window_end(clock, gap))
        .agg(boundaries)
        .select(*keys, F.inline("_ends"))
    )


def _aggregate_runs_within_slices(
    sliced: SlicedFrame,
    columns: Sequence[str],
    starts_run: RunStartPredicate,
    measures: Measures,
) -> DataFrame:
    slice_window = sliced.within()
    position = F.row_number().over(slice_window)
    flagged_df = sliced.rows.withColumns(
        {
            "_position": position,
            "_starts": (position == 1)
            | starts_run(lambda name: F.lag(name).over(slice_window), F.col),
            "_ends_slice": F.lead(SLICE_COL).over(slice_window).isNull(),
            **{f"next_{name}": F.lead(name).over(slice_window) for name in columns},
        }
    )
    numbered_df = flagged_df.withColumn(
        "_run",
        F.count_if("_starts").over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    return numbered_df.groupBy(*sliced.partition, "_run").agg(
        *(F.min_by(name, "_position").alias(f"first_{name}") for name in columns),
        *(F.max_by(name, "_position").alias(f"last_{name}") for name in columns),
        *(
            F.max_by(f"next_{name}", "_position").alias(f"next_{name}")
            for name in columns
        ),
        *aggregate_exprs(measures),
        F.max("_ends_slice").alias("_ends_slice"),
    )


def _merge_runs_across_slices(
    partial_runs: SlicedFrame,
    columns: Sequence[str],
    starts_run: RunStartPredicate,
    measures: Measures,
    num_partitions: int,
) -> DataFrame:
    """Merge runs that span slice boundaries. Only the first and last run of each slice can be merged."""
    # Interior runs are already complete, so each gets its own group, however many a key has.
    interior_run_keys = (
        F.when(~F.col("_at_cut"), F.col(name)) for name in (SLICE_COL, "_run")
    )
    grouped_df = repartition_if_needed(
        partial_runs.rows.withColumn(
            "_group", F.struct(*partial_runs.keys, *interior_run_keys)
        ),
        ["_group"],
        num_partitions,
    )
    group_window = Window.partitionBy("_group").orderBy(SLICE_COL, "_run")
    is_new_run = starts_run(
        lambda name: F.lag(f"last_{name}").over(group_window),
        lambda name: F.col(f"first_{name}"),
    )

    def get_next_value(name: str) -> Column:
        return F.when(
            F.col("_ends_slice"), F.lead(f"first_{name}").over(group_window)
        ).otherwise(F.col(f"next_{name}"))

    flagged_df = grouped_df.withColumns(
        {
            "_position": F.row_number().over(group_window),
            "_starts": (F.col("_run") > 1) | is_new_run,
            **{f"next_{name}": get_next_value(name) for name in columns},
        }
    )
    numbered_df = flagged_df.withColumn(
        "_joined", F.count_if("_starts").over(group_window)
    )
    return numbered_df.groupBy("_group", *partial_runs.keys, "_joined").agg(
        *(
            F.min_by(f"first_{name}", "_position").alias(f"first_{name}")
            for name in columns
        ),
        *(
            F.max_by(f"last_{name}", "_position").alias(f"last_{name}")
            for name in columns
        ),
        *(
            F.max_by(f"next_{name}", "_position").alias(f"next_{name}")
            for name in columns
        ),
        *merge_partial_exprs(measures),
    )
