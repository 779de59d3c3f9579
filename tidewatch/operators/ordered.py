"""Per-key running aggregates and lag functions that stay exact across slices and micro-batches.

These operators take and return a ``SlicedFrame``, so chained calls can share one shuffle and sort.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.measures import Measures, merge_partial_exprs
from tidewatch.plans.groups import null_safe_join, get_last_rows_per_key
from tidewatch.plans.slices import SLICE_COL, SlicedFrame
from tidewatch.streaming.carry import (
    FROM_STATE_COL,
    NO_STATE,
    BatchState,
    drop_state_rows,
)

RowSelector = Callable[[SlicedFrame], DataFrame]


def with_running_aggregates(
    sliced: SlicedFrame,
    measures: Measures,
    *,
    inclusive: bool = True,
    carry: BatchState = NO_STATE,
) -> SlicedFrame:
    """Add a column per measure, aggregated over the key's preceding rows and, if ``inclusive``, the current row."""
    slot = carry.slot("running").narrow_to(sliced.rows, sliced.keys)
    df = slot.prepend(
        sliced.rows.withColumns(
            {name: measure.value for name, measure in measures.items()}
        )
    )
    if not carry.final:
        slot.keep(
            df.groupBy(*sliced.keys, F.lit(0).alias(SLICE_COL)).agg(
                *merge_partial_exprs(measures)
            )
        )

    window_spec = sliced.within().rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    running_df = df.withColumns(
        {
            name: measure.aggregate(name).over(window_spec)
            for name, measure in measures.items()
        }
    )
    if sliced.cuts:
        # One row per slice, so the broadcast size is bounded by the number of split points.
        preceding_df = F.broadcast(
            _aggregate_preceding_slices(sliced.with_rows(df), measures)
        )
        merged_exprs = {
            name: measure.combine(F.col("_inherited")[name], F.col(name))
            for name, measure in measures.items()
        }
        running_df = (
            null_safe_join(running_df, preceding_df, sliced.partition, "left")
            .withColumns(merged_exprs)
            .drop("_inherited")
        )
    return sliced.with_rows(drop_state_rows(running_df))


def with_key_totals(sliced: SlicedFrame, measures: Measures) -> SlicedFrame:
    """Add a column per measure, aggregated over all rows with the same key."""
    df = sliced.rows.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    window_spec = Window.partitionBy(*sliced.partition)
    totals_df = df.withColumns(
        {
            name: measure.aggregate(name).over(window_spec)
            for name, measure in measures.items()
        }
    )
    if not sliced.cuts:
        return sliced.with_rows(totals_df)

    partials_df = (
        df.filter(sliced.is_cut)
        .groupBy(*sliced.partition)
        .agg(*merge_partial_exprs(measures))
    )
    agg_exprs = [
        measure.aggregate(name).over(sliced.across()).alias(name)
        for name, measure in measures.items()
    ]
    # One row per slice, so the broadcast size is bounded by the number of split points.
    key_totals_df = F.broadcast(
        partials_df.select(*sliced.partition, F.struct(*agg_exprs).alias("_of_key"))
    )
    merged_exprs = {
        name: F.coalesce(F.col("_of_key")[name], F.col(name)) for name in measures
    }
    joined_df = null_safe_join(totals_df, key_totals_df, sliced.partition, "left")
    return sliced.with_rows(joined_df.withColumns(merged_exprs).drop("_of_key"))


def with_lag(
    sliced: SlicedFrame,
    columns: Sequence[str],
    carry: BatchState = NO_STATE,
    row_selector: RowSelector | None = None,
) -> SlicedFrame:
    """Add ``previous_<column>`` for each of ``columns``: the previous row's value, or null for a key's first row.

    ``row_selector`` picks the rows to return, which must include the last row of each slice, and persists them
    in streaming mode. Each key's last row is then saved to state from that subset, avoiding a second full sort.
    """
    lag_exprs = {
        f"previous_{name}": F.lag(name).over(sliced.within()) for name in columns
    }
    return _apply_lookback_window(sliced, columns, 1, lag_exprs, carry, row_selector)


def with_lag_array(
    sliced: SlicedFrame,
    columns: Sequence[str],
    count: int,
    carry: BatchState = NO_STATE,
) -> SlicedFrame:
    """Add ``recent_<column>``: an array of the ``count`` preceding values, newest first, padded with nulls."""
    window_spec = sliced.within()
    lag_exprs = {
        f"recent_{name}": F.array(
            *(F.lag(name, offset).over(window_spec) for offset in range(1, count + 1))
        )
        for name in columns
    }
    return _apply_lookback_window(sliced, columns, count, lag_exprs, carry)


def _aggregate_preceding_slices(sliced: SlicedFrame, measures: Measures) -> DataFrame:
    """For each slice of a split key, aggregate ``measures`` over all preceding slices."""
    partials_df = (
        sliced.rows.filter(sliced.is_cut)
        .groupBy(*sliced.partition)
        .agg(*merge_partial_exprs(measures))
    )
    window_spec = (
        sliced.across().orderBy(SLICE_COL).rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_exprs = [
        measure.aggregate(name).over(window_spec).alias(name)
        for name, measure in measures.items()
    ]
    return partials_df.select(
        *sliced.partition, F.struct(*agg_exprs).alias("_inherited")
    )


def _apply_lookback_window(
    sliced: SlicedFrame,
    columns: Sequence[str],
    max_lag: int,
    window_exprs: Mapping[str, Column],
    carry: BatchState,
    row_selector: RowSelector | None = None,
) -> SlicedFrame:
    """Prepend the preceding ``max_lag`` rows to each slice, then add ``window_exprs``, which look back that far."""
    slot = carry.slot("look-back").narrow_to(sliced.rows, sliced.keys)
    df = slot.prepend(sliced.rows)
    lookback_df = df.select(
        *dict.fromkeys([*sliced.partition, *sliced.order, *columns])
    )

    if sliced.cuts:
        tails_df = get_last_rows_per_key(
            lookback_df.filter(sliced.is_cut), sliced.partition, sliced.order, max_lag
        )
        # Copy each row to every slice that starts within the next max_lag rows; there may be several if slices are short.
        target_slices = F.collect_set(SLICE_COL).over(
            sliced.across().orderBy(*sliced.order).rowsBetween(1, max_lag)
        )
        targets_df = tails_df.withColumn(
            SLICE_COL, F.array_remove(target_slices, F.col(SLICE_COL))
        )
        overlap_df = targets_df.withColumn(SLICE_COL, F.explode(SLICE_COL)).withColumn(
            FROM_STATE_COL, F.lit(True)
        )
        df = df.unionByName(overlap_df, allowMissingColumns=True)
    result_df = drop_state_rows(df.withColumns(dict(window_exprs)))

    if row_selector:
        result_df = row_selector(sliced.with_rows(result_df))
        lookback_df = slot.union(result_df.select(*lookback_df.columns))
    if not carry.final:
        slot.keep(
            get_last_rows_per_key(
                lookback_df, sliced.keys, sliced.order, max_lag
            ).withColumn(SLICE_COL, F.lit(0))
        )
    return sliced.with_rows(result_df)
