"""As-of joins against a control stream whose values apply to all keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import is_true
from tidewatch.functions.measures import greatest
from tidewatch.functions.times import shift_timestamp
from tidewatch.operators.ordered import with_running_aggregates
from tidewatch.plans.groups import get_last_rows_per_key
from tidewatch.plans.lookup import collect_if_small, lookup_as_of
from tidewatch.plans.slices import slice_hot_keys
from tidewatch.storage import materialize
from tidewatch.streaming.carry import NO_STATE, BatchState


def join_control_as_of(
    df: DataFrame,
    control_df: DataFrame,
    columns: Sequence[str],
    time_col: str = "ts",
    order_col: str = "seq",
    *,
    where: Column | None = None,
    changes: DataFrame | None = None,
    patience: timedelta | None = None,
    carry: BatchState = NO_STATE,
) -> DataFrame:
    """Add ``columns`` from the latest control row at or before each row's ``time_col``, or nulls if there is none.

    In streaming mode, each input must arrive in ``time_col`` order, but either may lag. A row is buffered until
    the control stream passes its timestamp, or until its own stream is ``patience`` ahead of it. Every row
    counts toward its stream's progress, so don't pre-filter the inputs: select the rows to join with
    ``where``, and pass any control rows to use in place of ``control_df`` as ``changes``.
    """
    data_progress = carry.progress(df, time_col).after
    ready_until = carry.progress(control_df, time_col).after
    if patience is not None:
        ready_until = F.greatest(ready_until, shift_timestamp(data_progress, -patience))

    buffer_slot = carry.slot("waiting-rows")
    control_slot = carry.slot("control-rows")
    data_df = buffer_slot.union(
        (df if where is None else df.filter(where)).drop(*columns)
    )
    updates_df = control_slot.union(
        (control_df if changes is None else changes).select(
            *dict.fromkeys([time_col, order_col, *columns])
        )
    )
    if not carry.final:
        is_ready = is_true(F.col(time_col) < ready_until)
        is_past = is_true(F.col(time_col) < data_progress)
        active_update_df = get_last_rows_per_key(
            carry.reuse(updates_df).filter(is_past), [], [time_col, order_col]
        )
        control_slot.keep(updates_df.filter(~is_past).unionByName(active_update_df))
        buffer_slot.keep(data_df.filter(~is_ready))
        data_df = data_df.filter(is_ready)

    latest_values = F.max_by(F.struct(*columns), order_col).alias("_values")
    lookup_df = (
        updates_df.filter(F.col(time_col).isNotNull())
        .groupBy(F.unix_micros(time_col).alias("_at"))
        .agg(latest_values)
    )
    joined_df = _join_control_values(
        data_df.withColumn("_at", F.unix_micros(time_col)), lookup_df, order_col
    )
    return joined_df.select(*data_df.columns, "_values.*")


def _join_control_values(
    df: DataFrame, lookup_df: DataFrame, order_col: str
) -> DataFrame:
    """As-of join ``lookup_df``, which has one row per timestamp. If it is small, ``df`` is not shuffled."""
    lookup_table = collect_if_small(lookup_df)
    if lookup_table is None:
        return _forward_fill(df, materialize(lookup_df), order_col)
    lookup_table = lookup_table.sort_by("_at")
    values = lookup_as_of(
        df.sparkSession,
        F.col("_at"),
        lookup_table["_at"].to_numpy(),
        lookup_table["_values"].combine_chunks(),
    )
    return df.withColumn("_values", values)


def _forward_fill(df: DataFrame, lookup_df: DataFrame, order_col: str) -> DataFrame:
    """Union both sides and forward-fill control values. Work is linear and balanced even with many tied timestamps."""
    updates_df = lookup_df.select(
        "_at",
        F.struct("_at", "_values").alias("_setting"),
        F.lit(False).alias("_is_row"),
    )
    timeline_df = df.withColumn("_is_row", F.lit(True)).unionByName(
        updates_df, allowMissingColumns=True
    )
    filled = with_running_aggregates(
        slice_hot_keys(timeline_df, [], ["_at", "_is_row", order_col]),
        {"_setting": greatest("_setting")},
    )
    return filled.rows.filter("_is_row").withColumn(
        "_values", F.col("_setting._values")
    )
