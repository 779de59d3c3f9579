"""Resample irregular time series onto a common, regular time grid."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.numbers import floor_to
from tidewatch.functions.times import micros
from tidewatch.operators.ordered import with_lag
from tidewatch.plans.slices import slice_hot_keys


def resample(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    step: timedelta,
    max_gap: timedelta,
    time_col: str = "ts",
    order_col: str = "seq",
) -> DataFrame:
    """Return each key's value at every ``grid_ts`` that is a multiple of ``step``, with an ``interpolated`` flag.

    For duplicate timestamps, the last row by ``order_col`` is used. A grid point takes the value of an exact match,
    or is linearly interpolated between two neighbours less than ``max_gap`` apart. Other grid points are omitted.
    """
    deduped_df = df.groupBy(*keys, time_col).agg(
        F.max_by(value_col, order_col).alias(value_col)
    )
    lagged_df = with_lag(
        slice_hot_keys(deduped_df, keys, [time_col], like=df), [time_col, value_col]
    ).unsliced()

    start = F.unix_micros(f"previous_{time_col}")
    end = F.unix_micros(time_col)
    step_micros = micros(step)
    exclusive_start = F.when(end - start < micros(max_gap), start).otherwise(end - 1)
    first = floor_to(exclusive_start, step_micros) + step_micros
    last = floor_to(end, step_micros)
    grid_df = lagged_df.filter(first <= last).withColumn(
        "_point", F.explode(F.sequence(first, last, F.lit(step_micros)))
    )

    point = F.col("_point")
    weight = (point - start) / (end - start)
    interpolated_value = (1 - weight) * F.col(f"previous_{value_col}") + weight * F.col(
        value_col
    )
    return grid_df.select(
        *keys,
        F.timestamp_micros(point).alias("grid_ts"),
        F.when(point < end, interpolated_value)
        .otherwise(F.col(value_col))
        .alias(value_col),
        (point < end).alias("interpolated"),
    )
