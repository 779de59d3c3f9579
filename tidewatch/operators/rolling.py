"""Per-key rolling aggregations that emit an updated result for every input row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.measures import greatest, least, total
from tidewatch.operators.ordered import (
    with_lag,
    with_lag_array,
    with_running_aggregates,
)
from tidewatch.plans.slices import slice_hot_keys
from tidewatch.streaming.carry import NO_STATE, BatchState


def rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_cols: Sequence[str] = ("seq",),
    keep_first: Sequence[str] = (),
    carry: BatchState = NO_STATE,
) -> DataFrame:
    """Add ``total``, the per-key running sum of ``value_col``, and ``first_<column>`` for each of ``keep_first``."""
    measures = {"total": total(value_col)}
    if keep_first:
        measures["_first"] = least(
            F.struct(*order_cols, F.struct(*keep_first).alias("row"))
        )
    running_df = with_running_aggregates(
        slice_hot_keys(df, keys, order_cols), measures, carry=carry
    ).unsliced()
    return running_df.withColumns(
        {f"first_{name}": F.col("_first.row")[name] for name in keep_first}
    ).drop("_first")


def rolling_max(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_cols: Sequence[str] = ("seq",),
    along: Sequence[str] = (),
    carry: BatchState = NO_STATE,
) -> DataFrame:
    """Add ``max_<column>`` for ``value_col`` and each of ``along``, from the row holding the key's running maximum.

    Ties are resolved in favour of the later row.
    """
    candidate = F.struct(*dict.fromkeys([value_col, *order_cols, *along]))
    running_df = with_running_aggregates(
        slice_hot_keys(df, keys, order_cols),
        {"_best": greatest(candidate)},
        carry=carry,
    ).unsliced()
    return running_df.withColumns(
        {f"max_{name}": F.col("_best")[name] for name in (*along, value_col)}
    ).drop("_best")


def filter_record_highs(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_cols: Sequence[str] = ("seq",),
    carry: BatchState = NO_STATE,
) -> DataFrame:
    """Return rows that set a new maximum ``value_col`` for their key, with the prior maximum as ``previous_record``."""
    sliced = slice_hot_keys(df, keys, order_cols)
    with_previous_max = with_running_aggregates(
        sliced, {"previous_record": greatest(value_col)}, inclusive=False, carry=carry
    )
    previous_max = F.col("previous_record")
    return with_previous_max.unsliced().filter(
        previous_max.isNull() | (F.col(value_col) > previous_max)
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_cols: Sequence[str] = ("seq",),
    carry: BatchState = NO_STATE,
) -> DataFrame:
    """Add ``previous_<column>`` for each of ``columns``: the previous row's value, or null for a key's first row."""
    return with_lag(slice_hot_keys(df, keys, order_cols), columns, carry).unsliced()


def trailing_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count: int,
    order_cols: Sequence[str] = ("seq",),
    carry: BatchState = NO_STATE,
) -> DataFrame:
    """Add ``baseline``: the median ``value_col`` of the key's ``count`` preceding rows, or null if there are fewer."""
    recent_col = f"recent_{value_col}"
    lagged_df = with_lag_array(
        slice_hot_keys(df, keys, order_cols), [value_col], count, carry
    ).unsliced()
    lower = F.col(recent_col)[(count - 1) // 2]
    upper = F.col(recent_col)[count // 2]
    # Nulls sort first, so a non-null first element means no values are missing.
    median = F.when(
        F.col(recent_col)[0].isNotNull(), upper if count % 2 else (lower + upper) / 2
    )
    return (
        lagged_df.withColumn(recent_col, F.sort_array(recent_col))
        .withColumn("baseline", median)
        .drop(recent_col)
    )
