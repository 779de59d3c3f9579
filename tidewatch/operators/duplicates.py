"""Deduplication operators that keep the first occurrence of each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import is_true
from tidewatch.operators.routing import Outputs, side_output
from tidewatch.plans.groups import get_last_rows_per_key
from tidewatch.streaming.carry import NO_STATE, BatchState, drop_state_rows


def first_deliveries(
    df: DataFrame, order_col: str = "seq", carry: BatchState = NO_STATE
) -> Outputs:
    """Deduplicate a source whose new rows arrive in ``order_col`` order and whose redeliveries are exact copies.

    Rows at or below the high-water mark of earlier micro-batches go to the side output. As long as the
    source preserves its order, all of these are redeliveries.
    """
    slot = carry.slot("first-deliveries")
    if not carry.final:
        slot.raise_to(df, F.col(order_col))
    return side_output(
        df.distinct(),
        is_true(F.col(order_col) <= F.lit(slot.earlier.value)),
        divert=True,
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the first row for each key. Partial aggregation removes duplicates within each task before the shuffle."""
    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    first_values = [
        F.min_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*first_values).select(*df.columns)


def first_per_period(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    order_cols: Sequence[str] = ("seq",),
    carry: BatchState = NO_STATE,
) -> DataFrame:
    """Return the first row per key and period. Periods never recur, so state holds only each key's latest period."""
    slot = carry.slot("first-per-period").narrow_to(df, keys)
    deduped_df = carry.reuse_for_keeping(
        deduplicate(slot.prepend(df), [*keys, period_col], order_cols)
    )
    slot.keep(get_last_rows_per_key(deduped_df, keys, order_cols))
    return drop_state_rows(deduped_df)
