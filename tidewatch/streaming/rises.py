"""Rising-trend alerts using processing-time timers."""

import math
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.functions.times import micros
from tidewatch.operators.callbacks import KeyContext
from tidewatch.streaming.wall_clock import wall_clock_process

# Each level is (range width in bits, number of key buckets). Positions are unique, so the width bounds a range's
# row count. A second-level range covers a bounded number of first-level ranges and hashes its keys into buckets.
COMPACTION_LEVELS = ((22, 1), (40, 64))


def detect_wall_clock_rising_trends(
    stream: DataFrame,
    key_col: str,
    value_col: str,
    horizon: timedelta = rules.RISE_HORIZON,
    order_col: str = "seq",
) -> DataFrame:
    """Alert when a key's value has not decreased for ``horizon`` of processing time, even if the feed is idle.

    Follows the same rules as ``operators.timers.detect_rising_trends``, but each row is timed at the start of
    its micro-batch. An alert contains ``key_col``, the timer deadline as ``fired_at`` and the position of the
    key's latest row as ``last_seq``. It is emitted in the first micro-batch after the deadline.
    """

    def emit_alert(context: KeyContext, deadline: int) -> None:
        context.emit(deadline, context.state["position"])

    rows = compact_micro_batch(
        stream.select(key_col, order_col, F.col(value_col).cast("double")).toDF(
            "key", "position", "value"
        )
    )
    on_input = partial(follow_values, horizon=horizon)
    alerts = wall_clock_process(
        rows, ["key"], on_input, emit_alert, "fired_at timestamp, last_seq bigint"
    )
    return alerts.withColumnRenamed("key", key_col)


def follow_values(
    context: KeyContext, chunks: Iterable[pd.DataFrame], now: int, horizon: timedelta
) -> None:
    """Cancel the key's timer on any decrease, then set one if the last delta is non-negative and none is pending."""
    rows = pd.concat(chunks).sort_values("position")
    deltas = np.diff(
        rows["value"].to_numpy(),
        prepend=context.state["value"] if context.state else math.nan,
    )
    if (deltas < 0).any():
        context.cancel_timers()
    if deltas[-1] >= 0 and not context.timers:
        context.set_timer(now + micros(horizon))
    context.state = {
        "value": float(rows["value"].iloc[-1]),
        "position": int(rows["position"].iloc[-1]),
    }


def compact_micro_batch(rows: DataFrame) -> DataFrame:
    """Reduce each micro-batch with ``decisive_rows`` to limit skew, even for a hot key whose value only increases."""

    def compact_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(decisive_rows, chunks)

    def compact_range(range_pdf: pd.DataFrame) -> pd.DataFrame:
        return decisive_rows(range_pdf, is_unbroken=True)

    rows = rows.mapInPandas(compact_partition, rows.schema)
    for range_bits, num_buckets in COMPACTION_LEVELS:
        group_cols = F.shiftright("position", range_bits), F.pmod(
            F.xxhash64("key"), F.lit(num_buckets)
        )
        rows = rows.groupBy(*group_cols).applyInPandas(compact_range, rows.schema)
    return rows


def decisive_rows(rows: pd.DataFrame, is_unbroken: bool = False) -> pd.DataFrame:
    """Return the rows in a micro-batch chunk that can affect a timer, ordered by position within each key.

    All rows in a micro-batch share one processing time, so only two things matter: whether the value ever
    decreased, and the delta between the last two rows. Besides those two rows, a key with a decrease keeps
    one decreasing pair. Other keys keep the endpoints of each run of equal values, because other chunks may
    reveal a decrease between them, or just their first row if the chunk is contiguous (``is_unbroken``).
    """
    key_codes, _ = pd.factorize(rows["key"], use_na_sentinel=False)
    sort_idx = np.lexsort((rows["position"].to_numpy(), key_codes))
    keys = key_codes[sort_idx]
    values = rows["value"].to_numpy()[sort_idx]
    # Delta from each row to the next row with the same key; NaN for the key's last row.
    deltas = np.append(np.where(np.diff(keys) == 0, np.diff(values), np.nan), np.nan)

    decrease_idx = np.flatnonzero(deltas < 0)
    decreased_keys, first_idx = np.unique(keys[decrease_idx], return_index=True)
    is_boundary = (
        np.isnan(np.roll(deltas, 1))
        if is_unbroken
        else (deltas != 0) | (np.roll(deltas, 1) != 0)
    )
    keep_mask = ~np.isin(keys, decreased_keys) & is_boundary
    keep_mask[decrease_idx[first_idx]] = keep_mask[decrease_idx[first_idx] + 1] = True
    keep_mask |= np.isnan(deltas) | np.isnan(np.roll(deltas, -1))
    return rows.take(sort_idx[keep_mask])
