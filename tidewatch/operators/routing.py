"""Operators that route rows to multiple outputs."""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.functions.columns import is_true
from tidewatch.operators.watermarks import WATERMARK_COL, EventTime, assign_watermark
from tidewatch.streaming.carry import NO_STATE, BatchState


class Outputs(NamedTuple):
    """A main output and a side output, each with its own schema."""

    main: DataFrame
    side: DataFrame

    def named(self, side_name: str) -> dict[str, DataFrame]:
        return {rules.MAIN_OUTPUT: self.main, side_name: self.side}


def side_output(
    df: DataFrame, condition: Column, divert: bool = False, **extra_cols: Column
) -> Outputs:
    """Copy rows matching ``condition`` to a side output and add ``extra_cols`` to it.

    If ``divert`` is true, those rows are also removed from the main output.
    """
    return Outputs(
        df.filter(~is_true(condition)) if divert else df,
        df.filter(condition).withColumns(extra_cols),
    )


def route(
    df: DataFrame, routes: Mapping[str, Column], otherwise: str = rules.MAIN_OUTPUT
) -> dict[str, DataFrame]:
    """Send each row to every route whose condition it matches, or to ``otherwise`` if it matches none."""
    if otherwise in routes:
        raise ValueError(
            f"{otherwise!r} names both a route and the output for unrouted rows."
        )
    matches_any = reduce(operator.or_, map(is_true, routes.values()), F.lit(False))
    return {
        otherwise: df.filter(~matches_any),
        **{name: df.filter(condition) for name, condition in routes.items()},
    }


def process_rows(
    df: DataFrame,
    routes: Mapping[str, Column],
    event_time: EventTime = EventTime(),
    carry: BatchState = NO_STATE,
) -> dict[str, DataFrame]:
    """Apply ``route`` with conditions that may reference each row's ``watermark``."""
    watermarked_df = carry.reuse(assign_watermark(df, event_time, carry))
    return {
        name: routed_df.drop(WATERMARK_COL)
        for name, routed_df in route(watermarked_df, routes).items()
    }
