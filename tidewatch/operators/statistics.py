"""Exact robust statistics per group, for groups of any size."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.measures import greatest, total
from tidewatch.functions.numbers import floor_divide
from tidewatch.operators.ordered import with_running_aggregates, with_key_totals
from tidewatch.plans.groups import (
    Columns,
    apply_to_groups,
    broadcast_if_small,
    null_safe_join,
)
from tidewatch.plans.slices import SlicedFrame, slice_hot_keys, whole_keys
from tidewatch.storage import materialize

FREQUENCY_COL = "_times"

# Added to the clipping threshold so that rounding error never removes a value from a constant series.
CLIP_TOLERANCE = 1e-6


def count_frequencies(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> SlicedFrame:
    """Return each key's distinct values in order, with their counts in ``FREQUENCY_COL``.

    Values are pre-aggregated before the shuffle, and keys with very many distinct values are split into slices.
    """
    frequencies_df = df.groupBy(*keys, value_col).agg(F.count("*").alias(FREQUENCY_COL))
    # Only a hot key can have many distinct values, and checking the input for hot keys needs no shuffle.
    if not slice_hot_keys(
        df.withColumn("_row", F.monotonically_increasing_id()), keys, ["_row"]
    ).cuts:
        return whole_keys(frequencies_df, keys, [value_col])
    return slice_hot_keys(materialize(frequencies_df), keys, [value_col])


def with_order_statistics(
    frequencies: SlicedFrame, ranks: Mapping[str, Column]
) -> DataFrame:
    """Add each key's ``cnt`` and its values at ``ranks`` to the output of ``count_frequencies``.

    Values come from the first ordering column. Ranks are 1-based and may reference ``cnt``.
    """
    ranked = with_key_totals(
        with_running_aggregates(frequencies, {"_up_to": total(FREQUENCY_COL)}),
        {"cnt": total(FREQUENCY_COL)},
    )
    rank_bounds = F.col("_up_to") - F.col(FREQUENCY_COL) + 1, F.col("_up_to")
    rank_measures = {
        name: greatest(F.when(rank.between(*rank_bounds), F.col(frequencies.order[0])))
        for name, rank in ranks.items()
    }
    stats_df = with_key_totals(ranked, rank_measures).unsliced().drop("_up_to")
    # When keys are sliced, each step above reads its input twice. Materialize so later steps don't multiply the scans.
    return materialize(stats_df) if frequencies.cuts else stats_df


def median_and_mad(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's ``cnt``, exact ``median`` and median absolute deviation (``mad``)."""

    def with_median(frequencies: SlicedFrame, output_col: str) -> DataFrame:
        middle_ranks = {
            "_lower": floor_divide(F.col("cnt") + 1, 2),
            "_upper": floor_divide(F.col("cnt"), 2) + 1,
        }
        return with_order_statistics(frequencies, middle_ranks).withColumn(
            output_col, F.col("_lower") / 2 + F.col("_upper") / 2
        )

    by_value = count_frequencies(df, keys, value_col)
    deviations_df = with_median(by_value, "median").withColumn(
        "_off", F.abs(F.col(value_col) - F.col("median"))
    )
    by_deviation = (slice_hot_keys if by_value.cuts else whole_keys)(
        deviations_df, keys, ["_off", value_col]
    )
    return (
        with_median(by_deviation, "mad")
        .select(*keys, "cnt", "median", "mad")
        .distinct()
    )


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` standard deviations from their key's mean, until convergence.

    Returns ``kept_cnt``, ``removed_cnt``, the number of ``passes`` that removed outliers, and the ``mean``
    and population ``sd`` of the remaining values. Values are pre-aggregated before the shuffle. Keys whose
    distinct values fit in memory are clipped within one task; larger keys need a Spark job per pass.
    """

    def clip_in_memory(key: tuple, columns: Columns) -> Iterator[tuple]:
        values = columns["_value"]
        frequencies = columns[FREQUENCY_COL]
        passes = 0
        while True:
            kept_count = frequencies.sum()
            mean = values[0] + ((values - values[0]) * frequencies).sum() / kept_count
            stddev = np.sqrt(((values - mean) ** 2 * frequencies).sum() / kept_count)
            is_outlier = np.abs(values - mean) > sigmas * stddev + CLIP_TOLERANCE
            if not is_outlier.any():
                yield kept_count, columns[
                    FREQUENCY_COL
                ].sum() - kept_count, passes, mean, stddev
                return
            values = values[~is_outlier]
            frequencies = frequencies[~is_outlier]
            passes = passes + 1

    if sigmas < 1:
        raise ValueError(
            "Clipping at less than one standard deviation can remove every value."
        )
    frequencies_df = df.groupBy(*keys, F.col(value_col).alias("_value")).agg(
        F.count("*").alias(FREQUENCY_COL)
    )
    return apply_to_groups(
        materialize(frequencies_df),
        keys,
        clip_in_memory,
        "kept_cnt bigint, removed_cnt bigint, passes int, mean double, sd double",
        oversized=lambda oversized_df, _: _clip_distributed(
            materialize(oversized_df), keys, sigmas
        ),
    )


def _clip_distributed(
    frequencies_df: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    """Run ``sigma_clip`` for oversized keys. A key's inliers form a contiguous range, so only its bounds are stored."""
    value = F.col("_value")
    frequency = F.col(FREQUENCY_COL)
    range_aggs = [
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
        F.sum(frequency).alias("kept_cnt"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
    ]
    ranges_df = materialize(
        frequencies_df.groupBy(*keys).agg(
            *range_aggs, F.sum(frequency).alias("_all"), F.lit(0).alias("passes")
        )
    )
    key_count = ranges_df.count()

    def filter_to_range(summary_df: DataFrame) -> DataFrame:
        joined_df = null_safe_join(
            frequencies_df, broadcast_if_small(summary_df, key_count), keys
        )
        return joined_df.filter(value.between(F.col("_low"), F.col("_high")))

    stddev = F.sqrt(F.sum((value - F.col("mean")) ** 2 * frequency) / F.sum(frequency))
    for iteration in count(1):
        stats_df = materialize(
            filter_to_range(ranges_df)
            .groupBy(*ranges_df.columns)
            .agg(stddev.alias("sd"))
        )
        inliers_df = filter_to_range(stats_df).filter(
            F.abs(value - F.col("mean")) <= sigmas * F.col("sd") + CLIP_TOLERANCE
        )
        passes = F.when(F.sum(frequency) < F.max("kept_cnt"), iteration).otherwise(
            F.max("passes")
        )
        ranges_df = materialize(
            inliers_df.groupBy(*keys, "_all").agg(*range_aggs, passes.alias("passes"))
        )
        if ranges_df.filter(F.col("passes") == iteration).isEmpty():
            removed_count = (F.col("_all") - F.col("kept_cnt")).alias("removed_cnt")
            return stats_df.select(
                *keys, "kept_cnt", removed_count, "passes", "mean", "sd"
            )
