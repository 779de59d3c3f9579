"""Skew handling that splits hot keys into slices to parallelize ordered per-key processing.

``Window.partitionBy(key).orderBy(...)`` sends all rows of a key to one task. This module splits any
key with more than one task's share of the rows into contiguous ranges of its sort order. Operators
process each slice independently and then propagate a small summary between slices. Other keys are
not split. Boundary placement only affects load balancing: every row is processed.

A row's slice ID depends only on its own values, so a retried task receives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from tidewatch.settings import MIN_HOT_ROWS, IntSetting

SLICE_COL = "_slice"

# Maximum number of slice boundaries, regardless of input size. This also limits all per-slice
# data that is collected or broadcast.
MAX_BOUNDARIES = 32_768
SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 8

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class SliceBoundary(NamedTuple):
    """The inclusive upper bound of a slice: the key hash and JSON-encoded sort key of its last row."""

    key_hash: int
    point: str


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame with a slice ID (``SLICE_COL``) that is non-decreasing in each key's sort order.

    For a split key, a row's slice ID is the number of boundaries in ``cuts`` that precede it.
    Unsplit keys are in slice 0.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[SliceBoundary, ...] = ()

    @property
    def partition(self) -> tuple[str, ...]:
        """The columns that identify a slice."""
        return (*self.keys, SLICE_COL)

    @property
    def key_hash(self) -> Column:
        return _key_hash(self.keys)

    @property
    def is_cut(self) -> Column:
        """Whether a row's key was split into slices."""
        return self.key_hash.isin(sorted({boundary.key_hash for boundary in self.cuts}))

    @property
    def first_slice(self) -> Column:
        """The ID of the first slice of a row's key."""
        return self._by_key(
            {
                boundary.key_hash: slice_id
                for slice_id, boundary in reversed(list(enumerate(self.cuts)))
            }
        )

    @property
    def last_slice(self) -> Column:
        """The ID of the last slice of a row's key."""
        return self._by_key(
            {
                boundary.key_hash: slice_id
                for slice_id, boundary in enumerate(self.cuts, 1)
            }
        )

    @property
    def is_last(self) -> Column:
        """Whether a row is in its key's last slice."""
        return F.col(SLICE_COL) == self.last_slice

    def within(self) -> WindowSpec:
        """Return an ordered window over the rows of one slice."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def across(self) -> WindowSpec:
        """Return an unordered window over all slices of a key. Only use it with a few rows per slice."""
        # Without keys, partition by an always-true condition to avoid Spark's single-partition warning.
        return Window.partitionBy(*(self.keys or [F.col(SLICE_COL) >= 0]))

    def with_rows(self, rows: DataFrame) -> SlicedFrame:
        """Return a copy with the same slicing over ``rows``, which must be derived from ``self.rows``."""
        return replace(self, rows=rows)

    def unsliced(self) -> DataFrame:
        return self.rows.drop(SLICE_COL)

    def _by_key(self, slice_ids_by_hash: dict[int, int]) -> Column:
        map_entries = ", ".join(
            f"{key_hash}L, {slice_id}"
            for key_hash, slice_id in slice_ids_by_hash.items()
        )
        matched_id = F.try_element_at(
            F.expr(f"cast(map({map_entries}) as map<bigint, int>)"), self.key_hash
        )
        return F.coalesce(matched_id, F.lit(0))


def whole_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SlicedFrame:
    """Assign one slice per key, for data that is already aggregated enough to rule out key skew."""
    return SlicedFrame(rows.withColumn(SLICE_COL, F.lit(0)), tuple(keys), tuple(order))


def slice_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
    smallest: IntSetting = MIN_HOT_ROWS,
    min_tasks: int = 1,
) -> SlicedFrame:
    """Detect hot keys with one lightweight Spark job and assign slice IDs to ``rows``.

    ``order`` must be unique within a key. Without ``keys``, all rows form one sequence. Pass ``like`` to
    sample a similarly distributed DataFrame that is cheaper to compute than ``rows``. Keys with fewer
    rows than ``smallest`` are not split. Slices are sized for the number of shuffle partitions or
    ``min_tasks``, whichever is greater.
    """
    num_tasks = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), min_tasks
    )
    num_slices = min(num_tasks * SLICES_PER_TASK, MAX_BOUNDARIES)
    min_hot_rows = smallest.of(rows)
    samples = _sample_weighted_points(
        rows if like is None else like,
        keys,
        order,
        num_slices * SAMPLES_PER_SLICE,
        min_hot_rows,
    )

    estimated_rows = sum(sample.weight for sample in samples)
    hot_key_threshold = (
        max(estimated_rows * SLICES_PER_TASK / num_slices, min_hot_rows) if keys else 0
    )
    return slice_at_boundaries(
        rows,
        keys,
        order,
        _choose_boundaries(samples, hot_key_threshold, estimated_rows / num_slices),
    )


def slice_at_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: Sequence[SliceBoundary],
) -> SlicedFrame:
    """Assign slice IDs using the given ``boundaries``, which must be sorted."""
    if not boundaries:
        return whole_keys(rows, keys, order)
    sliced = SlicedFrame(rows, tuple(keys), tuple(order), tuple(boundaries))
    return sliced.with_rows(
        _assign_slice_ids(rows, F.when(sliced.is_cut, _point(keys, order)), boundaries)
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def _point(keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(
        _key_hash(keys).alias("_key"),
        *(F.col(name).alias(f"_{i}") for i, name in enumerate(order)),
    )


def _sample_weighted_points(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_samples: int,
    min_hot_rows: int,
) -> list[Row]:
    """Return up to ``max_samples`` sort keys in order, each weighted by the number of rows it represents."""
    # Even the smallest hot key retains a few hundred rows after downsampling.
    downsample_factor = max(1, min_hot_rows // 500)
    return (
        rows.select(
            _point(keys, order).alias("point"), F.xxhash64(*keys, *order).alias("draw")
        )
        .filter(F.col("draw") <= 2**64 // downsample_factor - 2**63 - 1)
        .groupBy(F.pmod("draw", F.lit(max_samples)))
        .agg(
            F.min_by("point", "draw").alias("point"),
            (F.count("*") * downsample_factor).alias("weight"),
        )
        .orderBy("point")
        .limit(max_samples)
        .select(
            F.col("point._key").alias("key_hash"),
            F.to_json("point", _JSON_TIMESTAMP_OPTIONS).alias("json"),
            "weight",
        )
        .collect()
    )


def _choose_boundaries(
    samples: list[Row], hot_key_threshold: float, rows_per_slice: float
) -> list[SliceBoundary]:
    """Choose slice boundaries for keys with more than ``hot_key_threshold`` rows."""
    boundaries = []
    for key_hash, group in groupby(samples, lambda sample: sample.key_hash):
        key_samples = list(group)
        if sum(sample.weight for sample in key_samples) <= hot_key_threshold:
            continue
        slice_weight = 0
        for sample in key_samples[:-1]:
            slice_weight += sample.weight
            if slice_weight >= rows_per_slice:
                boundaries.append(SliceBoundary(key_hash, sample.json))
                slice_weight = 0
    return boundaries


def _assign_slice_ids(
    rows: DataFrame, sort_key: Column, boundaries: Sequence[SliceBoundary]
) -> DataFrame:
    """Set each row's slice ID to the number of ``boundaries`` below its ``sort_key``.

    Uses a binary search over an array literal embedded in the query.
    """
    [(_, sort_key_type)] = rows.select(sort_key).dtypes
    boundary_array = F.from_json(
        F.lit(f"[{','.join(boundary.point for boundary in boundaries)}]"),
        f"array<{sort_key_type}>",
    )
    strides = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    search_key = F.col("_point")

    def advance_search(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride) < search_key, index + stride
        ).otherwise(index)

    slice_id = F.when(search_key.isNull(), 0).otherwise(
        F.aggregate(strides, F.lit(-1), advance_search) + 1
    )
    return (
        rows.withColumn("_point", sort_key.cast(sort_key_type))
        .withColumn(SLICE_COL, slice_id)
        .drop("_point")
    )
