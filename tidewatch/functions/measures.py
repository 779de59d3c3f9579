"""Mergeable aggregates that can be computed incrementally across tasks and micro-batches."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Measure:
    """A per-row ``value`` expression, with functions to ``aggregate`` a column and ``combine`` two values.

    Both functions ignore nulls and accept partial aggregates as well as per-row values.
    """

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


Measures = Mapping[str, Measure]


def total(value: ColumnOrName) -> Measure:
    return Measure(
        as_column(value),
        F.sum,
        lambda left, right: F.coalesce(left + right, left, right),
    )


def row_count() -> Measure:
    return total(F.lit(1).cast("long"))


def greatest(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.max, F.greatest)


def least(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.min, F.least)


def aggregate_exprs(measures: Measures) -> list[Column]:
    """Return aggregate expressions that compute ``measures`` from input rows."""
    return [
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    ]


def merge_partial_exprs(measures: Measures) -> list[Column]:
    """Return expressions that merge partial aggregates stored in columns named after ``measures``."""
    return [measure.aggregate(name).alias(name) for name, measure in measures.items()]
