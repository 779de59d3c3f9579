"""Spark column expressions shared by the text operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import ColumnOrName, as_column

ROW_KEY = ("id_hash", "text_hash")


def sanitize_text(text: ColumnOrName) -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(as_column(text)), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def indices(count: Column) -> Column:
    """Return the array ``0, 1, ..., count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def contiguous_span_runs(spans: Column) -> Column:
    """Return the ``first`` and ``last`` span of each run of adjacent or overlapping spans.

    ``spans`` is an array of structs whose first fields are ``start`` and ``stop``. No span may be nested in another.
    """

    def find_runs(sorted_spans: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, index - 1)["stop"]
                < F.get(sorted_spans, index)["start"],
                F.lit(True),
            )

        first_spans = F.filter(sorted_spans, lambda _, index: has_gap_before(index))
        last_spans = F.filter(sorted_spans, lambda _, index: has_gap_before(index + 1))
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: F.struct(first.alias("first"), last.alias("last")),
        )

    return let(F.sort_array(spans), find_runs)


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping ``spans`` into sorted, disjoint ``(start, stop)`` intervals."""

    def make_span(start: Column, stop: Column) -> Column:
        return F.struct(start.alias("start"), stop.alias("stop"))

    # Sorting starts and stops independently preserves the covered ranges and eliminates nested spans.
    unnested = F.zip_with(
        F.sort_array(spans["start"]), F.sort_array(spans["stop"]), make_span
    )
    return F.transform(
        contiguous_span_runs(unnested),
        lambda run: make_span(run["first"]["start"], run["last"]["stop"]),
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the sorted ``spans`` from ``data`` and return the remaining bytes as a string."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(data))
    parts = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(data, start + 1, stop - start).cast("string"),
    )
    return F.array_join(parts, "")


def row_key(docs: DataFrame, id_column: str, text_column: str) -> list[Column]:
    """Return the ``ROW_KEY`` hash columns, which are never null and distinguish rows that differ in ID or text."""
    hashes = F.xxhash64(docs[id_column]), F.xxhash64(docs[text_column])
    return [value.alias(name) for value, name in zip(hashes, ROW_KEY)]


def join_on_row_key(
    docs: DataFrame, join_key: list[Column], results: DataFrame, how: str
) -> DataFrame:
    """Join ``docs``, whose ``row_key`` is ``join_key``, to a materialized table with one row per ``ROW_KEY``."""
    return docs.join(
        results,
        [key_col == results[name] for key_col, name in zip(join_key, ROW_KEY)],
        how,
    )


def select_with_results(
    joined: DataFrame, docs: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Select the ``docs`` columns and ``results`` from ``joined``. Results replace columns with the same name."""
    result_names = {name.lower() for name in results}
    passthrough_cols = [
        docs[f"`{name.replace('`', '``')}`"]
        for name in docs.columns
        if name.lower() not in result_names
    ]
    return joined.select(
        *passthrough_cols, *(result.alias(name) for name, result in results.items())
    )
