import pytest
from pyspark.sql import functions as F

from tests.helpers import run_micro_batches, numbered, values
from tidewatch.functions.measures import row_count, total
from tidewatch.operators.ordered import with_lag_array, with_running_aggregates
from tidewatch.operators.rolling import (
    filter_record_highs,
    rolling_max,
    rolling_sum,
    trailing_median,
)
from tidewatch.operators.runs import split_on_change, runs
from tidewatch.plans.slices import slice_hot_keys


def make_temperature_series(spark, temperatures, key="a"):
    rows = [
        (key, 100 * position, temperature)
        for position, temperature in enumerate(temperatures, 1)
    ]
    return numbered(spark, "id string, ts timestamp, temperature double", rows)


def test_rolling_sum_keeps_first_values_and_does_not_overflow(spark, any_limits):
    df = numbered(
        spark,
        "k int, v int, extra int",
        [(1, 2**31 - 1, 9), (2, 3, 1), (1, 2**31 - 1, 4), (2, -5, 0)],
    )
    sums_df = rolling_sum(df, ["k"], "v", keep_first=["extra"])
    assert values(sums_df, "total", "first_extra", by="seq") == [
        (2**31 - 1, 9),
        (3, 1),
        (2**32 - 2, 9),
        (-2, 1),
    ]


def test_rolling_max_prefers_latest_row_on_tie(spark, any_limits):
    max_df = rolling_max(
        make_temperature_series(spark, [70, 65, 70, 80]),
        ["id"],
        "temperature",
        along=["ts"],
    )
    assert values(max_df, "max_ts", "max_temperature", by="seq") == [
        (100, 70),
        (100, 70),
        (300, 70),
        (400, 80),
    ]


def test_filter_record_highs_excludes_ties(spark):
    highs_df = filter_record_highs(
        make_temperature_series(spark, [70, 65, 70, 80]), ["id"], "temperature"
    )
    assert values(highs_df, "seq", "previous_record") == [(1, None), (4, 70)]


@pytest.mark.parametrize(
    ("inclusive", "expected"), [(True, [1, 3, 7, 15]), (False, [None, 1, 3, 7])]
)
def test_running_aggregates_span_slices(spark, tiny_limits, inclusive, expected):
    sliced = slice_hot_keys(make_temperature_series(spark, [1, 2, 4, 8]), [], ["seq"])
    assert sliced.cuts
    aggregated = with_running_aggregates(
        sliced, {"sum": total("temperature")}, inclusive=inclusive
    )
    assert values(aggregated.rows, "sum", by="seq") == expected


def test_lag_array_spans_slices_and_micro_batches_shorter_than_lag(spark, tiny_limits):
    def step(rows, carry):
        return with_lag_array(
            slice_hot_keys(rows, [], ["seq"]), ["seq"], 3, carry
        ).unsliced()

    batches = run_micro_batches(
        make_temperature_series(spark, [0] * 6), [1, 2, 6], step
    )
    lagged_seqs = [
        seqs for batch in batches for seqs in values(batch, "recent_seq", by="seq")
    ]
    assert lagged_seqs == [
        [None] * 3,
        [1, None, None],
        [2, 1, None],
        [3, 2, 1],
        [4, 3, 2],
        [5, 4, 3],
    ]


def test_trailing_median_averages_middle_values_for_even_count(spark):
    medians_df = trailing_median(
        make_temperature_series(spark, [1, 2, 10, 0]), ["id"], "temperature", 2
    )
    assert values(medians_df, "baseline", by="seq") == [None, None, 1.5, 6]


def test_runs_report_first_last_and_next_rows(spark, any_limits):
    df = make_temperature_series(spark, [1] * 40 + [2] + [1] * 3).unionByName(
        make_temperature_series(spark, [1], key="b").withColumn("seq", F.lit(0))
    )
    runs_df = runs(
        df,
        ["id"],
        ["seq"],
        ["seq", "temperature"],
        split_on_change("temperature"),
        {"cnt": row_count()},
    )
    assert values(runs_df, "id", "first_seq", "last_seq", "next_seq", "cnt") == [
        ("a", 1, 40, 41, 40),
        ("a", 41, 41, 42, 1),
        ("a", 42, 44, None, 3),
        ("b", 0, 0, None, 1),
    ]
