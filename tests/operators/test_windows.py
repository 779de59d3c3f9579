from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import run_micro_batches, numbered, values
from tidewatch.functions.measures import row_count
from tidewatch.operators.runs import sessionize
from tidewatch.operators.transforms import to_celsius
from tidewatch.operators.watermarks import EventTime
from tidewatch.operators.windows import (
    aggregate_closed_sliding_windows,
    emit_closed_window_rows,
    aggregate_closed_windows,
    with_trailing_sums,
    window_average,
)

SECOND = timedelta(seconds=1)


def at(spark, times):
    return numbered(spark, "id string, ts timestamp", [("a", time) for time in times])


def test_windows_are_end_exclusive_and_keyed_by_end_time(spark):
    readings_df = numbered(
        spark,
        "ts timestamp, temperature double",
        [(-1, 41), (0, 32), (999, 212), (1000, 50)],
    )
    averages_df = window_average(to_celsius(readings_df), [], "temperature", SECOND)
    assert values(averages_df) == [(0, 1, 5.0), (1000, 2, 50.0), (2000, 1, 10.0)]


def test_window_is_emitted_once_by_micro_batch_that_closes_it(spark):
    def step(rows, carry):
        return aggregate_closed_windows(
            rows, ["id"], SECOND, {"cnt": row_count()}, carry=carry
        ).main

    batches = run_micro_batches(at(spark, [0, 5998, 500, 5999, 600]), [2, 4, 5], step)
    assert [values(batch, "window_end", "cnt") for batch in batches] == [
        [],
        [(1000, 2)],
        [],
        [(6000, 2)],
    ]


def test_rows_are_buffered_until_window_closes(spark):
    def step(rows, carry):
        return emit_closed_window_rows(rows, SECOND, carry=carry).main

    batches = run_micro_batches(at(spark, [0, 5998, 500, 5999, 600]), [2, 5], step)
    assert [values(batch, "seq") for batch in batches] == [[], [1, 3], [2, 4]]


def test_event_time_column_names_are_configurable(spark):
    df = at(spark, [0, 999, 1]).toDF("position", "id", "seen")
    counts_df, late_df = aggregate_closed_windows(
        df,
        [],
        SECOND,
        {"cnt": row_count()},
        EventTime("seen", "position", timedelta(0)),
    )
    assert values(counts_df) == [(1000, 2)]
    assert values(late_df, "position") == [3]


def test_late_row_is_counted_in_open_sliding_windows(spark):
    counts_df = aggregate_closed_sliding_windows(
        at(spark, [6999, 0]), ["id"], 3 * SECOND, SECOND, {"cnt": row_count()}
    )
    assert values(counts_df, "window_end") == [3000, 7000, 8000, 9000]


def test_window_duration_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="multiple"):
        aggregate_closed_sliding_windows(
            at(spark, [0]), ["id"], 3 * SECOND, 2 * SECOND, {"cnt": row_count()}
        )


def test_session_ends_when_inactivity_equals_gap(spark):
    sessions_df = sessionize(
        at(spark, [1998, 0, 2998, 999, 999]), ["id"], SECOND, {"cnt": row_count()}
    )
    assert values(sessions_df, "start_ts", "end_ts", "cnt") == [
        (0, 1998, 4),
        (2998, 2998, 1),
    ]


def test_trailing_window_includes_ties_and_excludes_start(spark, any_limits):
    counts_df = with_trailing_sums(
        at(spark, [0, 999, 1000, 1000, 2000]), ["id"], SECOND, {"cnt": F.lit(1)}
    )
    assert values(counts_df, "cnt", by="seq") == [1, 2, 3, 3, 1]
