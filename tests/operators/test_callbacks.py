import operator
from datetime import timedelta
from itertools import accumulate
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    TINY_ARROW_BATCHES,
    configured,
    run_micro_batches,
    numbered,
    get_query_plan,
    values,
)
from tidewatch.operators.callbacks import (
    keyed_process,
    rolling_reduce,
    window_apply,
    window_process,
)
from tidewatch.settings import MIN_HOT_ROWS
from tidewatch.streaming.carry import NO_STATE

SECOND = timedelta(seconds=1)


def test_full_history_reducer_is_exact_on_hot_key(spark, any_limits):
    numbers = [2**60, *range(1, 60)]
    df = numbered(
        spark,
        "id string, n bigint",
        [(None, number) for number in numbers] + [("other", 5)],
    )
    with configured(spark, TINY_ARROW_BATCHES):
        reduced_df = rolling_reduce(df, ["id"], "n", lambda acc, x: x - acc)
        assert values(reduced_df, "n", by="seq") == [
            *accumulate(numbers, lambda acc, x: x - acc),
            5,
        ]


def test_decaying_reducer_runs_in_parallel_and_matches_sequential_result(spark):
    def average(acc, x):
        return (acc + x) / 2

    df = spark.range(20_000).select(
        F.col("id").alias("seq"), F.lit("a").alias("key"), F.sin("id").alias("n")
    )
    with configured(spark, {MIN_HOT_ROWS.key: "1"}):
        reduced_df = rolling_reduce(df, ["key"], "n", average)
    assert "MapInArrow" not in get_query_plan(
        reduced_df
    ), "the key was run again in one piece"
    assert values(reduced_df, "n", by="seq") == list(
        accumulate(values(df, "n", by="seq"), average)
    )


def test_associative_reducer_resumes_split_keys_despite_hash_collision(
    spark, tiny_limits
):
    def process_batch(batch_df, carry):
        return rolling_reduce(
            batch_df,
            ["left", "right"],
            "text",
            operator.add,
            carry=carry,
            associative=True,
        )

    # Hashing skips nulls, so both keys get the same slice boundaries and each has some empty slices.
    keys = [(None, "a"), ("a", None)]
    events = [
        (*key, letter) for _ in range(2) for key in keys for letter in ascii_lowercase
    ]
    df = numbered(spark, "left string, right string, text string", events)
    first_batch, second_batch, _ = run_micro_batches(df, [52, 104], process_batch)
    assert values(first_batch, "text", by="seq") == 2 * list(
        accumulate(ascii_lowercase)
    )
    assert (
        values(second_batch, "text", by="seq")
        == 2 * list(accumulate(2 * ascii_lowercase))[26:]
    )


def test_long_state_dependency_merges_only_affected_slices(spark, tiny_limits):
    def last_nonzero(acc, x):
        return x or acc

    numbers = [0 if 300 <= seq < 400 else seq for seq in range(1, 1000)]
    df = numbered(spark, "id string, n int", [("a", number) for number in numbers])
    reduced_df = rolling_reduce(df, ["id"], "n", last_nonzero)
    assert "Union" in get_query_plan(reduced_df), "no cut was given up"
    assert "MapInArrow" not in get_query_plan(
        reduced_df
    ), "the key was run again in one piece"
    assert values(reduced_df, "n", by="seq") == list(accumulate(numbers, last_nonzero))


@pytest.mark.parametrize(
    ("drain", "at_the_end"),
    [
        (False, []),
        (True, [("a", 3000, 3), ("b", 3500, 1), ("b", 4500, 2), ("b", 5500, 3)]),
    ],
)
def test_chained_timers_fire_on_clock_shared_across_keys(spark, drain, at_the_end):
    def on_row(context, row):
        context.state = 0
        context.set_timer(row.arrived_at + 1_000_000)
        context.set_timer(row.arrived_at + 1_000_000)
        context.set_timer(row.arrived_at + 1)
        context.cancel_timer(row.arrived_at + 1)

    def on_timer(context, deadline):
        context.state += 1
        context.emit(deadline, context.state)
        if context.state < 3:
            context.set_timer(deadline + 1_000_000)

    def process_batch(batch_df, carry):
        return keyed_process(
            batch_df,
            ["id"],
            on_row,
            on_timer,
            "at timestamp, ticks int",
            drain=drain,
            carry=carry,
        )

    df = numbered(spark, "id string, arrived_at timestamp", [("a", 0), ("b", 2500)])
    firings_per_batch = [
        values(batch) for batch in run_micro_batches(df, [1, 2], process_batch)
    ]
    assert firings_per_batch == [[], [("a", 1000, 1), ("a", 2000, 2)], at_the_end]
    assert values(process_batch(df, NO_STATE)) == [
        firing for batch in firings_per_batch for firing in batch
    ]


def test_window_apply_receives_key_window_and_all_rows(spark, any_limits):
    def collect_seqs(windows):
        return windows.rows.groupBy(*windows.group).agg(
            F.sort_array(F.collect_list("seq")).alias("seqs")
        )

    df = numbered(
        spark,
        "id string, ts timestamp",
        [("a", time) for time in range(970, 1001)] + [(None, 0)],
    )
    actual = values(window_apply(df, ["id"], SECOND, collect_seqs))
    assert actual == [
        (None, 1000, [32]),
        ("a", 1000, list(range(1, 31))),
        ("a", 2000, [31]),
    ]


def test_window_process_exposes_rows_and_persists_state_across_micro_batches(spark):
    def filter_above_previous_peak(windows):
        peaks = windows.remember(
            windows.rows.groupBy(*windows.group).agg(F.max("n").alias("peak")), ["peak"]
        )
        return windows.rows.join(peaks, windows.group).filter("n > previous_peak")

    def process_batch(batch_df, carry):
        return window_process(
            batch_df, ["id"], SECOND, filter_above_previous_peak, carry=carry
        )

    events = [
        ("a", 0, 5),
        ("a", 1, 7),
        ("a", 9000, 7),
        ("a", 9001, 8),
        ("a", 20_000, 8),
        ("a", 20_001, 9),
    ]
    batches = run_micro_batches(
        numbered(spark, "id string, ts timestamp, n int", events), [3, 6], process_batch
    )
    assert [values(batch, "seq") for batch in batches] == [[], [4], [6]]
