import random
from contextlib import closing
from datetime import timedelta
from itertools import accumulate

import pytest

from tests.helpers import (
    TINY_ARROW_BATCHES,
    configured,
    run_micro_batches,
    numbered,
    get_query_plan,
    values,
)
from tidewatch.operators.timers import detect_rising_trends, throttle
from tidewatch.streaming.carry import BatchState

SCHEMA = "id string, arrived_at timestamp, temperature double"


def test_timer_fires_unless_value_drops_before_deadline(spark, any_limits):
    series = {
        "fires, is cancelled, fires when level": [
            (0, 10),
            (100, 11),
            (200, 11),
            (600, 12),
            (700, 9),
            (800, 9),
        ],
        "has one reading": [(0, 5)],
        "falls just in time": [(0, 5), (100, 6), (599, 4)],
        "falls at the deadline": [(0, 5), (100, 6), (600, 4)],
    }
    df = numbered(
        spark,
        SCHEMA,
        [(key, *reading) for key, readings in series.items() for reading in readings],
    )
    assert values(
        detect_rising_trends(df, ["id"], "temperature"), "id", "fired_at"
    ) == [
        ("falls at the deadline", 600),
        ("fires, is cancelled, fires when level", 600),
        ("fires, is cancelled, fires when level", 1300),
    ]


def test_pending_timers_fire_or_are_cancelled_in_later_micro_batches(spark):
    def step(rows, carry):
        return detect_rising_trends(rows, ["id"], "temperature", carry=carry)

    readings = [
        ("a", 0, 1),
        ("b", 0, 1),
        ("a", 100, 2),
        ("b", 100, 2),
        ("b", 599, 0),
        ("c", 600, 1),
        ("c", 601, 1),
    ]
    batches = run_micro_batches(numbered(spark, SCHEMA, readings), [4, 7], step)
    assert [values(batch) for batch in batches] == [
        [],
        [("a", 600, 3)],
        [("c", 1101, 7)],
    ]


def test_latest_readings_are_saved_to_state_without_rescanning_input(spark, any_limits):
    df = numbered(
        spark,
        SCHEMA,
        [
            (key, arrived_at, -arrived_at)
            for arrived_at in range(100)
            for key in ("a", None)
        ],
    )
    with closing(BatchState({})) as carry:
        detect_rising_trends(df, ["id"], "temperature", carry=carry)
        state_df = carry.slots["look-back-0"].kept.rows
        assert values(state_df, "id", "seq", "arrived_at", "temperature") == [
            (None, 200, 99, -99),
            ("a", 199, 99, -99),
        ]
        assert "LocalTableScan" in get_query_plan(
            df
        ) and "LocalTableScan" not in get_query_plan(state_df)


def test_latest_reading_without_timer_is_available_to_next_micro_batch(
    spark, any_limits
):
    def step(rows, carry):
        return detect_rising_trends(rows, ["id"], "temperature", carry=carry)

    initial_rows = [
        (None, 0, 9),
        (None, 1, 8),
        (None, 2, 1),
        ("lone", 3, 1),
        ("blank", 4, 1),
        ("blank", 5, None),
    ]
    initial_rows += [("twice", 6, 1), ("untimed", 7, 1)]
    final_rows = [(key, 1000, 2) for key in (None, "lone", "blank", "twice", "untimed")]
    df = numbered(spark, SCHEMA, [*initial_rows, ("untimed", None, 9), *final_rows])
    batches = run_micro_batches(df.union(df.filter("id = 'twice'")), [8, 9, 14], step)
    assert [values(batch) for batch in batches] == [
        [],
        [],
        [("twice", 506, 7)],
        [
            (None, 1500, 10),
            ("lone", 1500, 11),
            ("twice", 1500, 13),
            ("untimed", 1500, 14),
        ],
    ]


def test_suppressed_rows_do_not_extend_throttle_interval(spark, any_limits):
    df = numbered(
        spark,
        "id string, arrived_at timestamp",
        [("a", ts) for ts in (0, 0, 999, 1000, 1000, 1500, 2400)],
    )
    emitted_df = throttle(df, ["id"], timedelta(seconds=1))
    assert values(emitted_df, "seq", "arrived_at", "held_back") == [
        (1, 0, 0),
        (4, 1000, 2),
        (7, 2400, 2),
    ]


def make_skewed_readings():
    """Generate mostly constant readings for a hot key and a rare null key, with tied timestamps and long gaps."""
    rng = random.Random(5)
    times = accumulate(rng.choices([0, 1, 3, 90], [8, 8, 4, 0.2], k=900))
    return [
        (
            rng.choice(["hot"] * 30 + [None]),
            arrived_at,
            rng.choice([20.0] * 70 + [19.0]),
        )
        for arrived_at in times
    ]


def run_two_micro_batches(spark, readings, step, *columns):
    with configured(spark, TINY_ARROW_BATCHES):
        batches = run_micro_batches(
            numbered(spark, SCHEMA, readings), [400, len(readings)], step
        )
    return sorted(row for batch in batches for row in values(batch, *columns))


@pytest.mark.parametrize("pause", [4, 70])
def test_throttle_on_sliced_hot_key_matches_sequential_scan(spark, tiny_limits, pause):
    def step(rows, carry):
        return throttle(rows, ["id"], timedelta(milliseconds=pause), carry=carry)

    readings = make_skewed_readings()
    last_emitted_at = {}
    suppressed_counts = {}
    expected = []
    for seq, (key, arrived_at, _) in enumerate(readings, 1):
        if key in last_emitted_at and arrived_at < last_emitted_at[key] + pause:
            suppressed_counts[key] += 1
        else:
            expected.append((seq, suppressed_counts.get(key, 0)))
            last_emitted_at[key], suppressed_counts[key] = arrived_at, 0
    assert run_two_micro_batches(spark, readings, step, "seq", "held_back") == expected


@pytest.mark.parametrize("horizon", [4, 70])
def test_timers_on_sliced_hot_key_match_sequential_scan(spark, tiny_limits, horizon):
    def step(rows, carry):
        return detect_rising_trends(
            rows, ["id"], "temperature", timedelta(milliseconds=horizon), carry=carry
        )

    readings = make_skewed_readings()
    last_temperatures = {}
    timers = {}
    expected = []
    for seq, (key, arrived_at, temperature) in enumerate(readings, 1):
        if key in timers and timers[key][1] <= arrived_at:
            expected.append(timers.pop(key))
        if key in last_temperatures and temperature >= last_temperatures[key]:
            timers.setdefault(key, (seq, arrived_at + horizon))
        else:
            timers.pop(key, None)
        last_temperatures[key] = temperature
    expected.extend(timers.values())
    assert run_two_micro_batches(
        spark, readings, step, "set_by_seq", "fired_at"
    ) == sorted(expected)
