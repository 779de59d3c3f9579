"""Late-data boundary tests for a single key, with a 5 s watermark delay, 10 s windows and 5 s allowed lateness."""

from datetime import timedelta

import pytest

from tests.helpers import run_micro_batches, numbered, values
from tidewatch.functions.measures import greatest, total
from tidewatch.operators.lateness import (
    aggregate_with_allowed_lateness,
    label_firings,
    route_late_readings,
    window_count,
)
from tidewatch.operators.watermarks import assign_watermark

EVENT_TIMES_MS = [1000, 9000, 14998, 9500, 14999, 9999, 19998, 2000, 19999, 3000, 25000]


@pytest.fixture
def readings(spark):
    return numbered(
        spark, "id string, ts timestamp", [("a", time) for time in EVENT_TIMES_MS]
    )


def test_watermark_depends_only_on_preceding_rows(readings):
    expected = [None, -4000, 4000, 9998, 9998, 9999, 9999, 14998, 14998, 14999, 14999]
    assert values(assign_watermark(readings), "watermark", by="seq") == expected


def test_late_rows_are_copied_or_moved_to_side_output(readings):
    main_df, late_df = route_late_readings(readings)
    assert main_df.count() == len(EVENT_TIMES_MS)
    assert values(late_df, "seq") == [4, 8, 10]
    assert values(route_late_readings(readings, drop_late=True).main, "seq") == [
        1,
        2,
        3,
        5,
        6,
        7,
        9,
        11,
    ]


def test_rows_for_closed_windows_are_routed_to_side_output(readings, any_limits):
    counts_df, late_df = window_count(readings, ["id"])
    assert values(counts_df, "window_end", "cnt") == [
        (10000, 3),
        (20000, 4),
        (30000, 1),
    ]
    assert values(late_df, "seq") == [6, 8, 10]


@pytest.mark.parametrize(
    ("scope", "later_windows"), [("key", "update"), ("window", "first")]
)
def test_late_rows_trigger_updates_within_allowed_lateness(
    readings, any_limits, scope, later_windows
):
    firings = label_firings(
        aggregate_with_allowed_lateness(readings, ["id"]), ["id"], scope
    )
    assert values(firings, "window_end", "cnt", "late_seq", "label") == [
        (10000, 3, None, "first"),
        (10000, 4, 6, "update"),
        (10000, 5, 8, "update"),
        (20000, 4, None, later_windows),
        (30000, 1, None, later_windows),
    ]


def test_firings_are_emitted_in_triggering_micro_batch(readings):
    batches = run_micro_batches(
        readings,
        [4, 5, 11],
        lambda batch_df, carry: aggregate_with_allowed_lateness(
            batch_df, ["id"], carry=carry
        ),
    )
    firings_per_batch = [values(batch, "window_end", "cnt") for batch in batches]
    assert firings_per_batch == [
        [],
        [(10000, 3)],
        [(10000, 4), (10000, 5), (20000, 4)],
        [(30000, 1)],
    ]


def test_first_firing_for_key_can_come_from_later_window(spark):
    df = numbered(
        spark, "id string, ts timestamp", [("a", 15000), ("b", 25000), ("a", 1000)]
    )
    firings = label_firings(
        aggregate_with_allowed_lateness(df, ["id"], lateness=timedelta(seconds=30)),
        ["id"],
    )
    assert values(firings.filter("id = 'a'"), "window_end", "label") == [
        (10000, "update"),
        (20000, "first"),
    ]


@pytest.mark.parametrize("last_seqs", [[11], [7, 11]])
def test_firings_with_measures_are_independent_of_size_limits_and_batching(
    readings, any_limits, last_seqs
):
    def process_batch(batch_df, carry):
        return aggregate_with_allowed_lateness(
            batch_df,
            ["id"],
            carry=carry,
            measures={"seqs": total("seq"), "newest": greatest("ts")},
        )

    batches = run_micro_batches(readings, last_seqs, process_batch)
    assert [
        row
        for batch in batches
        for row in values(batch, "fired_at", "cnt", "seqs", "newest")
    ] == [
        (9999, 3, 7, 9500),
        (9999, 4, 13, 9999),
        (9999, 5, 21, 9999),
        (19999, 4, 24, 19999),
        (29999, 1, 11, 25000),
    ]
