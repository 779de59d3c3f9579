from datetime import timedelta

import pytest

from tests.helpers import run_micro_batches, numbered, values
from tidewatch.jobs.alarms.fire import detect_fire_alerts
from tidewatch.operators.joins import join_control_as_of


def test_fire_alert_requires_high_smoke_and_temperature_above_100(spark):
    smoke = numbered(spark, "ts timestamp, measure double", [(100, 0.9), (300, 0.1)])
    readings = numbered(
        spark,
        "ts timestamp, temperature double",
        [(50, 120), (100, 120), (150, 100), (200, 100.01), (300, 120)],
    )
    alerts = detect_fire_alerts(readings, smoke, "ts")
    assert values(alerts, "ts", "message") == [
        (100, "Risk of fire!"),
        (200, "Risk of fire!"),
    ]


def test_timestamp_ties_use_last_control_row_even_if_null(spark):
    control_df = numbered(
        spark,
        "ts timestamp, level string",
        [(10, "x"), (10, "y"), (20, "z"), (20, None)],
    )
    joined_df = join_control_as_of(
        numbered(spark, "ts timestamp", [(9,), (10,), (19,), (20,)]),
        control_df,
        ["level"],
    )
    assert values(joined_df, "level", by="ts") == [None, "y", "y", None]


def test_preserves_rows_when_control_stream_is_empty(spark):
    control_df = numbered(spark, "ts timestamp, level string", [])
    assert values(
        join_control_as_of(
            numbered(spark, "ts timestamp", [(9,)]), control_df, ["level"]
        )
    ) == [(1, 9, None)]


@pytest.mark.parametrize(
    ("patience", "expected"),
    [
        (None, [[], [(100, "new")], [(5000, "last")]]),
        (timedelta(seconds=1), [[(100, "old")], [], [(5000, "last")]]),
    ],
)
def test_buffers_rows_for_lagging_control_stream_until_timeout(
    spark, patience, expected
):
    def process_batch(batch_df, carry):
        data_df = batch_df.filter("level IS NULL")
        control_df = batch_df.filter("level IS NOT NULL")
        return join_control_as_of(
            data_df, control_df, ["level"], patience=patience, carry=carry
        )

    events = [(0, "old"), (100, None), (5000, None), (100, "new"), (101, "last")]
    batches = run_micro_batches(
        numbered(spark, "ts timestamp, level string", events), [3, 5], process_batch
    )
    assert [values(batch, "ts", "level") for batch in batches] == expected
