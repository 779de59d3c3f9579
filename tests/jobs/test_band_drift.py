"""Tests for the per-step cost and edge-case handling of ``window_band_drift``."""

from contextlib import closing

from tests.helpers import (
    append_feed_file,
    numbered,
    get_query_plan,
    sum_stage_metric,
    values,
)
from tidewatch import rules
from tidewatch.jobs.temperature.quantiles import _compute_band_drift, window_band_drift
from tidewatch.operators.callbacks import window_process
from tidewatch.sources.feeds import READINGS
from tidewatch.streaming.carry import BatchState
from tidewatch.streaming.options import RunOptions


def test_previous_band_is_build_side_of_shuffled_hash_join(spark):
    df = numbered(
        spark,
        "sensor_id string, ts timestamp, temperature double",
        [("a", 0, 1), ("a", 10_000, 2)],
    )
    plan = get_query_plan(
        window_process(df, ["sensor_id"], rules.COUNT_WINDOW, _compute_band_drift)
    )
    assert "ShuffledHashJoin Inner BuildRight" in plan and "SortMergeJoin" not in plan


def test_saving_band_state_does_not_recompute_ranks(spark):
    readings = [*(("a", ts, ts) for ts in range(1, 1001)), ("a", 60_000, 0)]
    df = numbered(spark, "sensor_id string, ts timestamp, temperature double", readings)
    with closing(BatchState({})) as state:
        window_process(
            df, ["sensor_id"], rules.COUNT_WINDOW, _compute_band_drift, carry=state
        )
        state_df = state.slots["look-back-0"].kept.rows
        assert sum_stage_metric(spark, state_df.collect, "shuffleReadRecords") <= 1
        assert values(state_df, "window_end", "low_f", "high_f") == [(10_000, 100, 901)]


def test_counts_duplicates_and_ignores_incomplete_readings_and_empty_files(
    spark, tmp_path
):
    append_feed_file(
        tmp_path,
        READINGS,
        [
            (1, "", 0, 5.0, 0),
            (2, None, 1, 1.0, 1),
            (3, "", 2, None, 2),
            (4, "", 3, 7.0, 3),
        ],
    )
    append_feed_file(tmp_path, READINGS, [])
    append_feed_file(
        tmp_path,
        READINGS,
        [
            (5, "", None, 1.0, 4),
            (6, "", 20_000, 8.0, 5),
            *[(7, "", 20_001, 4.0, 6)] * 2,
        ],
    )
    drift_df = window_band_drift(
        spark, str(tmp_path), run=RunOptions(max_files_per_batch=1)
    )
    assert values(drift_df) == [
        ("", 10_000, 2, 5, 7, None, None, None),
        ("", 30_000, 3, 4, 8, 10_000, 2, 1),
    ]
