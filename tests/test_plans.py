"""Test query plans and partitioning, which cannot be verified from results alone."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import configured, get_max_stage_tasks, get_query_plan, values
from tidewatch import rules
from tidewatch.functions.measures import row_count
from tidewatch.jobs.alarms.dispatch import flat_map_limit_breaches
from tidewatch.jobs.alarms.fire import fire_alerts_history, latest_smoke_join
from tidewatch.jobs.alarms.freeze import freeze_episodes
from tidewatch.jobs.alarms.rise import rising_runs
from tidewatch.jobs.fleet.ids import map_rows_by_source
from tidewatch.jobs.late_data.reports import reading_watermarks, window_firings_history
from tidewatch.jobs.payments.alerts import account_velocity_alerts
from tidewatch.jobs.temperature.extremes import hottest_sensors, rolling_max_history
from tidewatch.operators.windows import aggregate_closed_windows
from tidewatch.plans.slices import SLICE_COL, slice_hot_keys
from tidewatch.settings import ROWS_PER_TASK
from tidewatch.sources.feeds import READINGS

ROWS = 300_000


def count_shuffles(df):
    return get_query_plan(df).count("Arguments: hashpartitioning")


@pytest.mark.parametrize("keys", [["key"], []])
def test_hot_key_with_identical_timestamps_is_split_across_slices(spark, keys):
    is_hot = F.col("id") % 3 == 0
    df = spark.range(ROWS).select(
        F.when(is_hot, -1).otherwise(F.col("id") % 500).alias("key"),
        F.timestamp_millis(F.when(is_hot, 0).otherwise(F.col("id"))).alias("ts"),
        (F.col("id") * F.col("id")).alias("seq"),
    )
    sliced = slice_hot_keys(df, keys, ["ts", "seq"])
    partition_sizes = values(sliced.rows.groupBy(*sliced.partition).count(), "count")
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < ROWS / 20
    assert sliced.rows.filter(~sliced.is_cut & (F.col(SLICE_COL) > 0)).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        account_velocity_alerts,
        freeze_episodes,
        latest_smoke_join,
        reading_watermarks,
        rolling_max_history,
        window_firings_history,
    ],
)
def test_hot_key_plans_avoid_python_udfs_cross_joins_and_single_partition(
    spark, awkward_dir, tiny_limits, job
):
    plan = get_query_plan(job(spark, str(awkward_dir)))
    assert not [
        node
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian", "SinglePartition")
        if node in plan
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (map_rows_by_source, 0),
        (flat_map_limit_breaches, 0),
        (rolling_max_history, 1),
        (freeze_episodes, 1),
    ],
)
def test_non_skewed_keys_require_no_extra_shuffle(spark, awkward_dir, job, expected):
    assert count_shuffles(job(spark, str(awkward_dir))) == expected


def test_closed_window_aggregation_shuffles_only_partial_aggregates(spark, awkward_dir):
    readings_df = READINGS.read(spark, str(awkward_dir))
    counts_df, late_df = aggregate_closed_windows(
        readings_df, ["sensor_id"], rules.COUNT_WINDOW, {"cnt": row_count()}
    )
    assert (count_shuffles(counts_df), count_shuffles(late_df)) == (1, 0)
    assert "partial_sum" in get_query_plan(counts_df)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_query_plan(fire_alerts_history(spark, str(awkward_dir)))
    assert "GreaterThan(temperature,100.0)" in plan
    assert "arrived_at" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert "row_number(), 3, Partial" in get_query_plan(
        hottest_sensors(spark, str(awkward_dir))
    )


def test_run_detection_task_count_scales_with_row_count(spark, awkward_dir, any_limits):
    expected = values(rising_runs(spark, str(awkward_dir)))
    actual = []
    with configured(
        spark,
        {ROWS_PER_TASK.key: str(READINGS.read(spark, str(awkward_dir)).count() // 30)},
    ):
        assert (
            get_max_stage_tasks(
                spark,
                lambda: actual.extend(values(rising_runs(spark, str(awkward_dir)))),
            )
            >= 30
        )
    assert actual == expected
