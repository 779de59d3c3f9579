"""Tests for streaming jobs whose results cannot be expressed in SQL."""

import time
from datetime import timedelta
from itertools import accumulate, pairwise

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, run_sql
from tests.helpers import append_feed_file, values
from tidewatch.jobs.alarms.dispatch import alert_outbox
from tidewatch.jobs.alarms.fire import fire_alert_once_per_episode, fire_watch
from tidewatch.jobs.alarms.rise import rise_watch_wall_clock
from tidewatch.jobs.definitions import load_sql_definition
from tidewatch.jobs.fleet.status import dead_feed_alerts
from tidewatch.jobs.payments.alerts import small_then_large_fraud
from tidewatch.jobs.temperature.averages import (
    average_temperature_periodic,
    window_average_history,
)
from tidewatch.operators.callbacks import KeyContext
from tidewatch.sources.feeds import READINGS, SMOKE, TRANSACTIONS
from tidewatch.streaming.options import Mode, RunOptions
from tidewatch.streaming.rises import compact_micro_batch, decisive_rows, follow_values

FOLLOW = RunOptions(Mode.FOLLOW, follow_for=timedelta(minutes=2), show=9)


def test_periodic_watermark_drops_no_rows_within_micro_batch(spark, awkward_dir):
    expected = run_sql(load_sql_definition(window_average_history), awkward_dir)
    assert_same_rows(average_temperature_periodic(spark, str(awkward_dir)), expected)


def test_periodic_watermark_closes_windows_between_micro_batches_and_at_end_of_input(
    spark, tmp_path
):
    job_args = spark, str(tmp_path), str(tmp_path / "output")
    append_feed_file(tmp_path, READINGS, [(1, "a", 0, 32, 0), (2, "a", 6000, 50, 0)])
    assert values(average_temperature_periodic(*job_args, RunOptions(Mode.PAUSE))) == [
        ("a", 1000, 1, 0.0)
    ]

    append_feed_file(tmp_path, READINGS, [(3, "a", 500, 212, 0)])
    append_feed_file(tmp_path, READINGS, [(4, "a", 6500, 68, 0)])
    final_df = average_temperature_periodic(
        *job_args, RunOptions(Mode.FINISH, max_files_per_batch=1)
    )
    assert values(final_df) == [("a", 1000, 1, 0.0), ("a", 7000, 2, 15.0)]

    assert values(average_temperature_periodic(*job_args)) == values(final_df)
    append_feed_file(tmp_path, READINGS, [(5, "a", 9000, 68, 0)])
    with pytest.raises(StreamingQueryException, match="declared the end of input"):
        average_temperature_periodic(*job_args)


def test_out_of_order_transaction_fails_unless_redelivered(spark, tmp_path):
    job_args = (
        spark,
        str(tmp_path),
        str(tmp_path / "output"),
        RunOptions(Mode.PAUSE, max_files_per_batch=1),
    )
    append_feed_file(tmp_path, TRANSACTIONS, [(2, 7, 0, 0.5)])
    append_feed_file(tmp_path, TRANSACTIONS, [(2, 7, 0, 0.5), (3, 7, 1, 900.0)])
    assert values(small_then_large_fraud(*job_args), "seq") == [3]
    append_feed_file(tmp_path, TRANSACTIONS, [(1, 8, 0, 0.5)])
    with pytest.raises(
        StreamingQueryException, match="Transaction 1 came for the first time"
    ):
        small_then_large_fraud(*job_args)


@pytest.mark.parametrize(
    "fire_job", [fire_watch, fire_alert_once_per_episode, alert_outbox]
)
def test_follow_mode_prints_alerts_while_smoke_feed_is_idle(
    spark, tmp_path, monkeypatch, fire_job
):
    def raise_on_print(df, max_rows):
        raise InterruptedError(f"printed {values(df, 'seq')}")

    monkeypatch.setattr("tidewatch.sinks.streams.print_rows", raise_on_print)
    append_feed_file(tmp_path, SMOKE, [(1, 0, 0.9, 0)])
    append_feed_file(
        tmp_path,
        READINGS,
        [(seq, f"sensor {seq}", 0, 150, 10_000 * seq) for seq in range(1, 7)],
    )
    append_feed_file(tmp_path, TRANSACTIONS, [])
    with pytest.raises(StreamingQueryException, match=r"printed \[1, 2, 3, 4, 5]"):
        fire_job(spark, str(tmp_path), run=FOLLOW)


def test_wall_clock_timers_fire_without_new_input_and_state_survives_restart(
    spark, tmp_path
):
    job_args = spark, str(tmp_path), str(tmp_path / "output")
    readings = [
        ("rises", 1),
        ("falls", 2),
        ("level", 5),
        ("single", 1),
        ("rises", 2),
        ("falls", 1),
        ("level", 5),
    ]
    append_feed_file(
        tmp_path,
        READINGS,
        [
            (seq, name, 0, temperature, 0)
            for seq, (name, temperature) in enumerate(readings)
        ],
    )
    start_ms = time.time() * 1000
    warnings_df = rise_watch_wall_clock(*job_args)
    assert values(warnings_df, "sensor_id", "last_seq") == [("level", 6), ("rises", 4)]
    assert all(
        start_ms + 500 <= fired_at <= time.time() * 1000
        for fired_at in values(warnings_df, "fired_at")
    )

    append_feed_file(
        tmp_path, READINGS, [(7, "single", 0, 1, 0), (8, "rises", 0, 0, 0)]
    )
    assert values(rise_watch_wall_clock(*job_args), "sensor_id") == [
        "level",
        "rises",
        "single",
    ]


@pytest.mark.parametrize(
    ("now", "temperatures", "deadline"),
    [
        pytest.param(499, [], 500, id="silence leaves the timer"),
        pytest.param(499, [5, 6], 500, id="a rise does not extend it"),
        pytest.param(499, [6, 4], None, id="a fall cancels it"),
        pytest.param(499, [4, 4], 999, id="a rise after a fall sets a new one"),
        pytest.param(500, [], None, id="it fires once"),
        pytest.param(500, [6], 1000, id="a rise after it fired sets a new one"),
    ],
)
def test_wall_clock_timer_rules(now, temperatures, deadline):
    chunks = [
        pd.DataFrame({"key": ["a"], "position": seq, "value": value})
        for seq, value in enumerate(temperatures)
    ]
    context = KeyContext(("a",), {"value": 5, "position": -1}, [500])
    context.fire(KeyContext.emit, now)
    assert context.results == [(500,)] * (now == 500)
    if chunks:
        follow_values(context, reversed(chunks), now, timedelta(microseconds=500))
    assert context.timers == ([deadline] if deadline else [])


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.sampled_from([-1, 0, 0, 0, 1, 1]), st.integers(0, 2)),
        min_size=1,
        max_size=14,
    )
)
def test_per_partition_compaction_preserves_timer_inputs(deltas_and_partitions):
    def get_timer_inputs(pdf):
        series = pdf.sort_values("position").value.tolist()
        return series[-2:], any(
            current < previous for previous, current in pairwise([0, *series])
        )

    deltas, partition_ids = zip(*deltas_and_partitions)
    batch_pdf = pd.DataFrame(
        {"key": "a", "position": range(len(deltas)), "value": list(accumulate(deltas))}
    )
    compacted_pdf = pd.concat(
        decisive_rows(partition)
        for _, partition in batch_pdf.groupby(pd.Series(partition_ids))
    )
    assert get_timer_inputs(compacted_pdf) == get_timer_inputs(batch_pdf)


@pytest.mark.parametrize("gap", [1, 100_000])
def test_hot_key_with_increasing_values_compacts_to_three_rows(spark, gap):
    df = spark.range(10_000).selectExpr(
        "'hot' AS key", f"id * {gap} AS position", "double(id) AS value"
    )
    assert values(compact_micro_batch(df.repartition(4)), "value") == [0, 9998, 9999]


def test_follow_mode_emits_rise_warnings_while_feed_is_idle(
    spark, tmp_path, monkeypatch
):
    def raise_on_print(df, max_rows):
        raise InterruptedError(f"printed {values(df, 'sensor_id', 'last_seq')}")

    monkeypatch.setattr("tidewatch.sinks.streams.print_rows", raise_on_print)
    append_feed_file(tmp_path, READINGS, [(1, "a", 0, 1, 0), (2, "a", 0, 2, 0)])
    with pytest.raises(StreamingQueryException, match=r"printed \[\('a', 2\)]"):
        rise_watch_wall_clock(spark, str(tmp_path), run=FOLLOW)


def test_user_defined_timer_fires_once_per_idle_period_in_follow_mode(
    spark, tmp_path, monkeypatch
):
    alerts = []

    def collect_alerts_and_resume_feed(df, max_rows):
        alerts.extend(values(df))
        if len(alerts) == 2:
            raise InterruptedError("seen enough")
        append_feed_file(tmp_path, READINGS, [(9, "a", 0, 1, 0)])

    monkeypatch.setattr(
        "tidewatch.sinks.streams.print_rows", collect_alerts_and_resume_feed
    )
    append_feed_file(tmp_path, READINGS, [(5, None, None, None, 0), (2, "a", 0, 1, 0)])
    append_feed_file(tmp_path, SMOKE, [])
    start_ms = time.time() * 1000
    with pytest.raises(StreamingQueryException, match="seen enough"):
        dead_feed_alerts(spark, str(tmp_path), run=FOLLOW, silence=timedelta(seconds=1))
    assert [alert[:3] for alert in alerts] == [
        ("sensor_readings", 5, 2),
        ("sensor_readings", 9, 3),
    ]
    (*_, first_seen_at, first_fired_at), (*_, second_seen_at, second_fired_at) = alerts
    assert (
        start_ms
        <= first_seen_at
        == first_fired_at - 1000
        < first_fired_at
        <= second_seen_at
        == second_fired_at - 1000
    )


def test_finish_mode_waits_for_timers_of_both_feeds(spark, awkward_dir):
    feeds = READINGS.name, SMOKE.name
    stats_queries = (
        f"SELECT '{feed}' AS feed, max(seq) AS last_seq, count(*) AS row_cnt FROM {feed}"
        for feed in feeds
    )
    alerts_df = dead_feed_alerts(spark, str(awkward_dir), silence=timedelta(seconds=1))
    assert_same_rows(
        alerts_df.drop("heard_at", "fired_at"),
        run_sql(" UNION ".join(stats_queries), awkward_dir),
    )
