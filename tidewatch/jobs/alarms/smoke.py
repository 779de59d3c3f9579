"""Smoke episodes, smoke feed outages and the hot readings that occurred during them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import is_true
from tidewatch.functions.measures import greatest, row_count
from tidewatch.functions.times import instant, shift_timestamp
from tidewatch.jobs.alarms.fire import is_hot, is_smoky
from tidewatch.operators.joins import join_control_as_of
from tidewatch.operators.rolling import with_previous_value
from tidewatch.operators.runs import split_on_change, runs
from tidewatch.operators.transforms import smoke_levels
from tidewatch.plans.groups import get_last_rows_per_key
from tidewatch.sources.feeds import ARRIVAL_ORDER, READINGS, SMOKE
from tidewatch.storage import materialize


def smoke_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the smoke feed into event-time intervals with a constant smoke level."""
    episodes = runs(
        smoke_levels(SMOKE.read(spark, data_dir)),
        keys=[],
        order=["ts", "seq"],
        columns=["seq", "ts", "smoke_level"],
        starts_run=split_on_change("smoke_level"),
        measures={"cnt": row_count(), "peak_measure": greatest("measure")},
    )
    return episodes.select(
        "first_seq",
        F.col("first_smoke_level").alias("smoke_level"),
        F.col("first_ts").alias("start_ts"),
        F.col("next_ts").alias("end_ts"),
        "cnt",
        "peak_measure",
    )


def fire_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fire alerts per high-smoke episode: alert and sensor counts, first alert time and peak temperature."""
    episode_cols = ["first_seq", "start_ts", "end_ts"]
    starts = smoke_episodes(spark, data_dir).withColumns(
        {"ts": F.col("start_ts"), "seq": F.col("first_seq")}
    )
    joined = join_control_as_of(
        READINGS.read(spark, data_dir),
        starts,
        [*episode_cols, "smoke_level"],
        where=is_hot(),
    )
    return (
        joined.filter(is_smoky())
        .groupBy(*episode_cols)
        .agg(
            F.count("*").alias("alert_cnt"),
            F.count_distinct("sensor_id").alias("sensor_cnt"),
            F.min("ts").alias("first_alert_ts"),
            F.max("temperature").alias("peak_temperature"),
        )
    )


def smoke_feed_outages(
    spark: SparkSession, data_dir: str, *, at_least: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """List smoke feed outages, with the number of hot readings evaluated against a stale smoke level in each.

    If readings continue to arrive after the last sample, the ongoing outage is listed with a null ``silent_until``.
    """
    levels = smoke_levels(SMOKE.read(spark, data_dir)).select(
        *ARRIVAL_ORDER, "smoke_level"
    )
    readings = READINGS.read(spark, data_dir)
    lagged = with_previous_value(levels, [], levels.columns, ARRIVAL_ORDER)
    closed_gaps = lagged.select(
        "previous_seq", "previous_arrived_at", "arrived_at", "previous_smoke_level"
    )
    open_gap = get_last_rows_per_key(levels, [], ARRIVAL_ORDER).select(
        "seq", "arrived_at", instant(None), "smoke_level"
    )
    gaps = closed_gaps.union(open_gap).toDF(
        "last_seq", "silent_from", "silent_until", "assumed_level"
    )
    last_arrival = instant(readings.agg(F.unix_micros(F.max("arrived_at"))).first()[0])
    outages = materialize(
        gaps.filter(
            F.coalesce("silent_until", last_arrival)
            >= shift_timestamp("silent_from", at_least)
        )
    )

    starts = outages.withColumns(
        {"arrived_at": F.col("silent_from"), "seq": F.col("last_seq")}
    )
    joined = join_control_as_of(
        readings, starts, ["last_seq", "silent_until"], "arrived_at", where=is_hot()
    )
    affected_readings = joined.filter(
        ~is_true(F.col("arrived_at") >= F.col("silent_until"))
    )
    counts = affected_readings.groupBy("last_seq").agg(F.count("*").alias("hot_cnt"))
    return outages.join(counts, "last_seq", "left").fillna({"hot_cnt": 0})
