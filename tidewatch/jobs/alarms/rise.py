"""Warnings for non-decreasing temperatures, including flat series and a single rise followed by no readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.cli import run_job
from tidewatch.functions.measures import row_count
from tidewatch.functions.text import format_template
from tidewatch.functions.times import shift_timestamp
from tidewatch.operators.runs import split_on_decrease, runs
from tidewatch.operators.timers import detect_rising_trends
from tidewatch.sources.feeds import ARRIVAL_ORDER, READINGS
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.carry import BatchState
from tidewatch.streaming.options import RunOptions
from tidewatch.streaming.rises import detect_wall_clock_rising_trends
from tidewatch.streaming.steps import run_to_table
from tidewatch.streaming.wall_clock import run_with_timers


def rise_watch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
) -> DataFrame:
    """Warn when a sensor's temperature has not decreased for half a second of recorded arrival time."""

    def process_batch(readings: DataFrame, state: BatchState) -> DataFrame:
        return _with_message(
            detect_rising_trends(
                readings, ["sensor_id"], "temperature", carry=state
            ).drop("set_by_seq")
        )

    stream = READINGS.stream(spark, data_dir, run).drop("ts")
    return run_to_table(
        stream,
        process_batch,
        resolve_output_folder(spark, output),
        run,
        order=ARRIVAL_ORDER,
        name="warnings",
    )


def rise_watch_wall_clock(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
) -> DataFrame:
    """Emit rising-temperature warnings using processing-time timers, which fire even while the feed is idle.

    Readings are treated as arriving at the start of their micro-batch, so in a backlog only each
    sensor's latest pair of readings can set a timer. Use ``rise_watch`` to replay a backlog in full.
    """
    alerts = detect_wall_clock_rising_trends(
        READINGS.stream(spark, data_dir, run), "sensor_id", "temperature"
    )
    return run_with_timers(
        _with_message(alerts),
        rules.RISE_HORIZON,
        resolve_output_folder(spark, output),
        run,
        "warnings",
    )


def rising_alerts_history(
    spark: SparkSession, data_dir: str, *, horizon: timedelta = rules.RISE_HORIZON
) -> DataFrame:
    """Recompute rising-temperature alerts from stored readings by event time, so network delays have no effect."""
    return detect_rising_trends(
        READINGS.read(spark, data_dir),
        ["sensor_id"],
        "temperature",
        horizon,
        clock="ts",
    )


def rising_runs(
    spark: SparkSession, data_dir: str, *, at_least: timedelta = rules.RISE_HORIZON
) -> DataFrame:
    """List each sensor's non-decreasing temperature runs, classified as ``rising`` or ``flat`` (stuck sensor)."""
    non_decreasing_runs = runs(
        READINGS.read(spark, data_dir),
        keys=["sensor_id"],
        order=["ts", "seq"],
        columns=["seq", "ts", "temperature"],
        starts_run=split_on_decrease("temperature"),
        measures={"cnt": row_count()},
        where=F.col("last_ts") >= shift_timestamp("first_ts", at_least),
    )
    is_flat = F.col("first_temperature") == F.col("last_temperature")
    return non_decreasing_runs.select(
        "first_seq",
        "sensor_id",
        F.col("first_ts").alias("start_ts"),
        F.col("last_ts").alias("end_ts"),
        F.col("first_temperature").alias("start_temperature"),
        F.col("last_temperature").alias("end_temperature"),
        "cnt",
        F.when(is_flat, "flat").otherwise("rising").alias("kind"),
    )


def _with_message(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn(
        "message", format_template(rules.RISE_MESSAGE, "sensor_id")
    )


def main() -> None:
    run_job(rise_watch)


if __name__ == "__main__":
    main()
