"""Streaming and batch jobs for mean temperature per sensor and window."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.cli import run_job
from tidewatch.functions.measures import (
    Measures,
    greatest,
    least,
    merge_partial_exprs,
    aggregate_exprs,
    row_count,
    total,
)
from tidewatch.functions.numbers import celsius
from tidewatch.operators.transforms import to_celsius
from tidewatch.operators.watermarks import EventTime
from tidewatch.operators.windows import (
    WINDOW_SECONDS_COL,
    aggregate_closed_sliding_windows,
    aggregate_closed_windows,
    roll_up,
    window_aggregate,
    window_average,
)
from tidewatch.sinks.tables import VersionedOutput
from tidewatch.sources.feeds import EVENTS, READINGS
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.carry import BatchState
from tidewatch.streaming.options import RunOptions
from tidewatch.streaming.periodic import run_periodic_windows
from tidewatch.streaming.steps import run_to_table


def average_temperature(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    window: timedelta = rules.AVERAGE_WINDOW,
    delay: timedelta = rules.WATERMARK_DELAY,
) -> DataFrame:
    """Stream each sensor's mean Celsius temperature per event-time window.

    A window is written once, when a reading ``delay`` past its end arrives. Readings that arrive after
    that are dropped as late. Which readings are dropped does not depend on micro-batch boundaries.
    """

    def process_batch(readings: DataFrame, state: BatchState) -> DataFrame:
        closed = aggregate_closed_windows(
            readings,
            ["sensor_id"],
            window,
            _celsius_measures(),
            EventTime(delay=delay),
            state,
        )
        return _with_mean(closed.main).drop("cnt")

    stream = READINGS.stream(spark, data_dir, run).drop("arrived_at")
    return run_to_table(
        stream,
        process_batch,
        resolve_output_folder(spark, output),
        run,
        order=["seq"],
        name="averages",
    )


def average_temperature_periodic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    window: timedelta = rules.AVERAGE_WINDOW,
    delay: timedelta = rules.WATERMARK_DELAY,
) -> DataFrame:
    """Stream windowed Celsius means using Spark's native watermark, which advances only between micro-batches.

    The input need not be ordered, but how many late readings are included depends on batch timing.
    """
    return run_periodic_windows(
        to_celsius(READINGS.stream(spark, data_dir, run)),
        ["sensor_id"],
        window,
        {"cnt": F.count("*"), "avg_celsius": F.avg("temperature")},
        resolve_output_folder(spark, output),
        run,
        EventTime(delay=delay),
        name="averages",
    )


def sliding_average(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    window: timedelta = timedelta(seconds=10),
    slide: timedelta = timedelta(seconds=2),
) -> DataFrame:
    """Stream each sensor's moving Celsius average over ``window``, refreshed every ``slide``."""

    def process_batch(readings: DataFrame, state: BatchState) -> DataFrame:
        return _with_mean(
            aggregate_closed_sliding_windows(
                readings, ["sensor_id"], window, slide, _celsius_measures(), carry=state
            )
        )

    stream = READINGS.stream(spark, data_dir, run).drop("arrived_at")
    return run_to_table(
        stream,
        process_batch,
        resolve_output_folder(spark, output),
        run,
        order=["seq"],
        name="averages",
    )


def window_average_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    window: timedelta = rules.AVERAGE_WINDOW,
) -> DataFrame:
    """Backfill the Celsius averages from all stored readings, including late ones, and overwrite earlier results."""
    readings = to_celsius(READINGS.read(spark, data_dir))
    averages = window_average(
        readings, ["sensor_id"], "temperature", window, name="avg_celsius"
    )
    return VersionedOutput(resolve_output_folder(spark, output) / "averages").replace(
        averages
    )


def keyed_events_average(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = ("user_id", "event_type"),
    time: str = "ts",
    value: str = "value",
    window: timedelta = timedelta(days=1),
) -> DataFrame:
    """Average user events per key and window. Defaults to each user's daily mean per event type."""
    return window_average(
        EVENTS.read(spark, data_dir), keys, value, window, time, name="avg_value"
    )


def temperature_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample readings to ten-second, minute and hour summaries per sensor, partitioned by window size.

    The readings are scanned once; longer windows are rolled up from the shortest window's partial aggregates.
    """
    temperature = celsius("temperature")
    measures = {
        **_celsius_measures(),
        "min_celsius": least(temperature),
        "max_celsius": greatest(temperature),
    }
    partials = window_aggregate(
        READINGS.read(spark, data_dir),
        ["sensor_id"],
        rules.ROLLUP_SIZES[0],
        *aggregate_exprs(measures),
    )
    summaries = _with_mean(
        roll_up(
            partials, ["sensor_id"], rules.ROLLUP_SIZES, *merge_partial_exprs(measures)
        )
    )
    return VersionedOutput(resolve_output_folder(spark, output) / "summaries").replace(
        summaries, partition_by=[WINDOW_SECONDS_COL]
    )


def _celsius_measures() -> Measures:
    return {"cnt": row_count(), "sum_celsius": total(celsius("temperature"))}


def _with_mean(sums: DataFrame) -> DataFrame:
    return sums.withColumn("avg_celsius", F.col("sum_celsius") / F.col("cnt")).drop(
        "sum_celsius"
    )


def main() -> None:
    run_job(average_temperature)


if __name__ == "__main__":
    main()
