"""Streaming jobs for each late-data policy.

With ``jitter``, event times are first shifted forward by up to that amount, to test a policy on data
that is more out of order than the original feed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidewatch import rules
from tidewatch.cli import dispatch_job
from tidewatch.functions.text import format_template
from tidewatch.operators.lateness import (
    aggregate_with_allowed_lateness,
    label_firings,
    route_late_readings,
    window_count,
)
from tidewatch.operators.transforms import jitter_timestamps
from tidewatch.operators.watermarks import EventTime
from tidewatch.operators.windows import WINDOW_END_COL
from tidewatch.sinks.tables import NamedOutputs
from tidewatch.sources.feeds import READINGS
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.carry import BatchState
from tidewatch.streaming.options import RunOptions
from tidewatch.streaming.steps import run_to_outputs, run_to_table

NO_JITTER = timedelta(0)
CHANNELS = (rules.MAIN_OUTPUT, rules.LATE_OUTPUT)


def late_data_flag(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    delay: timedelta = rules.WATERMARK_DELAY,
    jitter: timedelta = NO_JITTER,
    drop_late: bool = False,
) -> DataFrame:
    """Forward readings to the main output, and copy those behind the watermark to a side output.

    With ``drop_late``, late readings go only to the side output.
    """

    def process_batch(readings: DataFrame, state: BatchState) -> dict[str, DataFrame]:
        return route_late_readings(
            readings, drop_late, EventTime(delay=delay), state
        ).named(rules.LATE_OUTPUT)

    stream = jitter_timestamps(
        READINGS.stream(spark, data_dir, run).drop("arrived_at"), jitter
    )
    return run_to_outputs(
        stream,
        process_batch,
        NamedOutputs(resolve_output_folder(spark, output), CHANNELS),
        run,
        order=["seq"],
    )


def late_data_divert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    window: timedelta = rules.COUNT_WINDOW,
    delay: timedelta = rules.WATERMARK_DELAY,
    jitter: timedelta = NO_JITTER,
) -> DataFrame:
    """Count readings per sensor and window, and route those whose window has closed to a side output.

    Each count includes the maximum ``seq`` of its readings. Every input reading is either counted or diverted.
    """

    def process_batch(readings: DataFrame, state: BatchState) -> dict[str, DataFrame]:
        counts, late = window_count(
            readings, ["sensor_id"], window, EventTime(delay=delay), state
        )
        late_messages = late.withColumn(
            "message", format_template(rules.LATE_MESSAGE, "sensor_id")
        )
        return {rules.MAIN_OUTPUT: counts, rules.LATE_OUTPUT: late_messages}

    stream = jitter_timestamps(
        READINGS.stream(spark, data_dir, run).drop("arrived_at"), jitter
    )
    combined = run_to_outputs(
        stream,
        process_batch,
        NamedOutputs(resolve_output_folder(spark, output), CHANNELS),
        run,
        order=["seq"],
    )
    return combined.select(
        "seq", "channel", "sensor_id", WINDOW_END_COL, "cnt", "message"
    )


def late_data_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    window: timedelta = rules.COUNT_WINDOW,
    delay: timedelta = rules.WATERMARK_DELAY,
    lateness: timedelta = rules.ALLOWED_LATENESS,
    jitter: timedelta = NO_JITTER,
) -> DataFrame:
    """Count readings per sensor and window, and emit an updated count for each late reading within ``lateness``.

    A sensor's very first count is labelled ``first``, and all others ``update``.
    """

    def process_batch(readings: DataFrame, state: BatchState) -> DataFrame:
        firings = aggregate_with_allowed_lateness(
            readings, ["sensor_id"], window, lateness, EventTime(delay=delay), state
        )
        return label_firings(firings, ["sensor_id"], carry=state).select(
            "sensor_id", WINDOW_END_COL, "cnt", "label"
        )

    stream = jitter_timestamps(
        READINGS.stream(spark, data_dir, run).select("seq", "sensor_id", "ts"), jitter
    )
    return run_to_table(
        stream,
        process_batch,
        resolve_output_folder(spark, output),
        run,
        order=["seq"],
        name="firings",
    )


def late_data_jittered(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
) -> DataFrame:
    """Run the update policy with up to seven seconds of event-time jitter, which exceeds the watermark delay."""
    return late_data_update(spark, data_dir, output, run, jitter=rules.MAX_JITTER)


def main() -> None:
    policies = {
        "jittered": late_data_jittered,
        "flag": late_data_flag,
        "divert": late_data_divert,
        "update": late_data_update,
    }
    dispatch_job(policies, default="jittered")


if __name__ == "__main__":
    main()
