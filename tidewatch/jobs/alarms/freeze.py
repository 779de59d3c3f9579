"""Freezing alarms: per reading, throttled, or aggregated into episodes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.cli import run_job
from tidewatch.functions.measures import least, row_count
from tidewatch.functions.text import format_template
from tidewatch.operators.routing import side_output
from tidewatch.operators.runs import split_on_change, runs
from tidewatch.operators.timers import throttle
from tidewatch.sinks.streams import split_stream
from tidewatch.sinks.tables import NamedOutputs
from tidewatch.sources.feeds import ARRIVAL_ORDER, READINGS
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.carry import BatchState
from tidewatch.streaming.options import RunOptions
from tidewatch.streaming.steps import run_to_table


def is_freezing() -> Column:
    return F.col("temperature") < rules.FREEZING_F


def freeze_watch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream all readings to the main output, and emit a side-output alarm for each one below freezing."""

    def split_outputs(readings: DataFrame) -> dict[str, DataFrame]:
        message = format_template(rules.FREEZE_MESSAGE, "sensor_id")
        return side_output(readings, is_freezing(), message=message).named(
            rules.FREEZE_OUTPUT
        )

    outputs = NamedOutputs(
        resolve_output_folder(spark, output), [rules.MAIN_OUTPUT, rules.FREEZE_OUTPUT]
    )
    return split_stream(
        READINGS.stream(spark, data_dir, run, any_order=True).drop("arrived_at"),
        split_outputs,
        outputs,
        run,
    )


def throttled_freeze_alarms(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    pause: timedelta = timedelta(seconds=10),
) -> DataFrame:
    """Throttle freezing alarms to one per sensor per ``pause``, counting those suppressed since the last alarm."""

    def process_batch(freezing_readings: DataFrame, state: BatchState) -> DataFrame:
        alarms = throttle(freezing_readings, ["sensor_id"], pause, carry=state)
        return alarms.select("seq", "sensor_id", "arrived_at", "held_back")

    stream = (
        READINGS.stream(spark, data_dir, run)
        .filter(is_freezing())
        .select("sensor_id", *ARRIVAL_ORDER)
    )
    return run_to_table(
        stream,
        process_batch,
        resolve_output_folder(spark, output),
        run,
        order=ARRIVAL_ORDER,
        name="alarms",
    )


def freeze_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored readings into per-sensor freezing episodes with start, end, minimum temperature and thaw time."""
    episodes = runs(
        READINGS.read(spark, data_dir).withColumn("freezing", is_freezing()),
        keys=["sensor_id"],
        order=["ts", "seq"],
        columns=["seq", "ts", "freezing"],
        starts_run=split_on_change("freezing"),
        measures={"cnt": row_count(), "min_temperature": least("temperature")},
        where=F.col("first_freezing"),
    )
    return episodes.select(
        "first_seq",
        "sensor_id",
        F.col("first_ts").alias("start_ts"),
        F.col("last_ts").alias("end_ts"),
        "cnt",
        "min_temperature",
        F.col("next_ts").alias("thawed_ts"),
    )


def main() -> None:
    run_job(freeze_watch)


if __name__ == "__main__":
    main()
