"""Maximum temperatures: running maxima, record highs and top sensors per window."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidewatch import rules
from tidewatch.cli import run_job
from tidewatch.operators.rolling import filter_record_highs, rolling_max
from tidewatch.operators.windows import WINDOW_END_COL, get_top_keys_per_window
from tidewatch.sources.feeds import READINGS
from tidewatch.sources.history import read_history_and_stream
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.carry import BatchState
from tidewatch.streaming.options import RunOptions
from tidewatch.streaming.steps import run_to_table

MAXIMUM_COLUMNS = ("seq", "sensor_id", "max_ts", "max_temperature")


def max_temperature(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
) -> DataFrame:
    """Emit the sensor's running maximum temperature for each streamed reading. Ties go to the newer reading."""

    def process_batch(readings: DataFrame, state: BatchState) -> DataFrame:
        return rolling_max(
            readings, ["sensor_id"], "temperature", along=["ts"], carry=state
        ).select(*MAXIMUM_COLUMNS)

    stream = READINGS.stream(spark, data_dir, run).drop("arrived_at")
    return run_to_table(
        stream,
        process_batch,
        resolve_output_folder(spark, output),
        run,
        order=["seq"],
        name="maxima",
    )


def rolling_max_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensor's running maximum temperature for each stored reading, in event-time order."""
    readings = READINGS.read(spark, data_dir)
    return rolling_max(
        readings, ["sensor_id"], "temperature", ["ts", "seq"], along=["ts"]
    ).select(*MAXIMUM_COLUMNS)


def record_highs_handover(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    history_until: int | None = None,
) -> DataFrame:
    """Emit readings that set a record high for their sensor, backfilling history before switching to the stream.

    Readings with ``seq`` up to ``history_until`` are backfilled in batch. The stream uses the
    resulting maxima as its initial state and appends to the same output.
    """

    def process_batch(readings: DataFrame, state: BatchState) -> DataFrame:
        return filter_record_highs(
            readings.drop("arrived_at"), ["sensor_id"], "temperature", carry=state
        )

    folder = resolve_output_folder(spark, output)
    history, stream = read_history_and_stream(
        READINGS, spark, data_dir, folder, run, history_until
    )
    return run_to_table(
        stream,
        process_batch,
        folder,
        run,
        order=["seq"],
        history=history,
        name="records",
    )


def hottest_sensors(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = rules.COUNT_WINDOW,
    places: int = 3,
) -> DataFrame:
    """Return the top ``places`` sensors per window by peak temperature. Ties go to the later arrival."""
    ranked = get_top_keys_per_window(
        READINGS.read(spark, data_dir),
        ["sensor_id"],
        ["temperature", "seq", "ts"],
        window,
        places,
    )
    return ranked.select(WINDOW_END_COL, "place", "sensor_id", "ts", "temperature")


def main() -> None:
    run_job(max_temperature)


if __name__ == "__main__":
    main()
