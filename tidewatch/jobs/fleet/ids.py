"""Jobs that parse sensor ids into tokens and source numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.cli import run_job
from tidewatch.functions.numbers import celsius, floor_divide
from tidewatch.operators.transforms import (
    filter_readings,
    map_rows,
    project_ids,
    split_ids,
)
from tidewatch.sinks.streams import append_stream
from tidewatch.sources.feeds import READINGS
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.options import RunOptions

# Standard ids have a numeric suffix, and each source is assigned a contiguous range of numbers.
SENSOR_ID_PATTERN = r"\Asensor_([0-9]{1,9})\z"
SENSORS_PER_SOURCE = 10


def sensor_id_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    at_least: float = rules.DEEP_COLD_F,
) -> DataFrame:
    """Stream the underscore-separated sensor id tokens of readings at or above ``at_least`` degrees."""
    tokens = split_ids(
        project_ids(
            filter_readings(
                READINGS.stream(spark, data_dir, run, any_order=True), at_least
            )
        )
    )
    return append_stream(tokens, resolve_output_folder(spark, output), run, "tokens")


def map_rows_by_source(
    spark: SparkSession, data_dir: str, *, at_least: float = rules.DEEP_COLD_F
) -> DataFrame:
    """Convert stored readings at or above ``at_least`` degrees to Celsius, adding a source number for standard ids."""
    sensor_number = F.regexp_extract("sensor_id", SENSOR_ID_PATTERN, 1).try_cast("int")
    mapped = map_rows(
        READINGS.read(spark, data_dir),
        predicate=F.col("temperature") >= at_least,
        mapper={"celsius": celsius("temperature")},
        key_selector={
            "source_no": floor_divide(sensor_number, SENSORS_PER_SOURCE).cast("int")
        },
    )
    return mapped.select("seq", "sensor_id", "ts", "celsius", "source_no")


def main() -> None:
    run_job(sensor_id_tokens)


if __name__ == "__main__":
    main()
