"""Parse, validate, deduplicate, compact and export sensor readings."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.cli import run_job
from tidewatch.functions.measures import total
from tidewatch.functions.numbers import celsius
from tidewatch.functions.text import format_template
from tidewatch.jobs.alarms.freeze import is_freezing
from tidewatch.operators.duplicates import deduplicate
from tidewatch.operators.windows import WINDOW_END_COL, assign_tumbling_window
from tidewatch.plans.groups import repartition_if_needed, compute_num_partitions
from tidewatch.settings import ROWS_PER_TASK
from tidewatch.sinks.logs import write_ranges_in_chunks
from tidewatch.sinks.streams import for_each_batch, split_stream
from tidewatch.sinks.tables import (
    AppendTable,
    UpsertTable,
    DeduplicatedTable,
    NamedOutputs,
    VersionedOutput,
)
from tidewatch.sources.feeds import READING_LINES, READINGS, InvalidRowsError
from tidewatch.sources.lines import STATUS_OK, parse_reading_lines, split_by_status
from tidewatch.storage import Folder, cached, estimate_size_bytes, resolve_output_folder
from tidewatch.streaming.carry import BatchState
from tidewatch.streaming.options import RunOptions
from tidewatch.streaming.steps import run_steps

MEASUREMENT_COLUMNS = ["sensor_id", "ts", "temperature"]
FILES_PER_RANGE = 1_000


def ingest_reading_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
) -> DataFrame:
    """Parse a stream of JSON sensor messages into a typed table, and quarantine invalid ones.

    Returns every line's ``status``, with the parsed reading if it is ``ok``.
    """

    def route_by_status(parsed: DataFrame) -> dict[str, DataFrame]:
        valid, rejected = split_by_status(parsed)
        return {"readings": valid, rules.QUARANTINE: rejected}

    outputs = NamedOutputs(
        resolve_output_folder(spark, output), ["readings", rules.QUARANTINE]
    )
    lines = READING_LINES.stream(spark, data_dir, run, any_order=True)
    stored = split_stream(
        parse_reading_lines(lines), route_by_status, outputs, run, cache=True
    )
    return stored.select("seq", "status", "sensor_id", "ts", "temperature").fillna(
        {"status": STATUS_OK}
    )


def raw_lines_to_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    window: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Incrementally update a report per sensor and window from raw JSON messages, which may arrive out of order.

    Invalid lines are quarantined. ``line_cnt`` counts all valid lines; the other metrics use deduplicated
    measurements, no matter how late a duplicate arrives.
    """
    folder = resolve_output_folder(spark, output)
    quarantine = AppendTable(folder / rules.QUARANTINE)
    measurements_table = DeduplicatedTable(folder / "measurements", MEASUREMENT_COLUMNS)
    report = UpsertTable(folder / "report", ["sensor_id", WINDOW_END_COL])
    is_new = F.col("is_new").cast("long")
    measures = {
        "line_cnt": total(1 - is_new),
        "cnt": total(is_new),
        "freezing_cnt": total(is_new * is_freezing().cast("long")),
        "sum_celsius": total(is_new * celsius("temperature")),
    }

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(parse_reading_lines(lines)) as parsed:
            valid, rejected = split_by_status(parsed)
            quarantine.write(rejected, batch_id)
            measurements = valid.select(*MEASUREMENT_COLUMNS)
            measurements_table.write(measurements.distinct(), batch_id)
            inserted = measurements_table.added_by(batch_id).withColumn(
                "is_new", F.lit(True)
            )
            flagged = measurements.withColumn("is_new", F.lit(False)).unionByName(
                inserted
            )
            report.accumulate(
                assign_tumbling_window(flagged, window), measures, batch_id
            )

    for_each_batch(
        READING_LINES.stream(spark, data_dir, run, any_order=True),
        process_batch,
        folder,
        run,
        shown=[report],
    )
    return (
        report.read()
        .withColumn("avg_celsius", F.col("sum_celsius") / F.col("cnt"))
        .drop("sum_celsius")
    )


def validate_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Split stored readings into valid and quarantine tables, and return the quarantined rows with reasons.

    A missing or mistyped column always fails the job. With ``strict``, so does any invalid row; it is
    still quarantined, but no valid table is published.
    """
    READINGS.require_schema(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    readings = READINGS.read_raw(spark, data_dir)
    rejected = VersionedOutput(folder / rules.QUARANTINE).replace(
        READINGS.rejected(readings)
    )
    if strict and (count := rejected.count()):
        raise InvalidRowsError(
            f"{count} invalid readings; see {(folder / rules.QUARANTINE).path}"
        )
    VersionedOutput(folder / "readings").replace(READINGS.valid(readings))
    return rejected.select("seq", "sensor_id", "ts", "reason")


def dedupe_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
) -> DataFrame:
    """Deduplicate readings by sensor, timestamp and temperature, keeping the first to arrive.

    Duplicates are detected however late they arrive, even across restarts. A backlog is processed as one batch
    with one shuffle, because splitting it into ranges would require comparing each range with all earlier ones.
    """
    folder = resolve_output_folder(spark, output)
    table = DeduplicatedTable(folder / "readings", MEASUREMENT_COLUMNS)

    def process_batch(
        readings: DataFrame, state: BatchState
    ) -> dict[DeduplicatedTable, DataFrame]:
        # Grouping normalizes -0.0 to 0.0, so group on a copy of the column to preserve the original value.
        keyed = repartition_if_needed(
            readings, ["sensor_id", "ts"], compute_num_partitions(readings)
        ).withColumn("_value", F.col("temperature"))
        return {table: deduplicate(keyed, ["sensor_id", "ts", "_value"]).drop("_value")}

    stream = READINGS.stream(spark, data_dir, run).drop("arrived_at")
    run_steps(stream, process_batch, folder, run, order=["seq"], in_ranges=False)
    return table.read()


def compact_reading_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Compact the raw readings into files of about ``file_bytes`` in log order, and return each file's ``seq`` range.

    The published version can be used as a ``data_dir``. Its folders are numbered in log order, and
    jobs that filter on a ``seq`` range skip the files outside it.
    """
    readings = READINGS.read_raw(spark, data_dir)
    dataset_name = f"{READINGS.name}.parquet"
    num_files = max(1, math.ceil(estimate_size_bytes(readings) / file_bytes))
    num_ranges = math.ceil(num_files / FILES_PER_RANGE)
    files_per_range = math.ceil(num_files / num_ranges)
    chunks_per_file = math.ceil(
        readings.count() / num_files / ROWS_PER_TASK.of(readings)
    )
    version = VersionedOutput(resolve_output_folder(spark, output) / "feeds").publish(
        lambda path: write_ranges_in_chunks(
            readings,
            Folder(spark, path) / dataset_name,
            ["seq"],
            num_ranges,
            files_per_range,
            chunks_per_file,
        )
    )
    return (
        spark.read.schema(readings.schema)
        .parquet((version / dataset_name).path)
        .groupBy("_metadata.file_path")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("cnt"),
        )
        .drop("file_path")
    )


def export_reading_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every reading as a line of UTF-8 text, replacing any previous export, and return the lines."""
    line = format_template(
        rules.READING_TEXT, "sensor_id", F.unix_millis("ts"), "temperature"
    )
    lines = READINGS.read(spark, data_dir).select("seq", line.alias("line"))
    VersionedOutput(resolve_output_folder(spark, output) / "text").publish(
        lines.select("line").write.text
    )
    return lines


def main() -> None:
    run_job(raw_lines_to_report)


if __name__ == "__main__":
    main()
