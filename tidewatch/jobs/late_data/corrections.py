"""Correct stored window aggregates with late readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.functions.measures import greatest, total
from tidewatch.functions.numbers import celsius
from tidewatch.operators.lateness import aggregate_with_allowed_lateness
from tidewatch.operators.windows import WINDOW_END_COL, emit_closed_window_rows
from tidewatch.sinks.tables import UpsertTable
from tidewatch.sources.feeds import READINGS
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.carry import BatchState
from tidewatch.streaming.options import RunOptions
from tidewatch.streaming.steps import run_steps, run_to_table

SENSOR_WINDOW_KEY = ["sensor_id", WINDOW_END_COL]


def window_count_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    window: timedelta = rules.COUNT_WINDOW,
    lateness: timedelta = rules.ALLOWED_LATENESS,
) -> DataFrame:
    """Upsert the current count per sensor and window, with each late firing replacing the previous result."""
    folder = resolve_output_folder(spark, output)
    table = UpsertTable(folder / "counts", SENSOR_WINDOW_KEY)

    def process_batch(
        readings: DataFrame, state: BatchState
    ) -> dict[UpsertTable, DataFrame]:
        firings = aggregate_with_allowed_lateness(
            readings, ["sensor_id"], window, lateness, carry=state
        )
        latest_counts = [
            F.max(col_name).alias(col_name) for col_name in ("cnt", "late_cnt")
        ]
        return {table: firings.groupBy(*SENSOR_WINDOW_KEY).agg(*latest_counts)}

    run_steps(
        READINGS.stream(spark, data_dir, run).select("seq", "sensor_id", "ts"),
        process_batch,
        folder,
        run,
        order=["seq"],
    )
    return table.read()


def late_corrected_average(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(show=20),
    *,
    window: timedelta = rules.COUNT_WINDOW,
    lateness: timedelta = rules.ALLOWED_LATENESS,
) -> DataFrame:
    """Stream each sensor's mean and maximum Celsius temperature per window, with corrections for late readings.

    ``late_seq`` identifies the reading that triggered each correction. New firings are printed as the job runs.
    """
    measures = {
        "sum_celsius": total(celsius("temperature")),
        "max_celsius": greatest(celsius("temperature")),
    }

    def process_batch(readings: DataFrame, state: BatchState) -> DataFrame:
        firings = aggregate_with_allowed_lateness(
            readings, ["sensor_id"], window, lateness, carry=state, measures=measures
        )
        average = (F.col("sum_celsius") / F.col("cnt")).alias("avg_celsius")
        return firings.select(
            *SENSOR_WINDOW_KEY, "cnt", "late_seq", average, "max_celsius"
        )

    stream = READINGS.stream(spark, data_dir, run).drop("arrived_at")
    return run_to_table(
        stream,
        process_batch,
        resolve_output_folder(spark, output),
        run,
        order=["seq"],
        name="firings",
    )


def late_repair_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    window: timedelta = rules.AVERAGE_WINDOW,
) -> DataFrame:
    """Store the streaming job's on-time averages, merge in the late readings it drops, and return the corrections."""
    table = UpsertTable(
        resolve_output_folder(spark, output) / "averages", SENSOR_WINDOW_KEY
    )
    on_time, late = emit_closed_window_rows(READINGS.read(spark, data_dir), window)
    upsert_on_time_averages(table, on_time)
    return merge_late_readings(table, late).select(
        *SENSOR_WINDOW_KEY,
        F.when(F.col("on_time_cnt") == 0, "insert")
        .otherwise("update")
        .alias("merge_action"),
        "on_time_cnt",
        "late_cnt",
        F.try_divide("on_time_sum", "on_time_cnt").alias("old_celsius"),
        F.col("avg_celsius").alias("new_celsius"),
    )


def upsert_on_time_averages(table: UpsertTable, on_time: DataFrame) -> None:
    """Upsert averages for windows that are missing from ``table`` or whose on-time count has changed."""
    batch_id = table.next_batch()
    sums = _sums(on_time, "on_time")
    if (stored := table.read_before(batch_id)) is not None:
        sums = sums.join(stored, [*SENSOR_WINDOW_KEY, "on_time_cnt"], "left_anti")
    table.write(
        _with_average(
            sums.withColumns(
                {"late_cnt": F.lit(0).cast("long"), "late_sum": F.lit(0.0)}
            )
        ),
        batch_id,
    )


def merge_late_readings(table: UpsertTable, late: DataFrame) -> DataFrame:
    """Merge late readings into the stored windows and return the upserted rows.

    ``late`` must contain all late readings for each window it covers. The late count and sum are stored
    separately and overwritten rather than incremented, so the merge is idempotent.
    """
    batch_id = table.next_batch()
    stored = table.read().select(*SENSOR_WINDOW_KEY, "on_time_cnt", "on_time_sum")
    merged = stored.join(_sums(late, "late"), SENSOR_WINDOW_KEY, "right").fillna(
        0, ["on_time_cnt", "on_time_sum"]
    )
    table.write(_with_average(merged), batch_id)
    return table.added_by(batch_id)


def _sums(readings: DataFrame, prefix: str) -> DataFrame:
    sum_celsius = F.sum(celsius("temperature")).alias(f"{prefix}_sum")
    return readings.groupBy(*SENSOR_WINDOW_KEY).agg(
        F.count("*").alias(f"{prefix}_cnt"), sum_celsius
    )


def _with_average(sums: DataFrame) -> DataFrame:
    average = (F.col("on_time_sum") + F.col("late_sum")) / (
        F.col("on_time_cnt") + F.col("late_cnt")
    )
    return sums.withColumn("avg_celsius", average)
