"""Temperature medians and percentiles."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.functions.numbers import floor_divide
from tidewatch.operators.callbacks import WindowedRows, window_apply, window_process
from tidewatch.operators.statistics import (
    FREQUENCY_COL,
    count_frequencies,
    median_and_mad,
    with_order_statistics,
)
from tidewatch.operators.windows import WINDOW_END_COL, window_aggregate
from tidewatch.sinks.streams import upsert_stream
from tidewatch.sinks.tables import UpsertTable
from tidewatch.sources.feeds import READINGS
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.carry import BatchState
from tidewatch.streaming.options import RunOptions
from tidewatch.streaming.steps import run_to_table

PERCENTILES = (5, 50, 95, 99)

# An estimate's rank error is at most the window's row count divided by this value.
SKETCH_ACCURACY = 1000


def window_apply_median(
    spark: SparkSession, data_dir: str, *, window: timedelta = rules.COUNT_WINDOW
) -> DataFrame:
    """Compute the exact median and median absolute deviation (MAD) of stored temperatures per sensor and window."""
    return window_apply(
        READINGS.read(spark, data_dir), ["sensor_id"], window, _compute_medians
    )


def window_median_live(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    window: timedelta = rules.COUNT_WINDOW,
) -> DataFrame:
    """Stream the exact median and MAD per sensor, writing each window once when the watermark closes it."""

    def process_batch(readings: DataFrame, state: BatchState) -> DataFrame:
        return window_process(
            readings, ["sensor_id"], window, _compute_medians, carry=state
        )

    stream = READINGS.stream(spark, data_dir, run).drop("arrived_at")
    return run_to_table(
        stream,
        process_batch,
        resolve_output_folder(spark, output),
        run,
        order=["seq"],
        name="medians",
    )


def window_band_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    window: timedelta = rules.COUNT_WINDOW,
) -> DataFrame:
    """As each window closes, count the readings outside the temperature band of the sensor's previous window.

    A window's band runs from the highest reading in its bottom decile to the lowest in its top decile.
    """

    def process_batch(readings: DataFrame, state: BatchState) -> DataFrame:
        return window_process(
            readings, ["sensor_id"], window, _compute_band_drift, carry=state
        )

    stream = READINGS.stream(spark, data_dir, run).drop("arrived_at")
    return run_to_table(
        stream,
        process_batch,
        resolve_output_folder(spark, output),
        run,
        order=["seq"],
        name="drift",
    )


def approx_temperature_quantiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    window: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Stream approximate temperature percentiles per window across all sensors and upsert them into a table.

    The state is one small sketch per window, which is updated however late a reading arrives.
    """
    estimates = F.percentile_approx(
        "temperature", [pct / 100 for pct in PERCENTILES], SKETCH_ACCURACY
    )
    readings = READINGS.stream(spark, data_dir, run, any_order=True)
    aggregated = window_aggregate(
        readings, [], window, F.count("*").alias("cnt"), estimates.alias("estimates")
    )
    by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    percentiles = aggregated.select(
        WINDOW_END_COL,
        "cnt",
        F.explode(by_percentile).alias("pct", "temperature_estimate"),
    )

    folder = resolve_output_folder(spark, output)
    result = upsert_stream(
        percentiles,
        UpsertTable(folder / "percentiles", [WINDOW_END_COL, "pct"]),
        folder,
        run,
    )
    return result.select(WINDOW_END_COL, "pct", "cnt", "temperature_estimate")


def _compute_medians(windows: WindowedRows) -> DataFrame:
    stats = median_and_mad(windows.rows, windows.group, "temperature")
    return stats.withColumnsRenamed({"median": "median_f", "mad": "mad_f"})


def _compute_band_drift(windows: WindowedRows) -> DataFrame:
    decile_size = floor_divide(F.col("cnt") + 9, 10)
    frequencies = count_frequencies(windows.rows, windows.group, "temperature")
    with_bands = windows.carry.reuse(
        with_order_statistics(
            frequencies,
            {"low_f": decile_size, "high_f": F.col("cnt") - decile_size + 1},
        )
    )
    bands = windows.carry.reuse(
        with_bands.select(*windows.group, "cnt", "low_f", "high_f").distinct()
    )
    # Materialize both caches now. Downstream stages start concurrently and would each redo the ranking on a cold cache.
    bands.count()
    bands_with_previous = windows.remember(bands, [WINDOW_END_COL, "low_f", "high_f"])

    def count_readings_where(condition: Column) -> Column:
        return F.sum(condition.cast("long") * F.col(FREQUENCY_COL))

    # A shuffle hash join avoids sorting all the temperatures. Its build side has one row per window,
    # no more than each task already holds for the aggregation.
    return (
        with_bands.select(*windows.group, "temperature", FREQUENCY_COL)
        .join(bands_with_previous.hint("shuffle_hash"), windows.group)
        .groupBy(
            *bands.columns, F.col(f"previous_{WINDOW_END_COL}").alias("previous_end")
        )
        .agg(
            count_readings_where(F.col("temperature") < F.col("previous_low_f")).alias(
                "below_cnt"
            ),
            count_readings_where(F.col("temperature") > F.col("previous_high_f")).alias(
                "above_cnt"
            ),
        )
    )
