"""Approximate distinct sensor counts and heavy hitters, computed from bounded-size sketches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.operators.windows import WINDOW_END_COL, roll_up, window_aggregate
from tidewatch.sinks.tables import VersionedOutput
from tidewatch.sources.feeds import READINGS
from tidewatch.storage import resolve_output_folder

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch with n counters has a count error below this factor times (total rows / n).
FREQUENCY_ERROR_FACTOR = 4


def approx_active_sensors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct sensors per ten-second, one-minute and one-hour window.

    One HyperLogLog sketch is stored per ten-second window, and all window sizes are rolled up from those.
    """
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("sensor_id"), DISTINCT_SKETCH_BITS)
    base_sketches = window_aggregate(
        READINGS.read(spark, data_dir),
        [],
        rules.ROLLUP_SIZES[0],
        F.count("*").alias("cnt"),
        sketch.alias("sensors"),
    )
    stored = VersionedOutput(resolve_output_folder(spark, output) / "sketches").replace(
        base_sketches
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sensors"))
    return roll_up(
        stored,
        [],
        rules.ROLLUP_SIZES,
        F.sum("cnt").alias("cnt"),
        estimate.alias("sensor_estimate"),
    )


def approx_busiest_sensors(
    spark: SparkSession,
    data_dir: str,
    *,
    window: timedelta = timedelta(minutes=1),
    share: float = 0.01
) -> DataFrame:
    """Return the sensors that sent at least ``share`` of the readings in an arrival-time window.

    There are no false negatives, and no sensor below half of ``share`` is returned. Each task shuffles one
    frequent-items sketch per window, regardless of the number of sensors.
    """
    tolerance = share / 4
    num_counters = round(FREQUENCY_ERROR_FACTOR / tolerance)
    top_sensors = F.call_function(
        "approx_top_k", F.col("sensor_id"), F.lit(round(2 / share)), F.lit(num_counters)
    )
    aggregates = F.count("*").alias("window_cnt"), top_sensors.alias("busiest")
    window_stats = window_aggregate(
        READINGS.read(spark, data_dir), [], window, *aggregates, time="arrived_at"
    )
    return (
        window_stats.select(
            WINDOW_END_COL,
            "window_cnt",
            F.inline("busiest").alias("sensor_id", "cnt_estimate"),
        )
        .filter(F.col("cnt_estimate") >= F.col("window_cnt") * (share - tolerance))
        .select(WINDOW_END_COL, "sensor_id", "window_cnt", "cnt_estimate")
    )
