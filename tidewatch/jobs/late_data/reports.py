"""Replay the watermark over stored readings to evaluate watermark delays and late-data policies."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.functions.measures import greatest
from tidewatch.functions.times import (
    MILLISECOND,
    millis_between,
    shift_timestamp,
    window_end,
)
from tidewatch.operators.lateness import aggregate_with_allowed_lateness, label_firings
from tidewatch.operators.ordered import with_running_aggregates
from tidewatch.operators.watermarks import (
    WATERMARK_COL,
    EventTime,
    assign_periodic_watermark,
    assign_watermark,
    assign_window_watermark,
    is_window_closed,
    is_behind,
)
from tidewatch.operators.windows import WINDOW_END_COL, assign_tumbling_window
from tidewatch.plans.slices import slice_hot_keys
from tidewatch.sources.feeds import READINGS

NO_DELAY = EventTime(delay=timedelta(0))
CANDIDATE_DELAYS = tuple(timedelta(seconds=seconds) for seconds in (0, 1, 2, 5, 10, 30))
CANDIDATE_LATENESSES = (timedelta(0), rules.ALLOWED_LATENESS)
DISORDER_QUANTILES_PER_MILLE = (500, 900, 950, 990, 995)

# The rank error of an approximate quantile is at most the number of readings divided by this value.
SKETCH_ACCURACY = 5000


def reading_watermarks(
    spark: SparkSession, data_dir: str, *, delay: timedelta = rules.WATERMARK_DELAY
) -> DataFrame:
    """Return each stored reading's watermark at arrival, with behind-watermark and window-closed flags."""
    return _read_watermarked_readings(spark, data_dir, delay).select(
        "seq",
        "sensor_id",
        "ts",
        WATERMARK_COL,
        is_behind().alias("is_behind"),
        is_window_closed(WINDOW_END_COL).alias("window_closed"),
    )


def batch_watermarks(
    spark: SparkSession, data_dir: str, *, period: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Report progress and late counts per arrival-time ``period``, advancing the watermark only between periods."""
    readings = READINGS.read(spark, data_dir).select(
        "ts", window_end("arrived_at", period).alias("batch_end")
    )
    return (
        assign_tumbling_window(
            assign_periodic_watermark(readings, "batch_end"), rules.COUNT_WINDOW
        )
        .groupBy("batch_end", WATERMARK_COL)
        .agg(
            F.count("*").alias("cnt"),
            F.count_if(is_behind()).alias("behind_cnt"),
            F.count_if(is_window_closed(WINDOW_END_COL)).alias("closed_cnt"),
        )
    )


def window_firings_history(
    spark: SparkSession, data_dir: str, *, lateness: timedelta = rules.ALLOWED_LATENESS
) -> DataFrame:
    """Rebuild the update policy's firings from stored readings, labelled first or update within each window."""
    firings = aggregate_with_allowed_lateness(
        READINGS.read(spark, data_dir), ["sensor_id"], lateness=lateness
    )
    labelled = label_firings(firings, ["sensor_id"], scope="window")
    return labelled.select("sensor_id", WINDOW_END_COL, "cnt", "late_seq", "label")


def lateness_by_sensor(
    spark: SparkSession,
    data_dir: str,
    *,
    delay: timedelta = rules.WATERMARK_DELAY,
    lateness: timedelta = rules.ALLOWED_LATENESS,
) -> DataFrame:
    """Count the readings per sensor that each late-data policy would flag, divert or drop."""
    is_closed = is_window_closed(WINDOW_END_COL)
    is_expired = is_window_closed(WINDOW_END_COL, lateness)
    return (
        _read_watermarked_readings(spark, data_dir, delay)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("cnt"),
            F.count_if(~is_closed).alias("on_time_cnt"),
            F.count_if(is_closed & ~is_expired).alias("updating_cnt"),
            F.count_if(is_expired).alias("dropped_cnt"),
            F.count_if(is_behind()).alias("behind_cnt"),
            F.max(_watermark_lag_millis()).alias("max_behind_ms"),
        )
    )


def watermark_pace_setters(
    spark: SparkSession, data_dir: str, *, delay: timedelta = rules.WATERMARK_DELAY
) -> DataFrame:
    """Report which sensors advance the watermark, and how many readings from other sensors they make late.

    One fast clock can make a whole fleet late. Each reading's watermark is attributed to the sensor that first
    reported the maximum event time so far; ``paced_cnt`` counts all readings that arrived under its watermarks.
    """
    leader_key = F.struct("ts", F.bitwise_not("seq").alias("earliness"), "sensor_id")
    in_arrival_order = slice_hot_keys(READINGS.read(spark, data_dir), [], ["seq"])
    with_leader = with_running_aggregates(
        in_arrival_order, {"leader": greatest(leader_key)}, inclusive=False
    ).rows
    is_other_sensor = F.col("sensor_id") != F.col("leader.sensor_id")
    return (
        with_leader.filter(F.col("leader").isNotNull())
        .withColumn(WATERMARK_COL, shift_timestamp("leader.ts", -delay))
        .select(
            "leader.sensor_id", (is_other_sensor & is_behind()).alias("left_behind")
        )
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("paced_cnt"),
            F.count_if("left_behind").alias("left_behind_cnt"),
        )
    )


def watermark_delay_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    delays: Sequence[timedelta] = CANDIDATE_DELAYS,
    latenesses: Sequence[timedelta] = CANDIDATE_LATENESSES,
) -> DataFrame:
    """Count on-time, updating and dropped readings for each pair of watermark delay and allowed lateness.

    A reading's outcome depends on how far the maximum event time seen is past its window end, so one pass
    with a zero-delay watermark covers all pairs.
    """
    thresholds = sorted(
        {*delays, *(delay + lateness for delay in delays for lateness in latenesses)}
    )
    watermarked = assign_window_watermark(
        READINGS.read(spark, data_dir), NO_DELAY, rules.COUNT_WINDOW, thresholds
    )
    late_counts = F.array(
        *(
            F.count_if(is_window_closed(WINDOW_END_COL, threshold))
            for threshold in thresholds
        )
    )
    counts = assign_tumbling_window(watermarked, rules.COUNT_WINDOW).agg(
        F.count("*").alias("cnt"), late_counts.alias("overrun")
    )

    def build_result_struct(delay: timedelta, lateness: timedelta) -> Column:
        closed_cnt, expired_cnt = (
            F.col("overrun")[thresholds.index(threshold)]
            for threshold in (delay, delay + lateness)
        )
        return F.struct(
            F.lit(delay // MILLISECOND).alias("delay_ms"),
            F.lit(lateness // MILLISECOND).alias("lateness_ms"),
            (F.col("cnt") - closed_cnt).alias("on_time_cnt"),
            (closed_cnt - expired_cnt).alias("updating_cnt"),
            expired_cnt.alias("dropped_cnt"),
        )

    return counts.select(
        F.inline(
            F.array(
                *(
                    build_result_struct(delay, lateness)
                    for delay in delays
                    for lateness in latenesses
                )
            )
        )
    )


def approx_disorder_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag behind the maximum event time seen, to help choose a watermark delay."""
    estimates = F.percentile_approx(
        _watermark_lag_millis(),
        [per_mille / 1000 for per_mille in DISORDER_QUANTILES_PER_MILLE],
        SKETCH_ACCURACY,
    )
    watermarked = assign_watermark(READINGS.read(spark, data_dir), NO_DELAY)
    lag_stats = watermarked.agg(F.count("*").alias("cnt"), estimates.alias("estimates"))
    delay_by_quantile = F.explode(
        F.map_from_arrays(F.lit(list(DISORDER_QUANTILES_PER_MILLE)), "estimates")
    ).alias("per_mille", "delay_ms")
    return lag_stats.select("cnt", delay_by_quantile).select(
        "per_mille", "cnt", "delay_ms"
    )


def _read_watermarked_readings(
    spark: SparkSession, data_dir: str, delay: timedelta
) -> DataFrame:
    return assign_tumbling_window(
        assign_watermark(READINGS.read(spark, data_dir), EventTime(delay=delay)),
        rules.COUNT_WINDOW,
    )


def _watermark_lag_millis() -> Column:
    return F.greatest(millis_between("ts", WATERMARK_COL), F.lit(0))
