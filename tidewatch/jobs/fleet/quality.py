"""Per-sensor data quality reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.times import MILLISECOND, millis_between, shift_timestamp
from tidewatch.operators.rolling import with_previous_value
from tidewatch.sources.feeds import ARRIVAL_ORDER, READINGS

# Longer than any real delivery delay, so a larger lag indicates a sensor clock reset.
CLOCK_RESET_THRESHOLD = timedelta(days=1)


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's invalid rows, duplicates, timestamps with conflicting values and longest arrival gap."""
    raw_readings = READINGS.read_raw(spark, data_dir).filter(
        F.col("sensor_id").isNotNull()
    )
    return _count_defects(raw_readings).join(
        _summarize_arrival_gaps(READINGS.valid(raw_readings)), "sensor_id", "left"
    )


def sensor_clock_offsets(
    spark: SparkSession, data_dir: str, *, tolerance: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Detect sensor clock skew, which makes either that sensor's readings or all other sensors' readings late.

    Network latency is never negative, so the fastest delivery gives the best skew estimate: ``offset_ms``
    is the maximum of event time minus arrival time. ``reset_cnt`` counts readings timestamped more than
    a day before arrival. If there are any, ``clock`` is ``reset``; otherwise it is ``ahead``, ``behind``
    or ``in step``.
    """
    offset = F.col("offset_ms")
    limit_ms = tolerance // MILLISECOND
    fault = (
        F.when(F.col("reset_cnt") > 0, "reset")
        .when(offset > limit_ms, "ahead")
        .when(offset < -limit_ms, "behind")
    )
    return (
        READINGS.read(spark, data_dir)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("cnt"),
            F.count_if(
                F.col("ts") < shift_timestamp("arrived_at", -CLOCK_RESET_THRESHOLD)
            ).alias("reset_cnt"),
            F.max(millis_between("arrived_at", "ts")).alias("offset_ms"),
        )
        .withColumn("clock", fault.otherwise("in step"))
    )


def _count_defects(readings: DataFrame) -> DataFrame:
    is_valid = F.col("is_valid")
    copies = F.col("copies")
    counts_by_value = readings.groupBy(
        "sensor_id", "ts", "temperature", READINGS.is_valid().alias("is_valid")
    ).agg(F.count("*").alias("copies"))
    counts_by_timestamp = counts_by_value.groupBy("sensor_id", "ts").agg(
        F.sum(copies).alias("rows"),
        F.sum(F.when(is_valid, copies).otherwise(0)).alias("valid_rows"),
        F.count_if(is_valid).alias("values"),
    )
    return counts_by_timestamp.groupBy("sensor_id").agg(
        F.sum("rows").alias("total_cnt"),
        F.sum(F.col("rows") - F.col("valid_rows")).alias("invalid_cnt"),
        F.sum(F.col("valid_rows") - F.col("values")).alias("resent_cnt"),
        F.count_if(F.col("values") > 1).alias("conflict_cnt"),
    )


def _summarize_arrival_gaps(readings: DataFrame) -> DataFrame:
    arrivals = with_previous_value(
        readings.select("sensor_id", *ARRIVAL_ORDER),
        ["sensor_id"],
        ["arrived_at"],
        ARRIVAL_ORDER,
    )
    return arrivals.groupBy("sensor_id").agg(
        F.max("arrived_at").alias("last_arrived_at"),
        F.max(millis_between("previous_arrived_at", "arrived_at")).alias(
            "longest_silence_ms"
        ),
    )
