"""Fire alerts for hot readings while the smoke level is high. The smoke level applies to all sensors."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.cli import run_job
from tidewatch.functions.columns import is_true
from tidewatch.functions.times import window_end
from tidewatch.operators.callbacks import co_flat_map
from tidewatch.operators.duplicates import first_per_period
from tidewatch.operators.joins import join_control_as_of
from tidewatch.operators.ordered import with_lag
from tidewatch.operators.transforms import smoke_levels
from tidewatch.plans.slices import slice_hot_keys
from tidewatch.sources.feeds import ARRIVAL_ORDER, READINGS, SMOKE
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.carry import NO_STATE, BatchState
from tidewatch.streaming.options import Mode, RunOptions
from tidewatch.streaming.steps import FEED_COL, union_streams, feed, run_to_table


def is_hot() -> Column:
    return F.col("temperature") > rules.HOT_F


def is_smoky(level_col: str = "smoke_level") -> Column:
    return is_true(F.col(level_col) == rules.HIGH)


def get_smoke_max_wait(run: RunOptions, patience: timedelta | None) -> timedelta | None:
    """Return ``patience`` if set, otherwise the smoke idle timeout in follow mode or ``None`` (no timeout)."""
    return (
        rules.SMOKE_IDLE_TIMEOUT
        if patience is None and run.mode is Mode.FOLLOW
        else patience
    )


def detect_fire_alerts(
    readings: DataFrame,
    samples: DataFrame,
    time_col: str,
    patience: timedelta | None = None,
    state: BatchState = NO_STATE,
) -> DataFrame:
    """Return hot readings whose latest smoke sample as of ``time_col`` is high, with a ``message`` column."""
    joined = join_control_as_of(
        readings,
        smoke_levels(samples),
        ["smoke_level"],
        time_col,
        where=is_hot(),
        patience=patience,
        carry=state,
    )
    return joined.filter(is_smoky()).withColumn("message", F.lit(rules.FIRE_MESSAGE))


def fire_watch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    patience: timedelta | None = None,
) -> DataFrame:
    """Alert on streamed hot readings while the most recently received smoke level is high.

    Readings are buffered until the smoke feed catches up, so results do not depend on which feed's
    files arrive first. After the ``patience`` timeout, the last known level is used. The timeout
    defaults to five seconds in follow mode and is unlimited otherwise.
    """
    max_wait = get_smoke_max_wait(run, patience)

    def process_batch(both: DataFrame, state: BatchState) -> DataFrame:
        alerts = detect_fire_alerts(
            feed(both, "readings"), feed(both, "smoke"), "arrived_at", max_wait, state
        )
        return alerts.select("seq", "message", "ts")

    stream = _stream_readings_and_smoke(spark, data_dir, run).drop("sensor_id")
    folder = resolve_output_folder(spark, output)
    return run_to_table(
        stream,
        process_batch,
        folder,
        run,
        order=["arrived_at"],
        name="alerts",
        condense=_downsample_non_hot_readings,
    )


def fire_alert_once_per_episode(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    patience: timedelta | None = None,
) -> DataFrame:
    """Stream one fire alert per sensor and smoke episode, tagged with the sample that started the episode.

    Readings are buffered until the smoke feed catches up, as in ``fire_watch``.
    """
    max_wait = get_smoke_max_wait(run, patience)

    def on_smoke(samples: DataFrame, state: BatchState) -> DataFrame:
        levels = smoke_levels(samples).select(*ARRIVAL_ORDER, "smoke_level")
        lagged = with_lag(
            slice_hot_keys(state.reuse(levels), [], ARRIVAL_ORDER),
            ["smoke_level"],
            state,
        )
        changes = lagged.rows.filter(is_smoky() != is_smoky("previous_smoke_level"))
        return changes.withColumn("episode_seq", F.when(is_smoky(), F.col("seq")))

    def on_hot_readings(readings: DataFrame, state: BatchState) -> DataFrame:
        alerts = readings.filter(F.col("episode_seq").isNotNull()).select(
            *ARRIVAL_ORDER, "sensor_id", "ts", "episode_seq"
        )
        return first_per_period(
            alerts, ["sensor_id"], "episode_seq", ARRIVAL_ORDER, state
        ).drop("arrived_at")

    def process_batch(both: DataFrame, state: BatchState) -> DataFrame:
        readings = feed(both, "readings")
        samples = feed(both, "smoke")
        return co_flat_map(
            readings,
            samples,
            on_smoke,
            on_hot_readings,
            ["episode_seq"],
            where=is_hot(),
            patience=max_wait,
            carry=state,
        )

    stream = _stream_readings_and_smoke(spark, data_dir, run)
    return run_to_table(
        stream,
        process_batch,
        resolve_output_folder(spark, output),
        run,
        order=ARRIVAL_ORDER,
        name="alerts",
    )


def latest_smoke_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored reading with the smoke level and sample sequence number as of its event time."""
    levels = smoke_levels(SMOKE.read(spark, data_dir)).withColumn(
        "smoke_seq", F.col("seq")
    )
    readings = READINGS.read(spark, data_dir).drop("arrived_at")
    return join_control_as_of(readings, levels, ["smoke_level", "smoke_seq"]).fillna(
        {"smoke_level": rules.LOW}
    )


def fire_alerts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the fire alerts from stored readings and samples, by event time."""
    return detect_fire_alerts(
        READINGS.read(spark, data_dir), SMOKE.read(spark, data_dir), "ts"
    ).select("message", "ts")


def fire_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the streaming job's missed and spurious alerts by comparing arrival-time and event-time results."""
    levels = smoke_levels(SMOKE.read(spark, data_dir)).withColumn(
        "live_level", F.col("smoke_level")
    )
    hot_readings = READINGS.read(spark, data_dir).filter(is_hot()).drop("temperature")
    joined_by_arrival = join_control_as_of(
        hot_readings, levels, ["live_level"], "arrived_at"
    )
    joined = join_control_as_of(joined_by_arrival, levels, ["smoke_level"], "ts")
    verdict = F.when(is_smoky(), "missed").otherwise("spurious")
    return joined.filter(is_smoky() != is_smoky("live_level")).select(
        "seq", "sensor_id", "ts", verdict.alias("verdict")
    )


def _stream_readings_and_smoke(
    spark: SparkSession, data_dir: str, run: RunOptions
) -> DataFrame:
    return union_streams(
        readings=READINGS.stream(spark, data_dir, run),
        smoke=SMOKE.stream(spark, data_dir, run),
    )


def _downsample_non_hot_readings(both: DataFrame) -> DataFrame:
    """Downsample non-hot readings to the first and last arrival per second, as they only track feed progress."""
    is_non_hot = is_true(~is_hot())
    by_second = both.filter(is_non_hot).groupBy(
        FEED_COL, window_end("arrived_at", timedelta(seconds=1))
    )
    bounds = by_second.agg(
        F.array_distinct(F.array(F.min("arrived_at"), F.max("arrived_at"))).alias(
            "_ends"
        )
    )
    progress_markers = bounds.select(FEED_COL, F.explode("_ends").alias("arrived_at"))
    return both.filter(~is_non_hot).unionByName(
        progress_markers, allowMissingColumns=True
    )


def main() -> None:
    run_job(fire_watch)


if __name__ == "__main__":
    main()
