"""Detect anomalous streaming windows using per-sensor baselines instead of fixed thresholds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.functions.measures import (
    Measures,
    greatest,
    least,
    aggregate_exprs,
    row_count,
    total,
)
from tidewatch.operators.windows import (
    WINDOW_END_COL,
    aggregate_closed_windows,
    window_aggregate,
)
from tidewatch.plans.groups import broadcast_if_small
from tidewatch.sinks.tables import AppendTable, VersionedOutput
from tidewatch.sources.feeds import READINGS
from tidewatch.sources.history import read_history_and_stream
from tidewatch.storage import cached, resolve_output_folder
from tidewatch.streaming.carry import BatchState
from tidewatch.streaming.options import RunOptions
from tidewatch.streaming.steps import run_steps

FEATURE_COLUMNS = ("mean_f", "range_f")

# Sensors with fewer historical windows than this fall back to the fleet-wide profile.
MIN_WINDOWS = 5

# The quantiles at -1, 0 and +1 standard deviations from the mean of a normal distribution.
SIGMA_QUANTILES = [0.1587, 0.5, 0.8413]

# Lower bound on a feature's spread, in degrees, so that tiny changes in a stable sensor aren't flagged.
MIN_SPREAD_F = 0.5


def sensor_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    history_until: int | None = None,
    window: timedelta = rules.COUNT_WINDOW,
    threshold: float = 5.0,
) -> DataFrame:
    """Fit unsupervised profiles of each sensor's temperature mean and range, then score streamed windows.

    Readings up to the seq ``history_until`` (by default, the first half of the log) are used for training;
    all later ones are streamed. ``score`` is the largest robust z-score among the window's features, and
    ``cause`` identifies that feature. The profiles are saved and reused when the job resumes.
    Readings that arrive after their window was scored go to a side output.
    """
    folder = resolve_output_folder(spark, output)
    history, stream = read_history_and_stream(
        READINGS, spark, data_dir, folder, run, history_until
    )
    profile_store = VersionedOutput(folder / "profiles")
    if not profile_store.exists():
        with cached(
            _compute_features(
                window_aggregate(
                    history,
                    ["sensor_id"],
                    window,
                    *aggregate_exprs(_temperature_measures()),
                )
            )
        ) as windows:
            profile_store.replace(fit_profiles(windows))
    profiles = profile_store.read()
    fleet_profile = profiles.filter(F.col("sensor_id").isNull()).first()
    sensor_profiles = broadcast_if_small(profiles, profiles.count())
    scores_table = AppendTable(folder / "scores")
    late_table = AppendTable(folder / rules.LATE_OUTPUT)

    def process_batch(
        readings: DataFrame, state: BatchState
    ) -> dict[AppendTable, DataFrame]:
        closed_windows, late = aggregate_closed_windows(
            readings, ["sensor_id"], window, _temperature_measures(), carry=state
        )
        scored = score_windows(
            _compute_features(closed_windows), sensor_profiles, fleet_profile
        )
        return {
            scores_table: scored.withColumn("is_anomaly", F.col("score") > threshold),
            late_table: late,
        }

    run_steps(stream.drop("arrived_at"), process_batch, folder, run, order=["seq"])
    return scores_table.read()


def fit_profiles(windows: DataFrame) -> DataFrame:
    """Estimate each feature's median and spread per sensor, plus a fleet-wide row with a null ``sensor_id``.

    The estimates use quantiles, so they are robust to outliers in the history.
    """
    estimates = []
    for feature in FEATURE_COLUMNS:
        quantiles = F.percentile_approx(feature, SIGMA_QUANTILES, 1000)
        spread = F.greatest((quantiles[2] - quantiles[0]) / 2, F.lit(MIN_SPREAD_F))
        estimates += [
            quantiles[1].alias(f"usual_{feature}"),
            spread.alias(f"spread_{feature}"),
        ]
    sensor_profiles = windows.groupBy("sensor_id").agg(
        F.count("*").alias("windows"), *estimates
    )
    fleet_profile = windows.agg(F.count("*").alias("windows"), *estimates)
    return sensor_profiles.filter(F.col("windows") >= MIN_WINDOWS).unionByName(
        fleet_profile, allowMissingColumns=True
    )


def score_windows(
    windows: DataFrame, profiles: DataFrame, fleet_profile: Row
) -> DataFrame:
    """Add ``score``, ``cause`` and ``basis`` (sensor or fleet profile). Without any history, all scores are zero."""

    def z_score(feature: str) -> Column:
        median, spread = (
            F.coalesce(col_name, F.lit(fleet_profile[col_name]))
            for col_name in (f"usual_{feature}", f"spread_{feature}")
        )
        return F.coalesce((F.col(feature) - median) / spread, F.lit(0.0))

    # The range score is one-sided: a narrow range is normal for any window with few readings.
    level_score = F.abs(z_score("mean_f"))
    range_score = z_score("range_f")
    return windows.join(profiles, "sensor_id", "left").select(
        *windows.columns,
        F.greatest(level_score, range_score).alias("score"),
        F.when(range_score > level_score, "range").otherwise("level").alias("cause"),
        F.when(F.col("windows").isNull(), "fleet").otherwise("sensor").alias("basis"),
    )


def _temperature_measures() -> Measures:
    temperature = F.col("temperature")
    return {
        "cnt": row_count(),
        "sum": total(temperature),
        "min": least(temperature),
        "max": greatest(temperature),
    }


def _compute_features(window_stats: DataFrame) -> DataFrame:
    mean_f = F.col("sum") / F.col("cnt")
    range_f = F.col("max") - F.col("min")
    return window_stats.select(
        "sensor_id",
        WINDOW_END_COL,
        "cnt",
        mean_f.alias("mean_f"),
        range_f.alias("range_f"),
    )
