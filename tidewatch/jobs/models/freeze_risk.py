"""Train a model that predicts freezing temperatures a few seconds ahead."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.operators.classification import assemble_features, train_and_score
from tidewatch.operators.windows import WINDOW_END_COL, window_aggregate
from tidewatch.sinks.tables import VersionedOutput
from tidewatch.sources.feeds import READINGS
from tidewatch.storage import materialize, resolve_output_folder

HORIZON_SECONDS = 5
RECENT_SECONDS = 5
LOOKBACK_SECONDS = 30

# Windows ending at or after this second of each minute form the holdout set.
HOLD_OUT_FROM_SECOND = 45


def freeze_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    retrain: bool = True
) -> DataFrame:
    """Train and save a model that predicts a freeze within five seconds, and score each non-freezing second.

    ``held_out`` rows are excluded from training so they can be used for evaluation. If
    ``retrain`` is false, the model saved under ``output`` by an earlier run is used.
    """
    examples = materialize(build_freeze_examples(READINGS.read(spark, data_dir)))
    model_store = VersionedOutput(resolve_output_folder(spark, output) / "model")
    return train_and_score(
        examples, F.when(~F.col("held_out"), F.col("froze_next")), model_store, retrain
    )


def build_freeze_examples(readings: DataFrame) -> DataFrame:
    """Build one example per sensor and non-freezing second, with lookback features and the ``froze_next`` label.

    Readings are aggregated per second before the window frames are applied, so high-volume sensors get no extra weight.
    """
    per_second = window_aggregate(
        readings,
        ["sensor_id"],
        timedelta(seconds=1),
        F.min("temperature").alias("min_f"),
        F.max("temperature").alias("max_f"),
        F.avg("temperature").alias("mean_f"),
    ).withColumn("second", F.unix_seconds(WINDOW_END_COL))

    sensor_window = Window.partitionBy("sensor_id").orderBy("second")
    is_freezing = F.col("min_f") < rules.FREEZING_F
    margin = F.col("min_f") - rules.FREEZING_F
    trend = F.tanh(
        F.col("mean_f")
        - F.avg("mean_f").over(sensor_window.rangeBetween(-RECENT_SECONDS, -1))
    )
    features = [
        F.log1p(margin),
        F.exp(-margin),
        F.exp(-margin / 4),
        trend * F.exp(-margin / 4),
        F.log1p(F.col("max_f") - F.col("min_f")),
        F.bool_or(is_freezing).over(sensor_window.rangeBetween(-RECENT_SECONDS, -1)),
        F.avg(is_freezing.cast("int")).over(
            sensor_window.rangeBetween(-LOOKBACK_SECONDS, -1)
        ),
    ]
    return per_second.select(
        "sensor_id",
        WINDOW_END_COL,
        "min_f",
        F.bool_or(is_freezing)
        .over(sensor_window.rangeBetween(1, HORIZON_SECONDS))
        .alias("froze_next"),
        (F.pmod("second", F.lit(60)) >= HOLD_OUT_FROM_SECOND).alias("held_out"),
        assemble_features(features),
    ).filter(~is_freezing)
