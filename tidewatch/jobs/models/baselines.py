"""Per-sensor temperature baselines and sensor clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.clustering import k_means
from tidewatch.operators.statistics import sigma_clip
from tidewatch.sources.feeds import READINGS


def clipped_baselines(
    spark: SparkSession, data_dir: str, *, sigmas: float = 3.0
) -> DataFrame:
    """Compute each sensor's temperature mean and standard deviation, sigma clipping until no outliers remain."""
    clipped = sigma_clip(
        READINGS.read(spark, data_dir), ["sensor_id"], "temperature", sigmas
    )
    return clipped.withColumnsRenamed(
        {"passes": "rounds", "mean": "mean_f", "sd": "sd_f"}
    )


def sensor_clusters(
    spark: SparkSession, data_dir: str, *, climates: int = 4, tolerance: float = 0.1
) -> DataFrame:
    """Group sensors into ``climates`` clusters with k-means on their temperature mean and standard deviation."""
    profiles = (
        READINGS.read(spark, data_dir)
        .groupBy("sensor_id")
        .agg(
            F.avg("temperature").alias("mean_f"),
            F.stddev_pop("temperature").alias("sd_f"),
        )
    )
    return k_means(profiles, "sensor_id", ["mean_f", "sd_f"], climates, tolerance)
