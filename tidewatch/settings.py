"""Size thresholds that select an operator's execution strategy. They affect speed and memory, never results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark configuration under ``key``."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the effective value in the Spark session of ``df``."""
        return self.in_session(df.sparkSession)

    def in_session(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum row count for a key to be worth splitting into slices.
MIN_HOT_ROWS = IntSetting("spark.tidewatch.minHotRows", 50_000)

# Below this row count, processing a key in one task is faster than summarizing it slice by slice.
MIN_SUMMARIZED_ROWS = IntSetting("spark.tidewatch.minSummarizedRows", 1_000_000)

# Maximum row count of a group processed in memory by a single task.
MAX_GROUP_ROWS = IntSetting("spark.tidewatch.maxGroupRows", 1_000_000)

# Target number of rows per task when sorting or grouping an entire table at once.
ROWS_PER_TASK = IntSetting("spark.tidewatch.taskRows", 1_000_000)

# Maximum row count of a narrow summary table, such as one row per clock tick, that is broadcast for lookups.
MAX_LOOKUP_ROWS = IntSetting("spark.tidewatch.maxLookupRows", 2_000_000)

# Maximum row count of a table that is broadcast for a join.
MAX_BROADCAST_ROWS = IntSetting("spark.tidewatch.maxBroadcastRows", 200_000)

# Input bytes per cluster core that a stream processes between checkpoints, roughly a few seconds of work.
STEP_BYTES_PER_CORE = IntSetting("spark.tidewatch.stepBytesPerCore", 8 << 20)

# Number of preceding rows used to warm up a fold's state for each slice of a hot key.
WARM_UP_ROWS = IntSetting("spark.tidewatch.warmUpRows", 1_000)
