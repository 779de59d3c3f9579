"""Test that the task count for cached data depends on its size, not on the number of shuffle partitions."""

from contextlib import closing

from pyspark.sql import functions as F

from tests.helpers import configured, values
from tidewatch.streaming.carry import BatchState

MANY_PARTITIONS = {"spark.sql.shuffle.partitions": "64"}


def test_small_cached_dataframe_has_single_partition(spark):
    with configured(spark, MANY_PARTITIONS), closing(BatchState({})) as carry:
        counts_df = carry.reuse(spark.range(1000).groupBy(F.col("id") % 500).count())
        assert values(counts_df, "count") == [2] * 500
        assert counts_df.rdd.getNumPartitions() == 1
