"""Test that range partitioning preserves all rows and the order across ranges, and shuffles only when needed."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.helpers import sum_stage_metric, values
from tidewatch.sinks.logs import RANGE_COL, write_ranges

ROWS = 2000
NUM_RANGES = 20
ORDER_COLUMNS = ["at", "seq"]


def log(spark, order_expr):
    return spark.range(ROWS, numPartitions=5).select(
        F.expr(order_expr).alias("at"), F.col("id").alias("seq")
    )


def run_range_partitioning(df, folder):
    """Write ``df`` as range partitions and return the stored DataFrame and the number of shuffled rows."""

    def write():
        write_ranges(
            df,
            folder / "ranges",
            ORDER_COLUMNS,
            NUM_RANGES,
            files_per_range=2,
            sort=False,
        )

    shuffled_count = sum_stage_metric(df.sparkSession, write, "shuffleWriteRecords")
    return (
        df.sparkSession.read.schema(df.schema).parquet((folder / "ranges").path),
        shuffled_count,
    )


@pytest.mark.parametrize(
    ("at", "needs_shuffle"),
    [
        pytest.param("timestamp_millis(id - 1000)", False, id="in order"),
        pytest.param(
            "timestamp_millis(id div 400 * 400 + id * 37 % 400)",
            False,
            id="unordered within files",
        ),
        pytest.param(
            "timestamp_millis(if(id % 50 = 0, null, id div 3))",
            False,
            id="some nulls and ties",
        ),
        pytest.param("4611686018427387904 + id * 300", False, id="finer than a double"),
        pytest.param(
            "timestamp_millis(id * 37 % 2000)", True, id="unordered across files"
        ),
        pytest.param("timestamp_millis(greatest(id, 400))", True, id="a fifth tied"),
        pytest.param(
            "timestamp_millis(if(id < 400, null, id))", True, id="a fifth null"
        ),
        pytest.param("string(id)", True, id="text"),
    ],
)
def test_ranges_are_balanced_and_ordered(spark, folder, at, needs_shuffle):
    df = log(spark, at)
    stored_df, shuffled_count = run_range_partitioning(df, folder)
    assert shuffled_count == (ROWS if needs_shuffle else 0)
    assert values(stored_df, *ORDER_COLUMNS) == values(df, *ORDER_COLUMNS)
    range_ids = [
        range_id
        for [range_id] in stored_df.orderBy(*ORDER_COLUMNS).select(RANGE_COL).collect()
    ]
    assert all(previous <= current for previous, current in pairwise(range_ids))
    assert max(map(range_ids.count, set(range_ids))) <= 1.1 * ROWS / NUM_RANGES
    assert (
        max(values(stored_df.groupBy("_metadata.file_path").count(), "count"))
        <= 0.55 * ROWS / NUM_RANGES
    )


def test_duplicate_rows_stay_in_same_range(spark, folder):
    df = log(spark, "timestamp_millis(id)")
    stored_df, shuffled_count = run_range_partitioning(df.union(df), folder)
    assert shuffled_count == 0
    assert values(stored_df.groupBy("seq", RANGE_COL).count(), "count") == [2] * ROWS


@pytest.mark.parametrize("size", [0, 1, 3])
def test_handles_fewer_rows_than_ranges(spark, folder, size):
    stored_df, _ = run_range_partitioning(
        log(spark, "timestamp_millis(id)").filter(F.col("seq") < size), folder
    )
    assert values(stored_df, "seq") == list(range(size))
