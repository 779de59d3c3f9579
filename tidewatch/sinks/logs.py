"""Writers that range-partition a log by its sort order, so it can be read one range at a time."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from tidewatch.storage import (
    Folder,
    estimate_size_bytes,
    overridden,
    estimate_row_bytes,
)

RANGE_COL = "range"

# Maximum number of ranges one task writes to. This many open files use about as much memory as sorting one of them.
MAX_RANGES_PER_TASK = 12

# Sample sizes for estimating range boundaries. These only affect how balanced the ranges are.
SAMPLES_PER_RANGE = 400
MAX_SAMPLES = 250_000

_UNSORTED_WRITE_CONF = {
    # A task sorts its remaining rows once it has this many files open. Sampling may miss a few of its ranges.
    "spark.sql.maxConcurrentOutputFileWriters": str(2 * MAX_RANGES_PER_TASK),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def write_ranges(
    df: DataFrame,
    folder: Folder,
    order: Sequence[str],
    num_ranges: int,
    files_per_range: int = 1,
    *,
    sort: bool = True,
    like: DataFrame | None = None,
) -> None:
    """Write ``df`` to similarly sized ``range=<n>`` partitions that cover consecutive ranges of ``order``.

    With ``sort=False``, a range may be unsorted and span more files. This avoids a shuffle if each
    task reads rows from only a few ranges, as is the case for files written in arrival order.
    If ``df`` is aggregated from another DataFrame, pass that as ``like`` to sample it for this check instead.
    """
    if not sort and _try_write_without_shuffle(
        df, df if like is None else like, folder, order[0], num_ranges, files_per_range
    ):
        return
    (
        _repartition_by_salted_range(df, order, num_ranges * files_per_range)
        .withColumn(RANGE_COL, F.floor(F.spark_partition_id() / files_per_range))
        .sortWithinPartitions(RANGE_COL, *order)
        .write.partitionBy(RANGE_COL)
        .parquet(folder.path)
    )


def write_ranges_in_chunks(
    df: DataFrame,
    folder: Folder,
    order: Sequence[str],
    num_ranges: int,
    files_per_range: int,
    chunks_per_file: int,
) -> None:
    """Write ranges like ``write_ranges``, for files too large to sort in a single task.

    A row takes about ten times more space in a sort than on disk. Each chunk of a file is therefore sorted
    by its own task and shuffled as compressed batches to the writer task, which only orders the batches.
    """
    if chunks_per_file <= 1:
        write_ranges(df, folder, order, num_ranges, files_per_range)
        return
    num_files = num_ranges * files_per_range
    sorted_df = (
        _repartition_by_salted_range(df, order, num_files * chunks_per_file)
        .sortWithinPartitions(*order)
        .mapInArrow(_compress_batches, "number long, batch binary")
        .withColumn("piece", F.spark_partition_id())
        .repartitionById(
            num_files, F.floor(F.col("piece") / chunks_per_file).cast("int")
        )
        .sortWithinPartitions("piece", "number")
        .mapInArrow(_decompress_batches, df.schema)
        .withColumn(RANGE_COL, F.floor(F.spark_partition_id() / files_per_range))
    )
    # Without this, Spark sorts each task's rows by range even though they all belong to the same one.
    with overridden(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        sorted_df.write.partitionBy(RANGE_COL).parquet(folder.path)


def _try_write_without_shuffle(
    df: DataFrame,
    like: DataFrame,
    folder: Folder,
    order_col: str,
    num_ranges: int,
    files_per_range: int,
) -> bool:
    """Try to write ``df`` in ranges of ``order_col`` without a shuffle. Return whether it was written."""
    data_type = df.schema[order_col].dataType
    if not isinstance(data_type, IntegralType | TimestampType):
        return False
    numeric_key = (
        F.unix_micros(order_col) if data_type == TimestampType() else F.col(order_col)
    )
    # Null sort keys come first.
    position = F.coalesce(numeric_key.cast("double"), F.lit(-(2.0**64))).alias(
        "_position"
    )

    sample_bytes = min(
        num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES
    ) * estimate_row_bytes(like)
    sample_fraction = sample_bytes / max(estimate_size_bytes(like), sample_bytes)
    samples = (
        like.sample(sample_fraction, seed=0)
        .select(position, F.spark_partition_id().alias("task"))
        .toArrow()
    )
    boundaries = _compute_range_boundaries(samples.to_pandas(), num_ranges)
    if not boundaries:
        return False

    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_position",
        outputCol=RANGE_COL,
    )
    bucketed_df = bucketizer.transform(df.select("*", position)).select(
        *df.columns, F.col(RANGE_COL).cast("int")
    )
    rows_per_file = math.ceil(
        samples.num_rows / sample_fraction / (num_ranges * files_per_range)
    )
    with overridden(df.sparkSession, _UNSORTED_WRITE_CONF):
        bucketed_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            RANGE_COL
        ).parquet(folder.path)
    return True


def _compute_range_boundaries(samples: pd.DataFrame, num_ranges: int) -> list[float]:
    """Return the lower bound of each range except the first.

    Return an empty list if duplicate positions skew a range or a task spans too many ranges.
    """
    if samples.empty:
        return []
    boundaries = np.unique(
        np.quantile(
            samples["_position"], np.arange(1, num_ranges) / num_ranges, method="higher"
        )
    )
    range_ids = pd.Series(np.searchsorted(boundaries, samples["_position"], "right"))
    is_balanced = range_ids.value_counts().max() <= math.ceil(
        1.1 * len(samples) / num_ranges
    )
    is_clustered = (
        range_ids.groupby(samples["task"]).nunique().max() <= MAX_RANGES_PER_TASK
    )
    return boundaries.tolist() if is_balanced and is_clustered else []


def _repartition_by_salted_range(
    df: DataFrame, order: Sequence[str], num_partitions: int
) -> DataFrame:
    # Null sort keys come first. Salt them so they don't all end up in one file.
    null_salt = F.when(F.col(order[0]).isNull(), F.xxhash64(*df.columns))
    return df.repartitionByRange(num_partitions, *order, null_salt)


def _compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch_index, batch in enumerate(batches):
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {"number": [batch_index], "batch": [buffer.getvalue().to_pybytes()]}
        )


def _decompress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for compressed_batch in batch["batch"]:
            yield from pa.ipc.open_stream(compressed_batch.as_py())
