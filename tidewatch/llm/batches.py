"""Helpers for processing Arrow batches with NumPy in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# NumPy needs tens of bytes of working memory per byte of text.
CHUNK_BYTES = 1 << 20
# The JVM and the Python worker each hold several copies of a batch and don't release the memory afterwards.
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless the session already sets one. Spark's default assumes narrow rows."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(conf_key, spark.conf.get(conf_key, str(BATCH_BYTES)))


def map_texts(
    texts: Column,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a vectorized ``kernel`` to ``texts`` in chunks, returning one result per text. Texts must not be null."""

    @F.arrow_udf(result_type)
    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(batch[chunk]) for chunk in chunk_slices(batch, chunk_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return apply(texts)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Repartition by the integer ``keys`` and apply ``kernel`` to blocks of about ``block_rows`` rows.

    Groups are never split across blocks, so the caller must bound the group size.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(kernel, rebatch_by_group(batches, keys, block_rows))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup ``batches`` into blocks without splitting consecutive rows that have equal ``keys``."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= block_rows:
            block = pa.concat_batches(buffer)
            last_group_start = group_bounds(block, keys)[-2]
            if last_group_start:
                yield block[:last_group_start]
            buffer = [block[last_group_start:]]
            num_rows = num_rows - last_group_start
    if num_rows:
        yield pa.concat_batches(buffer)


def group_bounds(block: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_bounds(*(block[key].to_numpy() for key in keys))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all ``columns``, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of ``texts``, each exceeding ``chunk_bytes`` by at most one text.

    Texts may also be lists of IDs, in which case each ID counts as one byte.
    """
    sizes = (
        texts.value_lengths()
        if pa.types.is_nested(texts.type)
        else pc.binary_length(texts)
    )
    starts = counts_to_offsets(sizes.to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(run_bounds(starts // chunk_bytes).tolist())
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch[column], chunk_bytes)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and ``offsets``. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
