"""Helpers for passing sorted groups to Python functions in Arrow batches, avoiding a round trip per group.

The functions receive and return timestamps as integer epoch microseconds.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OUTPUT_BATCH_ROWS = 10_000


class OutputBlock(NamedTuple):
    """Output rows that share the same ``leading`` values, with one sequence per remaining column."""

    leading: tuple
    columns: Sequence[Sequence]

    @property
    def size(self) -> int:
        return len(self.columns[0]) if self.columns else 0


def map_sorted_partitions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    process_partition: Callable[[Iterable[pa.RecordBatch]], Iterator[OutputBlock]],
    schema: StructType,
) -> DataFrame:
    """Repartition by ``group_cols``, sort within partitions, and apply ``process_partition`` to each one."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for block in process_partition(batch for batch in batches if batch.num_rows):
            if block.size:
                buffer.append(block)
                row_count += block.size
            if row_count >= OUTPUT_BATCH_ROWS:
                yield _to_batch(buffer, arrow_schema)
                buffer, row_count = [], 0
        if buffer:
            yield _to_batch(buffer, arrow_schema)

    return (
        df.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .mapInArrow(map_batches, schema)
    )


def build_keyed_schema(
    df: DataFrame, keys: Sequence[str], result_ddl: str
) -> StructType:
    """Build a schema from the ``keys`` of ``df``, followed by the columns declared in ``result_ddl``."""
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(result_ddl)]
    )


def stretches(
    batch: pa.RecordBatch, group_cols: Sequence[str]
) -> Iterator[tuple[tuple, slice]]:
    """Return the key and row range of each run of consecutive rows with equal values in ``group_cols``."""
    key_changed = np.zeros(batch.num_rows - 1, dtype=bool)
    for name in group_cols:
        key_changed |= (
            np.diff(
                batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            != 0
        )
    starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
    group_keys = zip(*(to_list(batch[name].take(starts)) for name in group_cols))
    return zip(group_keys, map(slice, starts, [*starts[1:], batch.num_rows]))


def transpose_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Transpose row tuples into column tuples."""
    return list(zip(*rows, strict=True))


def to_numpy(column: pa.Array) -> np.ndarray:
    return _cast_timestamp_to_int(column).to_numpy(zero_copy_only=False)


def to_list(column: pa.Array) -> list:
    if column.null_count or pa.types.is_nested(column.type):
        return _cast_timestamp_to_int(column).to_pylist()
    return to_numpy(column).tolist()


def _cast_timestamp_to_int(column: pa.Array) -> pa.Array:
    return column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column


def _to_batch(blocks: Sequence[OutputBlock], schema: pa.Schema) -> pa.RecordBatch:
    leading_cols = transpose_rows(block.leading for block in blocks)
    value_cols = (
        list(chain.from_iterable(chunks))
        for chunks in transpose_rows(block.columns for block in blocks)
    )
    arrays = [
        pa.array(values, data_type)
        for values, data_type in zip(
            [*leading_cols, *value_cols], schema.types, strict=True
        )
    ]
    block_indices = np.repeat(np.arange(len(blocks)), [block.size for block in blocks])
    arrays[: len(leading_cols)] = [
        array.take(block_indices) for array in arrays[: len(leading_cols)]
    ]
    return pa.record_batch(arrays, schema=schema)
