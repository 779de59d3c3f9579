"""Grouping and join helpers with size limits for in-memory processing and broadcasts."""

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.plans.arrow import (
    OutputBlock,
    build_keyed_schema,
    map_sorted_partitions,
    stretches,
    to_numpy,
    transpose_rows,
)
from tidewatch.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, ROWS_PER_TASK
from tidewatch.storage import materialize

Columns = dict[str, np.ndarray]
GroupFunction = Callable[[tuple, Columns], Iterable[tuple]]
DistributedFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if ``row_count`` is at most ``MAX_BROADCAST_ROWS``, and a sort-merge join otherwise."""
    return (
        F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS.of(df) else df.hint("merge")
    )


def compute_num_partitions(df: DataFrame) -> int:
    """Return the number of partitions needed for ``ROWS_PER_TASK`` rows each. Triggers a count of ``df``."""
    return math.ceil(df.count() / ROWS_PER_TASK.of(df))


def repartition_if_needed(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into ``num_partitions``, unless Spark's own shuffle reliably yields as many.

    Spark sizes tasks by compressed bytes, and never creates more tasks than there are shuffle partitions.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df
        if num_partitions <= min(num_cores, shuffle_partitions)
        else df.repartition(num_partitions, *keys)
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def get_last_rows_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], num_rows: int = 1
) -> DataFrame:
    """Return the last ``num_rows`` rows per key. Spark applies the limit within each task before shuffling."""
    descending_order = [F.desc(name) for name in order]
    if not keys:
        return df.orderBy(*descending_order).limit(num_rows)
    ranked_df = df.withColumn(
        "_from_end",
        F.row_number().over(Window.partitionBy(*keys).orderBy(*descending_order)),
    )
    return ranked_df.filter(F.col("_from_end") <= num_rows).drop("_from_end")


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    group_func: GroupFunction,
    schema: str,
    oversized: DistributedFunction,
) -> DataFrame:
    """Call ``group_func(key, columns)`` once per group and return the tuples it yields with their keys.

    Group sizes are checked first. Groups above ``MAX_GROUP_ROWS`` are never loaded into a single task.
    They fall back to ``oversized(df, keys)``, which computes the same columns with DataFrame operations.
    """
    oversized_groups_df = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > MAX_GROUP_ROWS.of(df))
    )
    if oversized_groups_df.isEmpty():
        return _apply_in_memory(df, keys, group_func, schema)

    oversized_keys_df = materialize(oversized_groups_df.select(*keys))
    hinted_keys_df = broadcast_if_small(oversized_keys_df, oversized_keys_df.count())
    small_results_df = _apply_in_memory(
        null_safe_join(df, hinted_keys_df, keys, "left_anti"), keys, group_func, schema
    )
    return small_results_df.unionByName(
        oversized(null_safe_join(df, hinted_keys_df, keys, "left_semi"), keys)
    )


def _apply_in_memory(
    df: DataFrame, keys: Sequence[str], group_func: GroupFunction, schema: str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]

    def iter_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, list[np.ndarray]]]:
        for batch in batches:
            columns = [to_numpy(batch[name]) for name in value_cols]
            for key, positions in stretches(batch, keys):
                yield key, [column[positions] for column in columns]

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[OutputBlock]:
        for key, chunks in groupby(iter_chunks(batches), operator.itemgetter(0)):
            columns = map(np.concatenate, zip(*(chunk for _, chunk in chunks)))
            yield OutputBlock(
                key, transpose_rows(group_func(key, dict(zip(value_cols, columns))))
            )

    return map_sorted_partitions(
        df, keys, [], process_partition, build_keyed_schema(df, keys, schema)
    )
