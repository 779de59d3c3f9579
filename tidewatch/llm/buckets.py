"""Compute exact connected components of verified matches within candidate buckets, regardless of bucket skew.

Each task verifies bounded-size tiles and emits a spanning forest instead of all matching pairs. A normal bucket is
one tile. An oversized bucket is first split into several, which is enough to connect a large cluster of
near-duplicates in linear time. Only members still outside its largest component are then compared with all the others.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import group_bounds, map_groups
from tidewatch.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from tidewatch.llm.staging import stage

TILE_ROWS = 1_000
BLOCK_ROWS = 10_000

# Takes a batch and its tile boundaries, and yields the row indices of all matching pairs within each tile, in chunks.
Linker = Callable[[pa.RecordBatch, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


def find_bucket_components(
    members: DataFrame, linker: Linker, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the ``connected_components`` of the verified matches between nodes that share a bucket.

    ``members`` must have distinct ``(bucket, node)`` pairs, plus any node columns that ``linker`` needs.
    """
    oversized = stage(
        members.groupBy("bucket")
        .agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
        .filter("parts > 1")
    )
    if oversized.isEmpty():
        return connected_components(
            _verify_candidates(members.withColumn("tile", F.lit(0)), linker)
        )

    tiled = members.join(oversized, "bucket", "left").withColumn(
        "tile", _hash_partition_id(F.coalesce("parts", F.lit(1)))
    )
    components = connected_components(_verify_candidates(tiled, linker))
    oversized_members = members.join(oversized, "bucket").join(
        components, "node", "left"
    )
    cross_tiles = _build_outsider_tiles(
        oversized_members.withColumn("root", F.coalesce("root", "node")), tile_rows
    )
    return connected_components(
        components.union(
            _verify_candidates(cross_tiles.select(*members.columns, "tile"), linker)
        )
    )


def _hash_partition_id(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), num_partitions)


def _build_outsider_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Build tiles that pair the nodes outside each bucket's largest component with all of the bucket's members.

    The tiles form a grid, with one row per hash partition of those nodes and one column per partition of all members.
    """
    component_sizes = members.groupBy("bucket", "root").count()
    grids = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("main"),
        F.ceil((F.sum("count") - F.max("count")) / tile_rows).alias("rows"),
    )
    num_rows, num_cols = F.col("rows"), F.col("parts")
    column_tiles = F.sequence(
        _hash_partition_id(num_cols), num_rows * num_cols - 1, num_cols
    )
    row_tiles = F.sequence(
        _hash_partition_id(num_rows) * num_cols,
        (_hash_partition_id(num_rows) + 1) * num_cols - 1,
    )
    tiles = F.when(F.col("root") == F.col("main"), column_tiles).otherwise(
        F.array_union(column_tiles, row_tiles)
    )
    return members.join(stage(grids.filter(num_rows > 0)), "bucket").withColumn(
        "tile", F.explode(tiles)
    )


def _verify_candidates(tiles: DataFrame, linker: Linker) -> DataFrame:
    keys = ["bucket", "tile"]

    def build_spanning_forest(block: pa.RecordBatch) -> pa.RecordBatch:
        forest = UnionFind(block["node"].to_numpy())
        for left_rows, right_rows in linker(block, group_bounds(block, keys)):
            forest.join(left_rows, right_rows)
        return forest.stars()

    return map_groups(tiles, keys, build_spanning_forest, EDGE_SCHEMA, BLOCK_ROWS)
