"""Partition rows into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the rows that share a hash prefix. Only oversized buckets are split, on the next
bit, so all other shards stay stable as the corpus grows. A shard's id is its prefix with a
leading 1 bit: shard 1 holds everything, and shard ``n`` splits into ``2n`` and ``2n + 1``.

The directory maps every prefix of a fixed depth to its shard. When a bucket must split beyond that depth,
an additional page covers just that prefix, so that a few large rows can't double the whole directory.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import ColumnOrName
from tidewatch.llm.columns import select_with_results
from tidewatch.llm.staging import stage
from tidewatch.settings import MAX_LOOKUP_ROWS
from tidewatch.storage import Folder

SHARD_BYTES = 64 << 20
# A row's hash is its key bits followed by its content bits. Only an oversized key is split on the content bits.
KEY_BITS, CONTENT_BITS = 38, 24
HASH_BITS = KEY_BITS + CONTENT_BITS
# Extra depth for the first page, beyond what evenly filled shards would need.
SPARE_BITS = 2
PAGE_BITS = 10


class DirectoryPage(NamedTuple):
    """One page of the directory. ``slots`` maps each ``depth``-bit prefix to its shard, in at most ``size`` rows."""

    depth: int
    slots: DataFrame
    size: int


def assign_shards(
    rows: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
    content: str = "text",
) -> DataFrame:
    """Add ``shard_id`` and ``shard_bytes``, the total size of ``content`` across the shard's rows.

    Null content counts as zero bytes, and null keys are treated like any other key. Rows with the same key
    are co-located unless they don't fit in one shard. A shard therefore exceeds ``max_bytes`` only if a single
    row plus its exact duplicates does. Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    key_prefix = F.shiftleft(
        _hash_bits(rows[key], KEY_BITS) + (1 << KEY_BITS), CONTENT_BITS
    )
    hash_path = key_prefix + _hash_bits(rows[content], CONTENT_BITS)
    row_bytes = F.coalesce(F.octet_length(content), F.lit(0)).cast("long")
    entries = stage(rows.select(hash_path.alias("path"), row_bytes.alias("bytes")))

    joined, shard_columns = rows, []
    for page in build_directory(entries, max_bytes):
        slots = (
            F.broadcast(page.slots)
            if page.size <= MAX_LOOKUP_ROWS.of(rows)
            else page.slots
        )
        joined = joined.join(
            slots, _bucket_at(F.lit(page.depth), hash_path) == slots["slot"], "left"
        )
        shard_columns.append(slots["shard"])
    shard = F.coalesce(*shard_columns)
    return select_with_results(
        joined, rows, {"shard_id": shard["bucket"], "shard_bytes": shard["bytes"]}
    )


def write_shards(sharded: DataFrame, folder: Folder) -> DataFrame:
    """Write the result of ``assign_shards`` as one Parquet file per shard, and return the written data."""
    with folder.publish() as staging_folder:
        sharded.repartition("shard_id").write.partitionBy("shard_id").parquet(
            staging_folder.path
        )
    return folder.spark.read.schema(sharded.schema).parquet(folder.path)


def hash_prefix(shard_id: ColumnOrName) -> Column:
    """Return a shard's hash prefix as a string of zeros and ones."""
    return F.substr(F.bin(shard_id), F.lit(2))


def build_directory(entries: DataFrame, max_bytes: int) -> Iterator[DirectoryPage]:
    """Yield directory pages for ``entries``, which hold each row's ``bytes`` and ``path`` (its bucket at full depth)."""
    total_bytes = entries.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    depth = min((total_bytes // max_bytes).bit_length() + SPARE_BITS, HASH_BITS)
    num_slots = 1 << depth
    while num_slots:
        buckets = stage(_split_buckets(entries, min_depth, depth, max_bytes))
        yield DirectoryPage(
            depth, _slots(buckets.filter(~F.col("splits")), depth), num_slots
        )

        oversized = buckets.filter(F.col("splits") & (F.col("depth") == depth)).select(
            "bucket"
        )
        entries = entries.join(
            oversized,
            _bucket_at(F.lit(depth), F.col("path")) == F.col("bucket"),
            "semi",
        )
        min_depth = depth + 1
        depth = min(depth + PAGE_BITS, HASH_BITS)
        num_slots = oversized.count() << PAGE_BITS


def _hash_bits(value: Column, num_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 64 - num_bits)


def _bucket_at(depth: Column, hash_path: Column) -> Column:
    return F.call_function("shiftright", hash_path, HASH_BITS - depth)


def _split_buckets(
    entries: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets created by splitting within the depth range. ``splits`` flags those that must split again."""

    def must_split(size: Column, min_path: Column, max_path: Column) -> Column:
        return (size > max_bytes) & (min_path < max_path)

    aggs = {
        "bytes": F.sum("bytes"),
        "lowest": F.min("lowest"),
        "highest": F.max("highest"),
    }
    aliased_aggs = [agg.alias(name) for name, agg in aggs.items()]
    sibling_window = Window.partitionBy(F.shiftright("bucket", 1))
    return (
        entries.withColumns({"lowest": F.col("path"), "highest": F.col("path")})
        .groupBy(_bucket_at(F.lit(max_depth), F.col("path")))
        .agg(*aliased_aggs)
        .withColumn("depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth))))
        .groupBy("depth", _bucket_at(F.col("depth"), F.col("lowest")).alias("bucket"))
        .agg(*aliased_aggs)
        .withColumn(
            "parent_splits",
            must_split(*(agg.over(sibling_window) for agg in aggs.values())),
        )
        .filter(F.col("parent_splits") | (F.col("depth") == 0))
        .select(
            "bucket", "depth", "bytes", must_split(*map(F.col, aggs)).alias("splits")
        )
    )


def _slots(shards: DataFrame, depth: int) -> DataFrame:
    """Explode shards into directory slots. A shard ``n`` bits shallower than its page fills ``2 ** n`` slots."""
    start, stop = (
        F.call_function("shiftleft", F.col("bucket") + offset, depth - F.col("depth"))
        for offset in (0, 1)
    )
    shard = F.struct("bucket", "bytes").alias("shard")
    return shards.select(F.explode(F.sequence(start, stop - 1)).alias("slot"), shard)
