"""Detect near-duplicate documents with SimHash (Charikar, 2002), using Golay-code fuzzy keys to find candidates.

Texts are reduced to 64-bit fingerprints before any shuffle. Only distinct fingerprints are bucketed by key
and verified, so exact duplicates add no cost, and no pair within the Hamming distance threshold is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewatch.functions.columns import ColumnOrName
from tidewatch.llm.batches import make_list_array, map_texts, counts_to_offsets
from tidewatch.llm.buckets import TILE_ROWS, find_bucket_components
from tidewatch.llm.columns import ROW_KEY, row_key, sanitize_text
from tidewatch.llm.golay import MAX_RADIUS, compute_fuzzy_keys, get_required_radius
from tidewatch.llm.staging import stage, staged

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Number of fingerprints that one-, two- and three-segment keys support before random collisions fill their buckets.
KEY_CAPACITIES = {1: 1 << 12, 2: 1 << 28, 3: 1 << 36}


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed long. A bit is set if it is set in the XXH64 of over half the shingles.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with too few words forms a single
    shingle. A null text or one with no words has the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_texts(sanitize_text(text).cast("binary"), compute_fingerprints, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, so all texts without words form
    one group. Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.
    Texts are never truncated, other columns are ignored, and empty input produces no groups.
    """
    members = _assign_groups(docs, shingle_words, max_distance, id_column, text_column)
    groups = members.groupBy("root").agg(F.min("id").alias("component_id"))
    return members.join(stage(groups), "root").select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``: the one with the smallest id, nulls last.

    Ties on id are broken by text hash. If both match, an arbitrary row among them is kept.
    All input columns are preserved, regardless of their names.
    """
    members = _assign_groups(docs, shingle_words, max_distance, id_column, text_column)
    canonical = members.groupBy("root").agg(
        F.min(F.struct(F.isnull("id"), "id", *ROW_KEY)).alias("first")
    )
    rows = docs.select(
        *row_key(docs, id_column, text_column), F.struct("*").alias("row")
    )
    return (
        rows.dropDuplicates(ROW_KEY)
        .join(canonical.select("first.*"), list(ROW_KEY), "semi")
        .select("row.*")
    )


def hamming_components(
    fingerprints: DataFrame,
    approx_count: int,
    max_distance: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Compute the ``connected_components`` of the distinct fingerprints in the ``node`` column.

    ``approx_count`` estimates their number. Larger counts use more and longer keys, which find the same edges.
    """
    valid_lengths = [
        length
        for length in KEY_CAPACITIES
        if get_required_radius(max_distance, length) <= MAX_RADIUS
    ]
    if max_distance < 0 or not valid_lengths:
        raise ValueError("max_distance must be from 0 to 14.")
    num_segments = next(
        (length for length in valid_lengths if approx_count <= KEY_CAPACITIES[length]),
        valid_lengths[-1],
    )

    @F.arrow_udf("array<long>")
    def compute_distinct_keys(batch: pa.Array) -> pa.Array:
        keys = np.sort(compute_fuzzy_keys(batch.to_numpy(), max_distance, num_segments))
        is_first = np.diff(keys, prepend=-1) != 0
        return make_list_array(keys[is_first], counts_to_offsets(is_first.sum(axis=1)))

    members = fingerprints.select(
        "node", F.explode(compute_distinct_keys("node")).alias("bucket")
    )
    return find_bucket_components(
        members, partial(_find_close_pairs, max_distance=max_distance), tile_rows
    )


@staged
def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's key, ``id``, ``fingerprint`` and ``root``, the smallest fingerprint in its group."""
    fingerprint = simhash(docs[text_column], shingle_words).alias("fingerprint")
    rows = stage(
        docs.select(
            *row_key(docs, id_column, text_column),
            docs[id_column].alias("id"),
            fingerprint
        )
    )
    # Fingerprints are small but explode into many keys, so AQE must not coalesce their partitions by size.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = (
        rows.select(F.col("fingerprint").alias("node"))
        .distinct()
        .repartition(num_partitions, F.xxhash64("node"))
    )
    components = hamming_components(nodes, rows.count(), max_distance)
    joined = rows.join(components, F.col("fingerprint") == F.col("node"), "left")
    return joined.select(*rows.columns, F.coalesce("root", "fingerprint").alias("root"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _find_close_pairs(
    block: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within ``max_distance`` bits, comparing rows ``step`` apart within all tiles at once."""
    fingerprints = block["node"].to_numpy().view(np.uint64)
    indices = np.arange(block.num_rows)
    remaining_in_tile = np.repeat(bounds[1:], np.diff(bounds)) - indices - 1
    for step in range(1, remaining_in_tile.max() + 1):
        indices = indices[remaining_in_tile[indices] >= step]
        matches = indices[
            np.bitwise_count(fingerprints[indices] ^ fingerprints[indices + step])
            <= max_distance
        ]
        yield matches, matches + step
