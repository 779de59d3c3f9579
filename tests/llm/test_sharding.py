from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_query_plan, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_dicts,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tidewatch.llm.queries import document_shards
from tidewatch.llm.sharding import (
    CONTENT_BITS,
    KEY_BITS,
    assign_shards,
    hash_prefix,
    write_shards,
)


def reference_buckets(rows, max_bytes):
    """Return the prefix and size of each row's bucket after inserting ``(hash bits, size)`` rows sequentially."""
    buckets = {"": []}

    def insert(row):
        [prefix] = filter(row[0].startswith, buckets)
        buckets[prefix].append(row)
        if (
            sum(size for _, size in buckets[prefix]) > max_bytes
            and len({bits for bits, _ in buckets[prefix]}) > 1
        ):
            buckets[prefix + "0"], buckets[prefix + "1"] = [], []
            for bucket_row in buckets.pop(prefix):
                insert(bucket_row)

    for row in rows:
        insert(row)
    bucket_by_row = {
        row: (prefix, sum(size for _, size in bucket))
        for prefix, bucket in buckets.items()
        for row in bucket
    }
    return [bucket_by_row[row] for row in rows]


def assert_extendible_hash_invariants(sharded_df, max_bytes):
    def hash_bits(column, num_bits):
        return F.left(F.lpad(F.bin(F.xxhash64(column)), 64, "0"), F.lit(num_bits))

    full_hash = F.concat(hash_bits("doc_id", KEY_BITS), hash_bits("text", CONTENT_BITS))
    rows = as_dicts(
        sharded_df.withColumns({"bits": full_hash, "prefix": hash_prefix("shard_id")})
    )
    entries = [(row["bits"], len((row["text"] or "").encode())) for row in rows]
    assert [(row["prefix"], row["shard_bytes"]) for row in rows] == reference_buckets(
        entries, max_bytes
    )
    return rows


@pytest.mark.parametrize("max_bytes", [1_000, 10**9])
def test_only_oversized_buckets_split(spark, any_limits, max_bytes):
    docs = documents(
        spark, [(n, "é" * (450 if n % 40 == 0 else n % 17)) for n in range(400)]
    )
    rows = assert_extendible_hash_invariants(assign_shards(docs, max_bytes), max_bytes)
    assert len(rows) == 400
    assert max(row["shard_bytes"] for row in rows) <= max_bytes


def test_shard_size_limit_is_inclusive(spark):
    docs = documents(spark, [(1, "abc"), (2, "def")])
    assert values(assign_shards(docs, 6), "shard_id") == [1, 1]
    assert values(assign_shards(docs, 5), "shard_bytes") == [3, 3]


def test_only_hot_keys_are_split_across_shards(spark):
    docs = documents(spark, [(n % 50 if n % 3 else -1, f"{n:010}") for n in range(600)])
    rows = assert_extendible_hash_invariants(assign_shards(docs, 300), 300)
    shards_per_key = Counter(
        key for key, _ in {(row["doc_id"], row["shard_id"]) for row in rows}
    )
    assert [key for key, num_shards in shards_per_key.items() if num_shards > 1] == [-1]
    assert max(row["shard_bytes"] for row in rows) <= 300


def test_handles_edge_case_and_oversized_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "Shard_ID", F.lit("stale")
    )
    rows = assert_extendible_hash_invariants(assign_shards(docs, 1_000), 1_000)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert {row["doc_id"] for row in rows if row["shard_bytes"] > 1_000} == {
        5,
        2**63 - 1,
    }
    assert_conflicting_columns_preserved(rows)


def test_empty_input_produces_no_shards(spark, folder):
    assert (
        values(write_shards(assign_shards(documents(spark, [])), folder / "shards"))
        == []
    )


def test_shard_assignment_avoids_shuffle(spark, samples):
    assert "hashpartitioning" not in get_query_plan(
        assign_shards(spark.read.parquet(f"{samples}/sf0.001/documents.parquet"))
    )


def test_job_writes_one_file_per_shard(spark, samples, tmp_path):
    manifest = document_shards(
        spark, str(samples / "sf0.001"), str(tmp_path), max_bytes=60_000
    ).toPandas()
    sizes = manifest.groupby("shard_id").n_bytes.sum()
    assert sorted(manifest.doc_id) == list(range(200))
    assert sizes.max() <= 60_000 and sizes.equals(
        manifest.groupby("shard_id").shard_bytes.max()
    )
    files = Path(tmp_path, "shards").glob("*/*.parquet")
    assert sorted(file.parent.name for file in files) == sorted(
        f"shard_id={shard}" for shard in sizes.index
    )
