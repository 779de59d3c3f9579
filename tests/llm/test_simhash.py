import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import TINY_ARROW_BATCHES, configured, table, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_dicts,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    reference_components,
    with_conflicting_columns,
    replace_word,
)
from tidewatch.llm.components import connected_components
from tidewatch.llm.golay import (
    compute_fuzzy_keys,
    find_nearby_codewords,
    compute_syndromes,
)
from tidewatch.llm.queries import simhash_groups
from tidewatch.llm.simhash import (
    drop_near_duplicates,
    hamming_components,
    near_duplicate_groups,
    simhash,
)


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_hamming_pairs(fingerprints, max_distance):
    indexed_pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, a), (j, b) in indexed_pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_golay_weight_distribution_and_nearby_codeword_counts():
    messages = np.arange(4096) << 11
    weights = Counter(np.bitwise_count(messages | compute_syndromes(messages)).tolist())
    assert weights == {
        0: 1,
        7: 253,
        8: 506,
        11: 1288,
        12: 1288,
        15: 506,
        16: 253,
        23: 1,
    }
    assert Counter(
        len(set(row)) for row in find_nearby_codewords(np.arange(2048), 1).tolist()
    ) == {1: 277, 6: 1771}


@pytest.mark.parametrize("segments", [1, 2, 3])
def test_fingerprints_within_hamming_distance_four_share_a_key(segments):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(5)
        for bits in combinations(range(64), count)
    ]
    rng = np.random.default_rng(0)
    for mask_batch in np.array_split(
        np.array(flip_masks, np.uint64).view(np.int64), 40
    ):
        originals = rng.integers(-(2**63), 2**63, len(mask_batch))
        left, right = (
            compute_fuzzy_keys(side, 4, segments)
            for side in (originals, originals ^ mask_batch)
        )
        # After tagging keys by side and sorting, only matching keys from opposite sides differ by 1.
        assert (
            (np.diff(np.sort(np.hstack([4 * left, 4 * right + 1]))) == 1)
            .any(axis=1)
            .all()
        )


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \v\f ",
        "One",
        "a B\tc",
        "a b c d e",
        "É\xa0É x\x1cy z w v",
        "o o o o o x",
        generate_text(1, 300),
    ]
    hashed_df = documents(spark, enumerate(texts)).withColumn("bits", simhash("text"))
    assert [bits % 2**64 for bits in values(hashed_df, "bits", by="doc_id")] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize(
    ("distance", "count", "tile_rows"),
    [(2, 1, 999), (4, 10**6, 3), (4, 10**9, 999), (7, 1, 999)],
)
def test_hamming_components_match_brute_force_with_skewed_buckets(
    spark, distance, count, tile_rows
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(63), -rng.getrandbits(63)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(20, 44), rng.randint(3, 12)))
        for _ in range(260)
    ]
    fingerprints = sorted(
        {
            rng.choice(centres) ^ mask ^ noise
            for mask in flip_masks[:130]
            for noise in (0, mask % 7)
        }
    )
    roots = reference_components(
        len(fingerprints), brute_force_hamming_pairs(fingerprints, distance)
    )
    expected = [
        (node, fingerprints[root])
        for node, root in zip(fingerprints, roots)
        if node != fingerprints[root]
    ]
    nodes = table(spark, "node bigint", [(node,) for node in fingerprints])
    assert values(hamming_components(nodes, count, distance, tile_rows)) == expected


def test_connected_components_merges_chains_spanning_multiple_blocks(spark):
    nodes = random.Random(0).sample(range(-60, 60), 120)
    chains = nodes[:100], nodes[100:]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    with configured(spark, TINY_ARROW_BATCHES):
        components = values(
            connected_components(
                table(spark, "node bigint, root bigint", edges), block_edges=4
            )
        )
    assert components == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (10, replace_word(EDGE_CASE_ROWS[-1][1], 5))]
    docs = with_conflicting_columns(documents(spark, rows))
    components = [1, 1, 1, 4, 5, 5, 6, 6, None, 6, 1, -(2**63), 10, 10]
    groups = values(near_duplicate_groups(docs), "doc_id", "component_id")
    assert Counter(groups) == Counter(
        (doc_id, component) for (doc_id, _), component in zip(rows, components)
    )

    deduplicated = as_dicts(drop_near_duplicates(docs))
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        rows[n] for n in (0, 3, 4, 6, 7, 8, 11, 13)
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_produces_no_groups(spark):
    assert values(near_duplicate_groups(documents(spark, []))) == []


def test_job_matches_reference_on_sample_documents(spark, samples):
    docs = pq.read_table(samples / "sf0.001/documents.parquet").sort_by("doc_id")
    ids = docs["doc_id"].to_pylist()
    fingerprints = list(map(plain_simhash, docs["text"].to_pylist()))
    roots = reference_components(len(ids), brute_force_hamming_pairs(fingerprints, 4))
    expected = [
        (doc_id, f"{bits:016x}", ids[root])
        for doc_id, bits, root in zip(ids, fingerprints, roots)
    ]
    assert values(simhash_groups(spark, str(samples / "sf0.001"))) == expected
