import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import get_query_plan, table, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_dicts,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm.decontamination import Benchmark, drop_contaminated, find_overlaps
from tidewatch.llm.queries import benchmark_contamination
from tidewatch.llm.tiling import greedy_string_tiling

BENCHMARK_ITEM_WORDS = generate_text(100, 24).split()


def reference_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(i, j):
        pairs = zip([*item[i:], None], [*doc[j:], None])
        return next(
            n for n, (left, right) in enumerate(pairs) if left is None or left != right
        )

    while True:
        matches = [
            (-get_match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(doc))
            if item[i] == doc[j]
        ]
        neg_length, i, j = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length] = doc[j : j - neg_length] = [None] * -neg_length


def benchmark(spark, items, **options):
    return Benchmark(table(spark, "item_id string, text string", items), **options)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.integers(0, 2), max_size=16),
    st.lists(st.integers(0, 2), max_size=24),
    st.integers(1, 4),
)
def test_greedy_string_tiling_matches_reference(item, doc, min_match):
    tiles = greedy_string_tiling(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_match
    )
    assert tiles == reference_tiles(item, doc, min_match)


def test_detects_reordered_and_reformatted_items_but_ignores_short_fragments(spark):
    def embed_in_filler(*fragments):
        return " filler ".join(["before", *map(" ".join, fragments), "after"])

    texts = [
        embed_in_filler(BENCHMARK_ITEM_WORDS),
        embed_in_filler(
            BENCHMARK_ITEM_WORDS[16:],
            BENCHMARK_ITEM_WORDS[:6],
            BENCHMARK_ITEM_WORDS[6:16],
        ),
        ",\n".join(
            word.title() if word.isascii() else word for word in BENCHMARK_ITEM_WORDS
        ),
        embed_in_filler(BENCHMARK_ITEM_WORDS[:12]),
        embed_in_filler(BENCHMARK_ITEM_WORDS[:11]),
        embed_in_filler(*[BENCHMARK_ITEM_WORDS[:8]] * 3),
        embed_in_filler(
            *(BENCHMARK_ITEM_WORDS[start : start + 3] for start in range(0, 24, 3))
        ),
        embed_in_filler(
            BENCHMARK_ITEM_WORDS[:5],
            BENCHMARK_ITEM_WORDS[3:8],
            BENCHMARK_ITEM_WORDS[8:13],
            BENCHMARK_ITEM_WORDS[11:16],
        ),
    ]
    overlaps_df = find_overlaps(
        documents(spark, enumerate(texts)),
        benchmark(spark, [("q", " ".join(BENCHMARK_ITEM_WORDS))]),
    )
    assert values(overlaps_df, "doc_id", "item_id", "coverage") == [
        (0, "q", 1),
        (1, "q", 1),
        (2, "q", 1),
        (3, "q", 0.5),
    ]
    assert values(overlaps_df, "tiles", by="doc_id")[1] == [
        (6, 18, 10),
        (16, 2, 8),
        (0, 11, 6),
    ]


@pytest.mark.parametrize("block_characters", [100, 10_000])
def test_handles_edge_case_rows_and_items_at_any_block_size(spark, block_characters):
    suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-20:])
    items = [
        ("null", None),
        ("empty", ""),
        ("short", "word"),
        ("end", suffix),
        (None, generate_text(8, 30)),
    ]
    eval_set = benchmark(
        spark,
        [*items, *[("twice", generate_text(5, 30))] * 2],
        block_characters=block_characters,
    )
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    expected = [(None, None), (5, "twice"), (5, "twice"), (2**63 - 1, "end")]
    assert values(find_overlaps(docs_df, eval_set), "doc_id", "item_id") == expected

    actual_rows = as_dicts(drop_contaminated(docs_df, eval_set))
    expected_rows = [
        row for index, row in enumerate(EDGE_CASE_ROWS) if index not in (4, 5, 8, 12)
    ]
    assert Counter((row["doc_id"], row["text"]) for row in actual_rows) == Counter(
        expected_rows
    )
    assert_conflicting_columns_preserved(actual_rows)


def test_handles_empty_tables(spark):
    assert (
        values(
            find_overlaps(
                documents(spark, []), benchmark(spark, [("q", generate_text(1, 9))])
            )
        )
        == []
    )
    assert values(
        drop_contaminated(
            documents(spark, [(1, generate_text(1, 9))]), benchmark(spark, [])
        ),
        "doc_id",
    ) == [1]


def test_corpus_is_not_shuffled(spark, samples):
    docs_df = spark.read.parquet(str(samples / "sf0.001/documents.parquet"))
    assert "Exchange" not in get_query_plan(
        drop_contaminated(docs_df, benchmark(spark, [("q", generate_text(1, 9))]))
    )


def test_job_matches_reference_on_sample_documents(spark, samples):
    def read_words(table_name, sort_key):
        sorted_table = pq.read_table(samples / f"sf0.001/{table_name}.parquet").sort_by(
            sort_key
        )
        return [
            re.findall(r"[^\W_]+", text.lower())
            for text in sorted_table["text"].to_pylist()
        ]

    def compute_coverage(item, doc):
        if set(zip(item, item[1:], item[2:])).isdisjoint(zip(doc, doc[1:], doc[2:])):
            return 0
        return sum(length for _, _, length in reference_tiles(item, doc, 4)) / len(item)

    items = read_words("benchmark", "item_id")
    max_coverages = [
        max(compute_coverage(item, doc) for item in items)
        for doc in read_words("documents", "doc_id")
    ]
    result_df = benchmark_contamination(spark, str(samples / "sf0.001"))
    assert max(max_coverages) == 1
    assert values(result_df, "contaminated", "coverage", by="doc_id") == [
        (x >= 0.5, x * (x >= 0.5)) for x in max_coverages
    ]
