import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_dicts,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm.bwt import MAX_PREFIX, suffix_array
from tidewatch.llm.hashing import hash_words_with_spans
from tidewatch.llm.queries import repeated_bytes
from tidewatch.llm.segments import WindowShape, extract_segments
from tidewatch.llm.suffix_dedup import remove_repeats


def brute_force_dedup(texts, length):
    """Yield each text's removed spans, retained bytes and retained text by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[pos : pos + length])
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[hash(data[pos : pos + length])] > 1:
                removal_mask[pos : pos + length] = b"\1" * length
        kept_chunks = [
            data[slice(*match.span())] for match in re.finditer(b"\0+", removal_mask)
        ]
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield spans, b"".join(kept_chunks), "".join(
            chunk.decode(errors="ignore") for chunk in kept_chunks
        )


def count_removed_bytes(texts, byte_spans, length):
    """Yield each text's removed byte count, covering ``byte_spans`` and ``length``-word n-grams seen in earlier texts."""
    first_doc_by_ngram = {}
    for doc_index, (text, spans) in enumerate(zip(texts, byte_spans)):
        words, starts, stops = hash_words_with_spans(pa.array([text]))
        duplicate_spans = [
            (starts[pos], stops[pos + length - 1])
            for pos in range(len(starts) - length + 1)
            if first_doc_by_ngram.setdefault(
                hash(words.hashes[pos : pos + length].tobytes()), doc_index
            )
            < doc_index
        ]
        data = bytearray(text.encode())
        for start, stop in [*spans, *duplicate_spans]:
            data[start:stop] = b"\xff" * int(stop - start)
        yield len(data) - len(data.decode(errors="ignore").encode())


def assert_matches_brute_force(result, length):
    actual = [
        (
            tuple(tuple(span.values()) for span in row["removed_spans"]),
            row["kept_bytes"],
            row["kept_text"],
        )
        for row in result
    ]
    assert actual == list(brute_force_dedup([row["text"] for row in result], length))


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.text("ab\0é", max_size=10).map(str.encode), min_size=1, max_size=7),
    st.sampled_from([1, 3, 1000]),
)
def test_suffix_array_matches_naive_suffix_sort(tmp_path_factory, strings, chunk_rows):
    scratch_dir = tmp_path_factory.mktemp("passes")
    result = suffix_array(strings, str(scratch_dir / "bwt"), chunk_rows)
    suffixes = sorted(
        (string[pos:], n, pos)
        for n, string in enumerate(strings)
        for pos in range(len(string) + 1)
    )
    assert list(zip(result.strings, result.offsets)) == [
        suffix[1:] for suffix in suffixes
    ]
    assert list(result.prefixes) == [
        0,
        *(len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)),
    ]
    assert not list(scratch_dir.iterdir())


def test_long_common_prefixes_saturate(tmp_path):
    result = suffix_array([b"x" * 300], str(tmp_path / "bwt"))
    assert list(result.prefixes) == [
        0,
        *(min(length, MAX_PREFIX) for length in range(300)),
    ]


def test_removes_only_repeats_of_at_least_400_bytes(spark):
    passage, other = (
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in (1, 2)
    )
    texts = [
        f"A{passage[:400]}B",
        f"C{passage[:400]}D",
        f"E{other[:399]}F",
        f"G{other[:399]}H",
        f"I{other[500:900]}J{other[500:900]}K",
        "z" * 400,
        "y" * 401,
        passage[500:700],
        passage[700:900],
        passage[500:900],
    ]
    kept_texts = values(
        remove_repeats(documents(spark, enumerate(texts))), "kept_text", by="doc_id"
    )
    assert kept_texts == [
        "AB",
        "CD",
        texts[2],
        texts[3],
        "IJK",
        texts[5],
        "",
        *texts[7:],
    ]


@pytest.mark.parametrize(
    ("length", "block_segments"), [(1, 100), (12, 10_000), (24, 3)]
)
def test_handles_overlapping_repeats_that_split_multibyte_characters(
    spark, length, block_segments
):
    rng = random.Random(length)
    phrases = ["".join(rng.choices("aéè€", k=rng.randint(1, 14))) for _ in range(12)]
    texts = ["".join(rng.choices(phrases, k=rng.randint(0, 7))) for _ in range(60)]
    docs = documents(spark, enumerate([*texts, "unique"]))
    assert_matches_brute_force(
        as_dicts(remove_repeats(docs, length, block_segments=block_segments)), length
    )


def test_high_frequency_passage_is_partitioned_by_longer_anchors(spark):
    passage = generate_text(0, 52)
    texts = [
        f"{generate_text(n % 30 + 1, 10)} {passage} {generate_text(n + 100, 30)}"
        for n in range(50)
    ]
    result = as_dicts(
        remove_repeats(documents(spark, enumerate(texts)), block_segments=8)
    )
    assert sum(bool(row["removed_spans"]) for row in result) == 40
    assert_matches_brute_force(result, 400)


def test_long_periodic_text_produces_few_segments(spark):
    docs = documents(
        spark, [(1, "<" + "a" * 500_000 + ">"), (2, "[" + "word " * 200_000 + "]")]
    )
    counts = docs.select(
        F.size(
            extract_segments(F.col("text").cast("binary"), WindowShape.of(400))
        ).alias("count")
    )
    assert max(values(counts)) < 10
    assert values(remove_repeats(docs), "kept_text") == ["<>", "[]"]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    result = as_dicts(
        remove_repeats(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        EDGE_CASE_ROWS
    )
    assert_conflicting_columns_preserved(result)
    assert_matches_brute_force(result, 400)


def test_empty_input_produces_no_rows(spark):
    assert as_dicts(remove_repeats(documents(spark, []))) == []


def test_job_matches_reference_on_sample_documents(spark, samples):
    docs = pq.read_table(samples / "sf0.001/documents.parquet").sort_by("doc_id")
    texts = docs["text"].to_pylist()
    sizes = [len(text.encode()) for text in texts]
    reference = list(brute_force_dedup(texts, 400))
    removed_counts = count_removed_bytes(
        texts, [spans for spans, _, _ in reference], 50
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            total_removed,
        )
        for doc_id, size, (spans, kept_bytes, _), total_removed in zip(
            docs["doc_id"].to_pylist(), sizes, reference, removed_counts
        )
    ]
    assert values(repeated_bytes(spark, str(samples / "sf0.001"))) == expected


def test_job_reports_duplicate_passages_under_400_bytes_separately(spark, tmp_path):
    passage = " ".join(f"w{n}" for n in range(60))
    documents(spark, [(1, f"a {passage} b"), (2, f"c {passage} d")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    counts = values(
        repeated_bytes(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_removed_with_passages",
    )
    assert counts == [(1, 0, 0), (2, 0, len(passage))]
