"""Detect duplicate passages embedded in otherwise different paragraphs.

Such paragraphs are too dissimilar to collide when hashed whole, so a MinHash is computed for each sliding
window of words, where identical windows always collide. Adjacent windows usually share a MinHash and are
shuffled as one segment. Matching identical segments resolves all their windows at once; individual windows
are compared only when different segments collide. Both are identified by 64-bit hashes of their words.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import (
    flatten_bytes,
    make_list_array,
    map_texts,
    counts_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_bounds,
    make_struct_array,
)
from tidewatch.llm.columns import ROW_KEY, let, merge_spans
from tidewatch.llm.hashing import KarpRabin, WordHashes, hash_words_with_spans
from tidewatch.llm.segments import WindowShape, find_anchor_positions
from tidewatch.llm.staging import stage, staged

_SEGMENTS_TYPE = "array<struct<start int, stop int, minhash long, digest long>>"
_WINDOWS_TYPE = "array<struct<start int, stop int, digest long>>"

Kernel = Callable[[pa.Array], pa.Array]


@staged
def copied_spans(
    texts: DataFrame, length: int, separator: str | None = None
) -> DataFrame:
    """Return, per ``ROW_KEY``, the byte ``spans`` of ``text`` covered by ``length``-word runs seen in an earlier text.

    Texts are ordered by ``id``, nulls last. A span ends at its last word. If ``separator`` is given, the span
    extends past that word up to the next word or ``separator``.
    """
    if length < 1:
        raise ValueError("A passage must have at least one word.")
    segments = _find_colliding_segments(
        texts, partial(_extract_segments, length=length, separator=separator)
    )
    unresolved = segments.filter(~F.col("is_repeat"))
    has_multiple_texts = (F.min("text_hash") < F.max("text_hash")).alias("has_rivals")
    collisions = stage(
        unresolved.groupBy("minhash").agg(has_multiple_texts).filter("has_rivals")
    )

    window_kernel = partial(_extract_windows, length=length, separator=separator)
    windows = stage(
        _explode_windows(
            unresolved.join(collisions, "minhash", "semi"), texts, window_kernel
        )
    )
    first_seen = windows.groupBy("digest").agg(
        F.min(_rank()).alias("first"), F.count("*").alias("copies")
    )
    duplicate_windows = windows.join(
        stage(first_seen.filter("copies > 1")), "digest"
    ).filter(_rank() > F.col("first"))

    duplicates = segments.filter("is_repeat").unionByName(
        duplicate_windows, allowMissingColumns=True
    )
    return duplicates.groupBy(*ROW_KEY).agg(
        merge_spans(F.collect_set(F.struct("start", "stop"))).alias("spans")
    )


def paragraph_spans(
    paragraphs: pa.ListArray, separator: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each paragraph's start and stop byte offsets within its text, including a trailing ``separator``."""
    byte_offsets = counts_to_offsets(
        pc.binary_length(paragraphs.values).to_numpy() + len(separator.encode())
    )
    list_offsets = paragraphs.offsets.to_numpy()
    text_starts = byte_offsets[list_offsets[offsets_to_parent_indices(list_offsets)]]
    return byte_offsets[:-1] - text_starts, byte_offsets[1:] - text_starts


def _rank() -> Column:
    return F.struct(F.isnull("id"), "id", "text_hash")


@staged
def _find_colliding_segments(texts: DataFrame, cut: Kernel) -> DataFrame:
    """Return segments that share a ``minhash``, with ``is_repeat`` set if an earlier text has an identical one."""
    segments = stage(
        texts.select(
            *ROW_KEY, "id", F.inline(map_texts(F.col("text"), cut, _SEGMENTS_TYPE))
        )
    )
    shared_minhashes = stage(
        segments.groupBy("minhash").count().filter("count > 1").drop("count")
    )
    colliding = stage(segments.join(shared_minhashes, "minhash", "semi"))
    first_seen = stage(colliding.groupBy("digest").agg(F.min(_rank()).alias("first")))
    return (
        colliding.join(first_seen, "digest")
        .withColumn("is_repeat", _rank() > F.col("first"))
        .drop("digest", "first")
    )


def _explode_windows(segments: DataFrame, texts: DataFrame, cut: Kernel) -> DataFrame:
    """Explode ``segments`` into one row per window, with its ``start``, ``stop`` and ``digest``."""
    spans_by_row = stage(
        segments.groupBy(*ROW_KEY).agg(
            F.collect_set(F.struct("start", "stop")).alias("wanted")
        )
    )

    def slice_span(data: Column, span: Column) -> Column:
        span_bytes = F.substring(data, span["start"] + 1, span["stop"] - span["start"])
        return F.struct(
            span["start"].alias("origin"), span_bytes.cast("string").alias("part")
        )

    slices = let(
        F.col("text").cast("binary"),
        lambda data: F.transform("wanted", lambda span: slice_span(data, span)),
    )
    segment_texts = texts.join(spans_by_row, list(ROW_KEY)).select(
        *ROW_KEY, "id", F.inline(slices)
    )
    windows = segment_texts.select(
        *ROW_KEY, "id", "origin", F.inline(map_texts(F.col("part"), cut, _WINDOWS_TYPE))
    )
    return windows.withColumns(
        {name: F.col("origin") + F.col(name) for name in ("start", "stop")}
    ).drop("origin")


def _extract_segments(texts: pa.Array, length: int, separator: str | None) -> pa.Array:
    """Segment each text, merging consecutive identical segments (as in periodic text) and keeping the last ``stop``."""
    words, starts, stops = _word_spans(texts, separator)
    windows, offsets = _window_starts(words, length)
    # Shingles one third of the window length are long enough that unrelated texts rarely share one.
    shape = WindowShape(length, slack=2 * length // 3)
    anchors = find_anchor_positions(words.hashes, shape)[windows].astype(np.int64)
    bounds = run_bounds(anchors)
    hasher = KarpRabin(words.hashes)
    first_words = windows[bounds[:-1]]
    last_words = windows[bounds[1:] - 1] + length - 1
    digests = hasher.spans(first_words, last_words + 1)
    starts = starts[first_words]
    stops = stops[last_words]

    gaps_before = np.cumsum(starts > np.roll(stops, 1))
    runs = run_bounds(
        np.searchsorted(offsets, bounds[:-1], "right"), gaps_before, digests
    )
    first_indices = runs[:-1]
    last_indices = runs[1:] - 1
    shingle_starts = anchors[bounds[first_indices]]
    segments = make_struct_array(
        start=starts[first_indices],
        stop=stops[last_indices],
        minhash=hasher.spans(shingle_starts, shingle_starts + shape.anchor_length).view(
            np.int64
        ),
        digest=digests[first_indices].view(np.int64),
    )
    return make_list_array(segments, np.searchsorted(bounds[first_indices], offsets))


def _extract_windows(texts: pa.Array, length: int, separator: str | None) -> pa.Array:
    words, starts, stops = _word_spans(texts, separator)
    windows, offsets = _window_starts(words, length)
    digests = KarpRabin(words.hashes).spans(windows, windows + length).view(np.int64)
    return make_list_array(
        make_struct_array(
            start=starts[windows], stop=stops[windows + length - 1], digest=digests
        ),
        offsets,
    )


def _window_starts(words: WordHashes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each window's first word, and the offsets that group the windows by text."""
    counts = np.maximum(np.diff(words.offsets) - length + 1, 0)
    return ranges(words.offsets[:-1], counts), counts_to_offsets(counts)


def _word_spans(
    texts: pa.Array, separator: str | None
) -> tuple[WordHashes, np.ndarray, np.ndarray]:
    """Return the word hashes of ``texts`` and each word's start and stop byte offsets within its text."""
    if separator is None:
        words, starts, stops = hash_words_with_spans(texts)
        text_starts = flatten_bytes(texts)[1][offsets_to_parent_indices(words.offsets)]
        return (
            words,
            (starts - text_starts).astype(np.int32),
            (stops - text_starts).astype(np.int32),
        )
    paragraphs = pc.split_pattern(texts, separator)
    (words, starts, _), (data, byte_offsets) = hash_words_with_spans(
        paragraphs.values
    ), flatten_bytes(paragraphs.values)
    paragraph_indices = offsets_to_parent_indices(words.offsets)
    stops = np.minimum(
        np.append(starts[1:], len(data)), byte_offsets[paragraph_indices + 1]
    )
    shifts = (paragraph_spans(paragraphs, separator)[0] - byte_offsets[:-1])[
        paragraph_indices
    ]
    words_by_text = WordHashes(
        words.hashes, words.offsets[paragraphs.offsets.to_numpy()]
    )
    return (
        words_by_text,
        (starts + shifts).astype(np.int32),
        (stops + shifts).astype(np.int32),
    )
