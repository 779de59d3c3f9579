"""Remove every long byte substring that occurs more than once in a corpus (Lee et al., 2022).

In a suffix array, duplicates are adjacent entries with a long common prefix. The array is built in independent
partitions: texts are split into ``segments``, and only segments with the same anchor can share a window.
Identical segments are counted and deduplicated, and segments with a unique anchor are skipped as they can't match.
The rest are sorted by the column-wise construction in ``bwt``, one bounded block of anchors at a time.

Anchors and identical segments are identified by their 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import (
    group_bounds,
    map_groups,
    offsets_to_parent_indices,
    run_bounds,
)
from tidewatch.llm.bwt import suffix_array
from tidewatch.llm.columns import (
    ROW_KEY,
    join_on_row_key,
    let,
    merge_spans,
    row_key,
    sanitize_text,
    contiguous_span_runs,
    select_with_results,
    remove_spans,
)
from tidewatch.llm.passages import copied_spans
from tidewatch.llm.segments import WindowShape, extract_segments
from tidewatch.llm.staging import stage, staged
from tidewatch.storage import create_scratch_folder

REPEAT_BYTES = 400
PASSAGE_WORDS = 50
BLOCK_SEGMENTS = 5_000

_VARIANT_KEY = ["anchor", "digest"]
# These ten bytes never occur in UTF-8, so a number encoded with them can't collide with text.
_DIGITS_TO_NON_UTF8 = bytes.maketrans(b"0123456789", bytes(range(0xF5, 0xFF)))


def remove_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_segments: int = BLOCK_SEGMENTS,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs at another position in any text.

    Adds ``removed_spans``, the maximal ``(start, stop)`` ranges of such bytes, and ``kept_bytes``, the remaining
    bytes concatenated. ``kept_text`` is the same, but without any partially removed characters. All occurrences
    are removed, including the first, so duplicate rows and exact copies all become empty. Texts shorter than
    ``length``, including empty and null ones, have nothing removed. Ids only help distribute rows, and may be null
    or non-unique. Each input row yields one output row regardless of text length, and other columns pass through.

    That rule misses a copied passage if its words are short, or if its case, spacing or punctuation differ.
    Setting ``passage_words`` also adds ``passage_spans``, covered by runs of that many words that appear in a text
    with a smaller id, and ``cleaned_text``, which is ``kept_text`` without those spans. Here null ids sort last,
    and ties are broken by text hash. Both rules are evaluated against the original input.
    """
    key = row_key(docs, id_column, text_column)
    text = sanitize_text(docs[text_column])
    texts = docs.select(*key, docs[id_column].alias("id"), text.alias("text"))
    duplicates = _find_spans_to_remove(
        texts, WindowShape.of(length), block_segments, passage_words
    )
    data = text.cast("binary")
    spans = F.coalesce(duplicates["spans"], F.array())
    results = {
        "removed_spans": spans,
        "kept_bytes": let(
            data, lambda text_bytes: remove_spans(text_bytes, spans)
        ).cast("binary"),
        "kept_text": let(
            data,
            lambda text_bytes: remove_spans(
                text_bytes, _align_to_char_boundaries(text_bytes, spans)
            ),
        ),
    }
    if passage_words is not None:
        passages = F.coalesce(duplicates["passages"], F.array())

        def remove_spans_and_passages(text_bytes: Column) -> Column:
            merged_spans = merge_spans(
                F.concat(_align_to_char_boundaries(text_bytes, spans), passages)
            )
            return let(
                merged_spans,
                lambda spans_to_remove: remove_spans(text_bytes, spans_to_remove),
            )

        results |= {
            "passage_spans": passages,
            "cleaned_text": let(data, remove_spans_and_passages),
        }
    return select_with_results(
        join_on_row_key(docs, key, duplicates, "left"), docs, results
    )


@staged
def _find_spans_to_remove(
    texts: DataFrame, shape: WindowShape, block_segments: int, passage_words: int | None
) -> DataFrame:
    """Return duplicate byte ``spans`` per ``ROW_KEY``, plus copied ``passages`` if ``passage_words`` is set."""
    encoded = texts.select(*ROW_KEY, F.col("text").cast("binary").alias("data"))
    if passage_words is None:
        return _find_duplicate_spans(encoded, shape, block_segments)
    passages = copied_spans(texts, passage_words).withColumnRenamed("spans", "passages")
    return _find_duplicate_spans(encoded, shape, block_segments).join(
        passages, list(ROW_KEY), "full"
    )


def _find_duplicate_spans(
    texts: DataFrame, shape: WindowShape, block_segments: int
) -> DataFrame:
    runs = contiguous_span_runs(F.collect_set(F.struct("start", "stop")))
    spans = F.transform(
        runs, lambda run: _span(run["first"]["start"], run["last"]["stop"])
    )
    return (
        _find_duplicate_windows(texts, shape, block_segments)
        .groupBy(*ROW_KEY)
        .agg(spans.alias("spans"))
    )


def _find_duplicate_windows(
    texts: DataFrame, shape: WindowShape, block_segments: int
) -> DataFrame:
    """Return the ``ROW_KEY``, ``start`` and ``stop`` of spans that together cover all duplicate windows in ``texts``."""
    segments = _find_candidate_segments(texts, shape)
    first_location = F.min(F.struct(*ROW_KEY, "start", "size", "anchor_offset")).alias(
        "place"
    )
    variants = stage(
        segments.groupBy(*_VARIANT_KEY).agg(
            F.sum(_capped_occurrence_count()).alias("copies"), first_location
        )
    )
    exact_duplicates = segments.join(
        variants.filter("copies > 1"), _VARIANT_KEY, "semi"
    )

    colliding = stage(_get_colliding_variants(texts, variants))
    match_block = partial(
        _find_duplicates_in_block,
        shape=shape,
        scratch=create_scratch_folder(texts.sparkSession, "bwt").path,
    )
    is_oversized = F.col("count") > block_segments
    schema = "anchor long, digest long, start int, stop int"
    matches = map_groups(
        colliding.filter(~is_oversized), ["anchor"], match_block, schema, block_segments
    )
    oversized = (
        colliding.filter(is_oversized)
        .select(*_VARIANT_KEY, "data")
        .toDF(*texts.columns)
    )
    if not oversized.isEmpty():
        # Recurse on oversized anchor groups as a separate corpus, using longer anchors to split them further.
        matches = matches.union(
            _find_duplicate_windows(oversized, shape.tighter(), block_segments)
        )

    matched_spans = matches.join(variants.filter("copies = 1"), _VARIANT_KEY).select(
        *(F.col("place")[name] for name in ROW_KEY),
        *(F.col("place.start") + F.col(name) for name in ("start", "stop")),
    )
    return exact_duplicates.select(*ROW_KEY, "start", "stop").union(matched_spans)


@staged
def _find_candidate_segments(texts: DataFrame, shape: WindowShape) -> DataFrame:
    segments = stage(
        texts.select(*ROW_KEY, F.inline(extract_segments(F.col("data"), shape)))
    )
    return segments.join(
        _find_shared_anchors(segments, _capped_occurrence_count()), "anchor", "semi"
    )


def _capped_occurrence_count() -> Column:
    """Return the number of segments a row represents, capped at 2 since only uniqueness matters."""
    return F.when(F.col("stop") - F.col("start") > F.col("size"), 2).otherwise(1)


def _find_shared_anchors(segments: DataFrame, weight: Column) -> DataFrame:
    return stage(
        segments.groupBy("anchor").agg(F.sum(weight).alias("count")).filter("count > 1")
    )


def _get_colliding_variants(texts: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the bytes of distinct segments that share an anchor, with the ``count`` of such segments per anchor."""
    colliding = variants.join(
        _find_shared_anchors(variants, F.lit(1)), "anchor"
    ).select("*", "place.*")
    segments = F.collect_list(
        F.struct(*_VARIANT_KEY, "count", "anchor_offset", "start", "size")
    ).alias("wanted")

    def slice_segment(data: Column, segment: Column) -> Column:
        segment_with_data = segment.withField(
            "data", F.substring(data, segment["start"] + 1, segment["size"])
        )
        return segment_with_data.dropFields("start", "size")

    slices = let(
        F.col("data"),
        lambda data: F.transform(
            "wanted", lambda segment: slice_segment(data, segment)
        ),
    )
    return (
        texts.join(stage(colliding.groupBy(*ROW_KEY).agg(segments)), list(ROW_KEY))
        .select(F.inline(slices))
        .distinct()
    )


def _find_duplicates_in_block(
    block: pa.RecordBatch, shape: WindowShape, scratch: str
) -> pa.RecordBatch:
    """Return the runs of duplicate windows among the segments in ``block``.

    Every window contains its whole anchor, so the anchor is replaced by a short group id. This saves most sort passes.
    """
    group_ids = offsets_to_parent_indices(group_bounds(block, ["anchor"])).tolist()
    num_digits = len(str(group_ids[-1]))
    strings = [
        data[:offset]
        + (b"%0*d" % (num_digits, group_id)).translate(_DIGITS_TO_NON_UTF8)
        + data[offset + shape.anchor_length :]
        for data, offset, group_id in zip(
            block["data"].to_pylist(), block["anchor_offset"].to_pylist(), group_ids
        )
    ]
    suffixes = suffix_array(strings, scratch)
    matches_previous = suffixes.prefixes >= shape.slack + num_digits
    is_duplicate = matches_previous | np.roll(matches_previous, -1)

    windows = np.sort(
        suffixes.strings[is_duplicate].astype(np.int64) << 32
        | suffixes.offsets[is_duplicate]
    )
    runs = run_bounds(windows - np.arange(len(windows)))
    first_windows = windows[runs[:-1]]
    last_windows = windows[runs[1:] - 1]
    span_columns = {
        "start": first_windows.astype(np.int32),
        "stop": last_windows.astype(np.int32) + shape.length,
    }
    return pa.record_batch(
        {name: block[name].take(first_windows >> 32) for name in _VARIANT_KEY}
        | span_columns
    )


def _span(start: Column, stop: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"))


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    def find_boundary(position: Column, direction: int) -> Column:
        candidates = [position + step * direction for step in range(4)]
        is_continuation = [
            F.substring(data, candidate + 1, 1).between(b"\x80", b"\xbf")
            for candidate in candidates
        ]
        return F.coalesce(
            *(
                F.when(~is_mid_char, candidate)
                for candidate, is_mid_char in zip(candidates, is_continuation)
            )
        )

    return F.transform(
        spans,
        lambda span: _span(
            find_boundary(span["start"], -1), find_boundary(span["stop"], 1)
        ),
    )
