"""Remove exact and near-duplicate paragraphs using MinHash LSH.

Paragraphs with the same words map to one node, identified by a 64-bit hash. Nodes that collide in a band are
verified by the exact Jaccard similarity of their word shingles, and each connected component of verified pairs
keeps its first paragraph. Text is fetched only for colliding paragraphs. The ``passages`` module detects text
copied into an otherwise different paragraph.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.batches import (
    make_list_array,
    map_texts,
    offsets_to_parent_indices,
    chunk_slices,
    make_struct_array,
)
from tidewatch.llm.buckets import TILE_ROWS, find_bucket_components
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
from tidewatch.llm.hashing import KarpRabin, WordHashes, hash_words
from tidewatch.llm.minhash import Banding, jaccard_matrix, hash_shingles
from tidewatch.llm.passages import copied_spans, paragraph_spans
from tidewatch.llm.staging import stage, staged, workspace
from tidewatch.plans.groups import broadcast_if_small

# Shuffle band keys a few bands at a time to bound disk usage.
BANDS_PER_SHUFFLE = 6
# Sample one in this many paragraphs to detect skewed groups that are too large for one task.
PROBE_SPACING = 500
_PARAGRAPH_TYPE = "struct<start int, stop int, number int, span struct<start int, stop int>, node long, buckets array<long>>"


@dataclass(frozen=True)
class ParagraphRules:
    """Settings for paragraph and passage deduplication.

    Paragraphs are duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``, ignoring case and punctuation. Bands are tuned to find a pair exactly at the threshold with
    probability ``recall``. Duplicates are removed only if they total at least ``min_words`` consecutive words, which
    preserves common headings and greetings in original text. Any run of ``passage_words`` words that also occurs in
    an earlier text is removed regardless of paragraph boundaries; set it to None to remove only whole paragraphs.
    """

    separator: str = "\n"
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    min_words: int = 50
    tile_rows: int = TILE_ROWS
    passage_words: int | None = 50

    @property
    def banding(self) -> Banding:
        return Banding.tuned(self.threshold, self.recall)


def remove_repeated_paragraphs(
    docs: DataFrame,
    rules: ParagraphRules = ParagraphRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``removed_paragraphs`` (zero-based indices) and ``kept_text`` (the remaining text, minus copied passages).

    Each component keeps its earliest paragraph in the document with the smallest id. Null ids sort last, ties are
    broken by text hash, and rows with the same id and hash are treated as one document and get the same result.
    The same ordering decides which document keeps a passage. Duplicates are detected in the original input, before
    any removal. Paragraphs without words are removed only inside a removed passage. Null and empty texts return an
    empty string. The output has one row per input row, regardless of text length, and all other columns pass through.
    """
    join_key = row_key(docs, id_column, text_column)
    text = sanitize_text(docs[text_column])
    removals = _find_removals(
        docs.select(*join_key, docs[id_column].alias("id"), text.alias("text")), rules
    )

    # A paragraph is removed with its trailing separator, so append a temporary one for the last paragraph.
    text_bytes = F.concat(text, F.lit(rules.separator)).cast("binary")
    deduplicated = let(text_bytes, lambda data: remove_spans(data, removals["spans"]))

    def strip_trailing_separator(remaining: Column) -> Column:
        stripped = F.left(remaining, F.length(remaining) - len(rules.separator))
        return F.when(remaining.endswith(rules.separator), stripped).otherwise(
            remaining
        )

    results = {
        "removed_paragraphs": F.coalesce(removals["numbers"], F.array()),
        "kept_text": F.when(removals["spans"].isNull(), text).otherwise(
            let(deduplicated, strip_trailing_separator)
        ),
    }
    return select_with_results(
        join_on_row_key(docs, join_key, removals, "left"), docs, results
    )


@staged
def _find_removals(texts: DataFrame, rules: ParagraphRules) -> DataFrame:
    """For each ``ROW_KEY``, return the duplicate paragraph indices (``numbers``) and all byte ``spans`` to remove."""
    removals = _find_duplicate_paragraphs(texts, rules)
    if rules.passage_words is not None:
        removals = removals.unionByName(
            copied_spans(texts, rules.passage_words, rules.separator),
            allowMissingColumns=True,
        )
    indices, spans = (F.flatten(F.collect_list(name)) for name in ("numbers", "spans"))
    return removals.groupBy(*ROW_KEY).agg(
        indices.alias("numbers"), merge_spans(spans).alias("spans")
    )


@staged
def _find_duplicate_paragraphs(texts: DataFrame, rules: ParagraphRules) -> DataFrame:
    features = map_texts(
        F.col("text"), partial(_describe, rules=rules), f"array<{_PARAGRAPH_TYPE}>"
    )
    with workspace() as stage_output:
        banded = stage(texts.select(*ROW_KEY, "id", F.inline(features)))
        collisions = stage_output(_find_bucket_collisions(banded, rules.banding))
        paragraphs = stage_output(banded.drop("buckets"))
    candidates = collisions.join(
        stage(_get_node_paragraphs(collisions, paragraphs, texts, rules)), "node"
    )
    components = find_bucket_components(
        candidates, partial(_find_similar_pairs, rules=rules), rules.tile_rows
    )

    sort_key = F.struct(F.isnull("id"), "id", "text_hash", "number")
    clustered = paragraphs.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    canonical = (
        clustered.groupBy("root")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = clustered.join(stage(canonical), "root").filter(
        sort_key > F.col("first")
    )

    runs = contiguous_span_runs(
        F.collect_set(F.struct("start", "stop", "number", "span"))
    )
    passages = F.filter(
        runs, lambda run: run["last"]["stop"] - run["first"]["start"] >= rules.min_words
    )
    runs_by_doc = (
        duplicates.groupBy(*ROW_KEY)
        .agg(passages.alias("runs"))
        .filter(F.size("runs") > 0)
    )
    indices = F.flatten(
        F.transform(
            "runs",
            lambda run: F.sequence(run["first"]["number"], run["last"]["number"]),
        )
    )
    spans = F.transform(
        "runs",
        lambda run: run["first"]["span"].withField("stop", run["last"]["span"]["stop"]),
    )
    return runs_by_doc.select(*ROW_KEY, indices.alias("numbers"), spans.alias("spans"))


def _split_paragraphs(text: Column, rules: ParagraphRules) -> Column:
    return F.split(
        text, "".join(f"\\x{{{ord(character):x}}}" for character in rules.separator)
    )


def _describe(texts: pa.Array, rules: ParagraphRules) -> pa.Array:
    """Compute the position, node hash and LSH buckets of each paragraph that contains words.

    ``start`` and ``stop`` are word offsets within the text, and ``span`` holds the byte offsets.
    """
    split = pc.split_pattern(texts, rules.separator)
    words = hash_words(split.values)
    bounds = split.offsets.to_numpy()
    nonempty = np.flatnonzero(np.diff(words.offsets))
    starts = words.offsets[nonempty]
    stops = words.offsets[nonempty + 1]
    first_paragraph_indices = bounds[offsets_to_parent_indices(bounds)[nonempty]]
    band_keys = rules.banding.keys(
        hash_shingles(
            WordHashes(words.hashes, np.append(0, stops)), rules.shingle_words
        )
    )
    byte_starts, byte_stops = (
        offsets[nonempty].astype(np.int32)
        for offsets in paragraph_spans(split, rules.separator)
    )
    paragraphs = make_struct_array(
        start=(starts - words.offsets[first_paragraph_indices]).astype(np.int32),
        stop=(stops - words.offsets[first_paragraph_indices]).astype(np.int32),
        number=(nonempty - first_paragraph_indices).astype(np.int32),
        span=make_struct_array(start=byte_starts, stop=byte_stops),
        node=KarpRabin(words.hashes).spans(starts, stops).view(np.int64),
        buckets=make_list_array(
            band_keys.ravel(), np.arange(len(band_keys) + 1) * band_keys.shape[1]
        ),
    )
    return make_list_array(paragraphs, np.searchsorted(nonempty, bounds))


def _find_bucket_collisions(paragraphs: DataFrame, banding: Banding) -> DataFrame:
    """Return distinct (``bucket``, ``node``) pairs, excluding buckets found to contain a single node.

    Skew is detected by sampling: hot nodes (with many copies) are deduplicated, and hot buckets (with many nodes)
    are kept without being shuffled to a single task. The sample affects only load balancing.
    """
    sampled = paragraphs.sample(1 / PROBE_SPACING, seed=0).groupBy("node")
    sampled = stage(
        sampled.agg(F.first("buckets").alias("buckets"), F.count("*").alias("copies"))
    )
    hot_nodes = sampled.filter("copies > 1").drop("copies")
    other_nodes = paragraphs.join(
        broadcast_if_small(hot_nodes.select("node"), hot_nodes.count()), "node", "anti"
    )
    nodes = other_nodes.select(*hot_nodes.columns).union(hot_nodes)
    hot_buckets = stage(
        sampled.select(F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
        .filter("count > 2")
    )

    def explode_buckets(buckets: Column) -> DataFrame:
        return nodes.select(F.explode(buckets).alias("bucket"), "node")

    def find_unskewed_collisions(first_band: int) -> DataFrame:
        bucket_window = Window.partitionBy("bucket")
        unskewed = explode_buckets(
            F.slice("buckets", first_band + 1, BANDS_PER_SHUFFLE)
        ).join(hot_buckets, "bucket", "anti")
        flagged = unskewed.withColumn(
            "collides",
            F.min("node").over(bucket_window) < F.max("node").over(bucket_window),
        )
        return stage(flagged.filter("collides").drop("collides"))

    batches = map(find_unskewed_collisions, range(0, banding.bands, BANDS_PER_SHUFFLE))
    return reduce(
        DataFrame.union,
        batches,
        explode_buckets(F.col("buckets")).join(hot_buckets, "bucket", "semi"),
    ).distinct()


def _get_node_paragraphs(
    nodes: DataFrame, paragraphs: DataFrame, texts: DataFrame, rules: ParagraphRules
) -> DataFrame:
    """Return each ``node`` with the text of one representative ``paragraph``."""
    representatives = (
        paragraphs.join(stage(nodes.select("node").distinct()), "node", "semi")
        .groupBy("node")
        .agg(F.min(F.struct(*ROW_KEY, "number")).alias("place"))
        .groupBy(*(F.col("place")[name].alias(name) for name in ROW_KEY))
        .agg(F.collect_list(F.struct("node", "place.number")).alias("wanted"))
    )

    def attach_text(paragraph_texts: Column) -> Column:
        return F.transform(
            "wanted",
            lambda x: x.withField("paragraph", F.get(paragraph_texts, x["number"])),
        )

    node_texts = texts.join(stage(representatives), list(ROW_KEY)).select(
        F.inline(let(_split_paragraphs(F.col("text"), rules), attach_text))
    )
    return node_texts.select("node", "paragraph").distinct()


def _find_similar_pairs(
    block: pa.RecordBatch, bounds: np.ndarray, rules: ParagraphRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    shingle_sets = []
    for chunk in chunk_slices(block["paragraph"]):
        shingles = hash_shingles(
            hash_words(block["paragraph"][chunk]), rules.shingle_words
        )
        shingle_sets += map(
            np.unique, np.split(shingles.hashes, shingles.offsets[1:-1])
        )
    for start, stop in pairwise(bounds.tolist()):
        left, right = np.nonzero(
            jaccard_matrix(shingle_sets[start:stop]) >= rules.threshold
        )
        yield start + left[left < right], start + right[left < right]
