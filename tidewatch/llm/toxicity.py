"""Toxicity scoring with logistic regression on naive Bayes features (Wang and Manning, 2012).

Features are hashed character n-grams, so they capture stems, inflections and misspellings in any language.
Each is scaled by its log-count ratio between toxic and clean texts. Both counting and model fitting run on
the executors over all labelled rows. Model size does not depend on the size of the training set.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch.functions.columns import ColumnOrName
from tidewatch.llm.batches import (
    iter_chunks,
    limit_arrow_batch_size,
    make_list_array,
    map_texts,
    offsets_to_parent_indices,
    run_bounds,
    make_struct_array,
)
from tidewatch.llm.columns import sanitize_text
from tidewatch.llm.hashing import KarpRabin, lower_code_points
from tidewatch.llm.staging import stage
from tidewatch.settings import MAX_LOOKUP_ROWS
from tidewatch.storage import Folder, temporary_tables

TOXICITY_THRESHOLD = 0.5
NGRAM_LENGTHS = (4, 5, 6, 7)
HASH_BITS = 22
# Number of hash bucket ranges used to shuffle the partial counts.
NUM_HASH_RANGES = 256
NUM_FEATURES = 4_000
# Additive smoothing: pseudo-count of texts per n-gram, split by the overall toxic-to-clean proportion.
PRIOR_TEXTS = 4.0
L2_PENALTY = 5.0
# Default score when there are no labelled examples.
PRIOR_SCORE = 0.1
# Length normalization: features scale with sqrt(count) and are roughly halved at 16 times this many characters.
LENGTH_SCALE = 1_000
CHUNK_BYTES = 1 << 18
MODEL_FILE = "model.json"


class Features(NamedTuple):
    """The hash buckets (``slots``) of the selected n-grams and their log-count ``ratios``."""

    slots: np.ndarray
    ratios: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix of ``texts`` in sorted COO format: rows, columns and values."""
        is_feature = np.zeros(1 << HASH_BITS, bool)
        is_feature[self.slots] = True
        rows, buckets, counts = _count_ngrams(texts, is_feature)
        columns = np.searchsorted(self.slots, buckets)
        length_norm = (1 + pc.utf8_length(texts).to_numpy() / LENGTH_SCALE) ** -0.25
        return rows, columns, self.ratios[columns] * np.sqrt(counts) * length_norm[rows]


@dataclass(frozen=True)
class ToxicityModel:
    features: Features
    weights: np.ndarray
    bias: float

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full ``text`` is toxic. Empty or null text is scored on the bias alone."""
        return map_texts(sanitize_text(text), self._score, "double", CHUNK_BYTES)

    def _score(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = self.features.of(texts)
        margins = self.bias + np.bincount(
            rows, values * self.weights[columns], len(texts)
        )
        return pa.array(np.exp(-np.logaddexp(0, -margins)))


def train_model(examples: DataFrame, features: int = NUM_FEATURES) -> ToxicityModel:
    """Train a model on the ``text`` and ``label`` columns, where label 0 means clean.

    Rows with a null label are dropped, and rows are not deduplicated. If either class is missing, or no
    n-gram discriminates between them, the model predicts the smoothed toxic rate for every text.
    """
    limit_arrow_batch_size(examples.sparkSession)
    with temporary_tables():
        label = (F.col("label").cast("double") != 0).cast("int").alias("label")
        labelled = stage(
            examples.select(sanitize_text("text").alias("text"), label).dropna()
        )
        num_examples, num_toxic = labelled.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        selected_features = _select_features(labelled, features)
        if not len(selected_features.slots):
            odds = (num_toxic + PRIOR_SCORE) / (
                num_examples - num_toxic + 1 - PRIOR_SCORE
            )
            return ToxicityModel(selected_features, np.zeros(0), math.log(odds))
        estimator = LogisticRegression(
            regParam=L2_PENALTY / num_examples, standardization=False, tol=1e-4
        )
        lr_model = estimator.fit(stage(_vectorize_texts(labelled, selected_features)))
    return ToxicityModel(
        selected_features, lr_model.coefficients.toArray(), lr_model.intercept
    )


def save_model(model: ToxicityModel, folder: Folder) -> None:
    """Save ``model`` to a new ``folder`` so that later crawls can be scored consistently."""
    arrays = [array.tolist() for array in (*model.features, model.weights)]
    with folder.publish() as staging_folder:
        staging_folder.write_text(MODEL_FILE, json.dumps([*arrays, model.bias]))


def load_model(folder: Folder) -> ToxicityModel:
    buckets, ratios, weights, bias = json.loads(folder.read_text(MODEL_FILE))
    return ToxicityModel(
        Features(np.array(buckets, np.int64), np.array(ratios)), np.array(weights), bias
    )


def build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the input for ``train_model`` by joining each ``text`` to its ``toxic`` label on ``doc_id``.

    A document with multiple labels is toxic if any of them is. Null ids and null labels are dropped.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    if labels.count() <= MAX_LOOKUP_ROWS.of(labels):
        doc_labels = F.broadcast(doc_labels)
    return (
        docs.select("doc_id", "text").join(doc_labels, "doc_id").select("text", "label")
    )


def _count_ngrams(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, hash buckets and counts of the n-grams in ``texts``, sorted by row and bucket."""
    code_points, offsets = lower_code_points(texts)
    hashes = KarpRabin(code_points)
    row_indices = offsets_to_parent_indices(offsets)
    packed_keys = []
    for length in NGRAM_LENGTHS:
        buckets = (hashes.windows(length) >> np.uint64(64 - HASH_BITS)).view(np.int64)
        is_valid = row_indices[: len(buckets)] == row_indices[length - 1 :]
        if bucket_mask is not None:
            is_valid &= bucket_mask[buckets]
        packed_keys.append(
            row_indices[: len(buckets)][is_valid] << HASH_BITS | buckets[is_valid]
        )
    sorted_keys = np.sort(np.concatenate(packed_keys))
    bounds = run_bounds(sorted_keys)
    distinct_keys = sorted_keys[bounds[:-1]]
    return (
        distinct_keys >> HASH_BITS,
        distinct_keys & (1 << HASH_BITS) - 1,
        np.diff(bounds),
    )


def _select_features(labelled: DataFrame, max_features: int) -> Features:
    """Select the n-grams most significantly overrepresented in toxic texts, using a likelihood-ratio test."""
    partial_counts = labelled.mapInArrow(
        _count_document_frequencies, "range int, cells array<int>, counts array<int>"
    )
    counts = stage(
        partial_counts.repartition("range").mapInArrow(
            _merge_counts, "slot long, clean long, toxic long"
        )
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (total_clean and total_toxic):
        return Features(np.zeros(0, np.int64), np.zeros(0))

    toxic_rate = total_toxic / (total_toxic + total_clean)
    toxic, clean = F.col("toxic"), F.col("clean")
    ratio = F.log(
        (toxic / toxic_rate + PRIOR_TEXTS) / (clean / (1 - toxic_rate) + PRIOR_TEXTS)
    )
    llr = toxic * F.log(toxic / (toxic + clean) / toxic_rate)
    llr += F.when(
        clean > 0, clean * F.log(clean / (toxic + clean) / (1 - toxic_rate))
    ).otherwise(0)
    top_features = (
        counts.where(ratio > 0)
        .orderBy(llr.desc(), "slot")
        .limit(max_features)
        .select("slot", ratio.alias("ratio"))
    )
    return Features(
        *(
            column.to_numpy()
            for column in top_features.toArrow().sort_by("slot").columns
        )
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count one partition's document frequencies per hash bucket and label, indexed by ``2 * bucket + label``."""
    counts = np.zeros(2 << HASH_BITS, np.int32)
    for batch in iter_chunks(batches, "text", CHUNK_BYTES):
        rows, buckets, _ = _count_ngrams(batch["text"])
        np.add.at(counts, 2 * buckets + batch["label"].to_numpy()[rows], np.int32(1))
    indices = np.flatnonzero(counts).astype(np.int32)
    offsets = np.searchsorted(
        indices, np.arange(NUM_HASH_RANGES + 1) * (len(counts) // NUM_HASH_RANGES)
    )
    range_ids = np.arange(NUM_HASH_RANGES, dtype=np.int32)
    yield pa.record_batch(
        {
            "range": range_ids,
            "cells": make_list_array(indices, offsets),
            "counts": make_list_array(counts[indices], offsets),
        }
    )


def _merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(2 << HASH_BITS, np.int64)
    for batch in batches:
        np.add.at(
            totals,
            batch["cells"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy().astype(np.int64),
        )
    clean, toxic = totals[::2], totals[1::2]
    buckets = np.flatnonzero(np.logical_or(clean, toxic))
    yield pa.record_batch(
        {"slot": buckets, "clean": clean[buckets], "toxic": toxic[buckets]}
    )


def _vectorize_texts(labelled: DataFrame, features: Features) -> DataFrame:
    schema = StructType().add("features", VectorUDT()).add("label", "integer")
    arrow_schema = to_arrow_schema(schema)

    def vectorize(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, columns, values = features.of(batch["text"])
        offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        sparse_vectors = make_struct_array(
            type=np.zeros(batch.num_rows, np.int8),
            size=np.full(batch.num_rows, len(features.slots)),
            indices=make_list_array(columns, offsets),
            values=make_list_array(values, offsets),
        )
        return pa.record_batch(
            {"features": sparse_vectors, "label": batch["label"]}
        ).cast(arrow_schema)

    return labelled.mapInArrow(
        lambda batches: map(vectorize, iter_chunks(batches, "text", CHUNK_BYTES)),
        schema,
    )
