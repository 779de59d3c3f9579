"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

The Viterbi algorithm searches the lattice of all trie matches for the segmentation with the highest
total log probability. Out-of-vocabulary characters fall back to their UTF-8 bytes.
Text is not normalized, and literal whitespace markers are encoded as byte pieces, so the round trip
is lossless.
"""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import ColumnOrName, as_column
from tidewatch.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    make_list_array,
    map_texts,
    counts_to_offsets,
    run_bounds,
    make_struct_array,
)
from tidewatch.llm.columns import sanitize_text
from tidewatch.llm.piece_model import PieceKind, Piece, PieceModel
from tidewatch.llm.trie import DoubleArrayTrie, Matches

# SentencePiece's whitespace symbol, its decoded text for unknown ids, and its penalty for
# out-of-vocabulary characters relative to the lowest piece score.
WHITESPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

SPACE = ord(" ")
# This byte never occurs in valid UTF-8, so no piece can span it.
SEPARATOR = 0xFF
# The lattice needs on the order of a hundred bytes of memory per input byte.
CHUNK_SIZE = 1 << 18


class UnigramTokenizer:
    """Builds Spark expressions that encode and decode text. The vocabulary must support byte fallback."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = [_piece_to_bytes(piece) for piece in model.pieces]
        kinds = [piece.kind for piece in model.pieces]
        byte_vocab = {
            surfaces[i]: i for i, kind in enumerate(kinds) if kind == PieceKind.BYTE
        }
        subword_vocab = {
            surfaces[i]: i
            for i, kind in enumerate(kinds)
            if kind in (PieceKind.NORMAL, PieceKind.USER_DEFINED)
        }
        if len(byte_vocab) < 256:
            raise ValueError("The vocabulary must have a piece for every byte.")

        self._scores = np.array([piece.score for piece in model.pieces])
        unknown_score = self._scores.min() - UNKNOWN_PENALTY
        for [byte], piece_id in byte_vocab.items():
            # Penalize each character only once: UTF-8 continuation bytes score 0.
            self._scores[piece_id] = 0.0 if 0x80 <= byte < 0xC0 else unknown_score
        self._trie = DoubleArrayTrie.build(byte_vocab | subword_vocab)
        self._separator = byte_vocab[bytes([SEPARATOR])]
        self._surfaces = pa.array([*surfaces, UNKNOWN_TEXT.encode()], pa.binary())
        self._spans_words = any(
            re.search(b"[^ ] ", surface) for surface in subword_vocab
        )
        self._dummy_prefix = model.dummy_prefix

    def encode(self, text: ColumnOrName) -> Column:
        """Encode ``text`` as piece ids. Empty or null text gives an empty array. Ties go to the longer last piece."""
        return map_texts(sanitize_text(text), self._encode, "array<int>", CHUNK_SIZE)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of piece ids to text. An empty or null array gives an empty string.

        Control pieces are dropped, null and out-of-range ids become ``UNKNOWN_TEXT``, and invalid UTF-8 becomes U+FFFD.
        """
        ids_or_empty = F.coalesce(as_column(ids), F.array())
        return F.make_valid_utf8(
            map_texts(ids_or_empty, self._decode, "binary", CHUNK_SIZE).cast("string")
        )

    def encode_documents(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

        Text is never truncated. Rows with null or duplicate ids are preserved, and other columns are dropped.
        """

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            round_trip = pc.equal(self._decode(ids), texts.cast(pa.binary()))
            return make_struct_array(
                token_ids=ids,
                n_tokens=ids.value_lengths().cast(pa.int64()),
                round_trip=round_trip,
            )

        result_type = "struct<token_ids array<int>, n_tokens long, round_trip boolean>"
        encoded = map_texts(
            sanitize_text(text_column), encode_and_verify, result_type, CHUNK_SIZE
        )
        return docs.select(id_column, encoded.alias("encoded")).select(
            id_column, "encoded.*"
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts. If no piece spans a word boundary, each distinct word is segmented only once."""
        data, offsets = flatten_bytes(texts)
        if self._dummy_prefix:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], SPACE)
            offsets = offsets + counts_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, bounds).dictionary_encode()
        ids = self._segment(words.dictionary).take(words.indices)
        return make_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        )

    def _segment(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        delimited = np.insert(data, offsets[1:], SEPARATOR)
        ids = find_best_path(
            self._trie.matches(delimited), self._scores, len(delimited)
        )
        word_ends = np.flatnonzero(ids == self._separator)
        return make_list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _decode(self, batch: pa.Array) -> pa.Array:
        ids = batch.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._surfaces) - 1
        data, offsets = flatten_bytes(
            self._surfaces.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        texts = unflatten_bytes(
            data, offsets[counts_to_offsets(batch.value_lengths().to_numpy())]
        )
        if not self._dummy_prefix:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


def find_best_path(lattice: Matches, scores: np.ndarray, size: int) -> np.ndarray:
    """Return the values along the highest-scoring lattice path from position 0 to ``size``.

    Positions that no match spans are cut points, which every path must visit. The segments between them are
    independent, so the Viterbi algorithm is vectorized across segments, advancing one position per step.
    """
    coverage_deltas = np.bincount(lattice.starts + 1, minlength=size + 1) - np.bincount(
        lattice.stops, minlength=size + 1
    )
    is_cut_point = np.cumsum(coverage_deltas) == 0
    cut_points = np.flatnonzero(is_cut_point)
    depths = (np.arange(size) - np.repeat(cut_points[:-1], np.diff(cut_points)))[
        lattice.starts
    ]
    depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
    order = np.argsort(depths, kind="stable")

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for run_start, run_stop in pairwise(run_bounds(depths[order]).tolist()):
        edges = order[run_start:run_stop]
        stops = lattice.stops[edges]
        path_scores = scores[lattice.values[edges]] + (
            best_scores[lattice.starts[edges]] if run_start else 0.0
        )
        improved = np.flatnonzero(path_scores > best_scores[stops])
        best_scores[stops[improved]], backpointers[stops[improved]] = (
            path_scores[improved],
            edges[improved],
        )

    is_on_path = np.zeros(size + 1, bool)
    cursors = cut_points[1:]
    while len(cursors):
        is_on_path[cursors] = True
        cursors = lattice.starts[backpointers[cursors]]
        cursors = cursors[~is_cut_point[cursors]]
    return lattice.values[backpointers[is_on_path]]


def _piece_to_bytes(piece: Piece) -> bytes:
    """Return the surface form of ``piece`` as bytes."""
    if piece.kind == PieceKind.BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    special_surfaces = {PieceKind.CONTROL: "", PieceKind.UNKNOWN: UNKNOWN_TEXT}
    return special_surfaces.get(
        piece.kind, piece.text.replace(WHITESPACE_MARKER, " ")
    ).encode()
