"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer (``k`` consecutive tokens) is a closed syncmer if its first or last s-mer has the minimum hash
among its s-mers. Selection is context-independent, so a passage produces the same anchors in every
document, and every window of ``2k - s - 1`` tokens contains at least one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.columns import ColumnOrName, as_column
from tidewatch.llm.columns import indices, let, sanitize_text

# Scripts without spaces, such as Thai and Chinese, begin at U+0E00. From there on, each character is a token.
WORD_PATTERN = r"[!-\u0DFF]+|\S"
CHARACTER_PATTERN = r"\S"


def anchors(
    text: ColumnOrName, k: int = 8, s: int = 3, token_pattern: str = WORD_PATTERN
) -> Column:
    """Return the closed syncmers of ``text`` as an array of ``(position, hash)``, ordered by position.

    Tokens are the matches of ``token_pattern``, and ``position`` is the zero-based token index. Text too
    short to contain a syncmer, including empty or null text, gets one anchor with the hash of the full text.
    A k-mer also qualifies if its first or last s-mer ties for the minimum hash. Text is never truncated,
    and identical texts produce identical anchors.
    """
    if not 0 < s < k:
        raise ValueError("s must lie between 0 and k.")
    sanitized = sanitize_text(text)
    tokens = F.regexp_extract_all(F.lower(sanitized), F.lit(token_pattern), 0)
    syncmers_col = let(
        let(tokens, lambda arr: _smer_hashes(arr, s)),
        lambda hashes: _closed_syncmers(hashes, k, s),
    )
    fallback = F.array(_anchor(F.lit(0), F.xxhash64(sanitized)))
    return let(
        syncmers_col,
        lambda syncmers: F.when(F.size(syncmers) > 0, syncmers).otherwise(fallback),
    )


def fingerprint(anchors_col: ColumnOrName) -> Column:
    """Serialize anchors as space-separated ``position:hash`` pairs, with hashes in hexadecimal."""
    parts = F.transform(
        anchors_col,
        lambda anchor: F.concat_ws(":", anchor["position"], F.hex(anchor["hash"])),
    )
    return F.array_join(parts, " ")


def anchor_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity (0 to 1) of two documents' anchor hashes, ignoring positions."""
    hashes = as_column(left)["hash"], as_column(right)["hash"]
    return F.size(F.array_intersect(*hashes)) / F.size(F.array_union(*hashes))


def alignment(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Align two documents and return ``(anchors, shift)``, or null if no anchor occurs exactly once in each.

    ``shift`` is the most common token offset (``right`` minus ``left``) among those anchors, and
    ``anchors`` is the number of anchors with that offset. Ties go to the largest shift.
    """
    left, right = as_column(left), as_column(right)
    merged = F.sort_array(F.concat(_tag_with_side(left, 0), _tag_with_side(right, 1)))
    best_alignment = let(F.sort_array(let(merged, _anchor_shifts)), _most_common_shift)
    return F.when(F.arrays_overlap(left["hash"], right["hash"]), best_alignment)


def _anchor(position: Column, hash_value: Column) -> Column:
    return F.struct(position.alias("position"), hash_value.alias("hash"))


def _smer_hashes(tokens: Column, s: int) -> Column:
    starts = indices(F.size(tokens) - s + 1)
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            *(F.get(tokens, start + offset) for offset in range(s))
        ),
    )


def _closed_syncmers(smer_hashes: Column, k: int, s: int) -> Column:
    last = k - s

    def get_hashes(start: Column, *offsets: int) -> list[Column]:
        return [F.get(smer_hashes, start + offset) for offset in offsets]

    def is_closed(start: Column) -> Column:
        return F.least(*get_hashes(start, 0, last)) == F.least(
            *get_hashes(start, *range(last + 1))
        )

    starts = F.filter(indices(F.size(smer_hashes) - last), is_closed)
    # These s-mers cover all k tokens, so their hashes identify the syncmer.
    return F.transform(
        starts,
        lambda start: _anchor(
            start, F.xxhash64(*get_hashes(start, *range(0, last, s), last))
        ),
    )


def _tag_with_side(anchors_col: Column, side: int) -> Column:
    def add_side(anchor: Column) -> Column:
        return F.struct(
            anchor["hash"].alias("hash"),
            F.lit(side).alias("side"),
            anchor["position"].alias("position"),
        )

    return F.transform(anchors_col, add_side)


def _anchor_shifts(merged: Column) -> Column:
    """Return the position difference for each hash that occurs exactly once per side. ``merged`` must be sorted."""

    def get_field(name: str, index: Column) -> Column:
        return F.get(merged, index)[name]

    def is_pair_start(index: Column) -> Column:
        matches_prev, matches_next, matches_after_next = (
            get_field("hash", index + offset).eqNullSafe(get_field("hash", index))
            for offset in (-1, 1, 2)
        )
        return (
            matches_next
            & ~matches_prev
            & ~matches_after_next
            & (get_field("side", index) < get_field("side", index + 1))
        )

    pair_starts = F.filter(indices(F.size(merged)), is_pair_start)
    return F.transform(
        pair_starts,
        lambda index: get_field("position", index + 1) - get_field("position", index),
    )


def _most_common_shift(shifts: Column) -> Column:
    """Return the length and value of the longest run in the sorted ``shifts`` array."""

    def is_run_boundary(index: Column) -> Column:
        return ~F.get(shifts, index).eqNullSafe(F.get(shifts, index - 1))

    def run_length_encode(bounds: Column) -> Column:
        def encode_run(index: Column) -> Column:
            start = F.get(bounds, index)
            stop = F.get(bounds, index + 1)
            return F.struct(
                (stop - start).alias("anchors"), F.get(shifts, start).alias("shift")
            )

        return F.transform(indices(F.size(bounds) - 1), encode_run)

    return F.array_max(
        let(F.filter(indices(F.size(shifts) + 1), is_run_boundary), run_length_encode)
    )
