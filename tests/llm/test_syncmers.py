from functools import reduce
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.helpers import get_query_plan, table, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm.syncmers import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    alignment,
    anchors,
    fingerprint,
    anchor_similarity,
)


def reference_syncmer_positions(tokens, k, s):
    def signed_hash(smer):
        # Spark hashes multiple values by using each hash as the seed for the next.
        return (
            reduce(lambda seed, token: xxh64_intdigest(token.encode(), seed), smer, 42)
            + 2**63
        ) % 2**64

    smer_hashes = [
        signed_hash(tokens[pos : pos + s]) for pos in range(len(tokens) - s + 1)
    ]
    windows = (smer_hashes[pos : pos + k - s + 1] for pos in range(len(tokens) - k + 1))
    return [
        pos
        for pos, hashes in enumerate(windows)
        if min(hashes) in (hashes[0], hashes[-1])
    ]


def compare(spark, left, right):
    pair_df = table(spark, "left string, right string", [(left, right)])
    anchors_df = pair_df.select(
        anchors("left").alias("left"), anchors("right").alias("right")
    )
    return tuple(
        anchors_df.select(
            anchor_similarity("left", "right"), alignment("left", "right")
        ).first()
    )


@pytest.mark.parametrize(
    ("text", "token", "k", "s"),
    [
        (generate_text(1, 500), WORD_PATTERN, 8, 3),
        ("la di " * 30, WORD_PATTERN, 5, 1),
        (generate_text(2, 60), CHARACTER_PATTERN, 15, 4),
    ],
    ids=["words", "tied hashes", "characters"],
)
def test_anchors_are_closed_syncmers(spark, text, token, k, s):
    tokens = text.split() if token == WORD_PATTERN else list(text.replace(" ", ""))
    [doc_anchors] = values(
        documents(spark, [(1, text)]).select(
            anchors("text", k, s, token).alias("anchors")
        )
    )
    positions = [anchor.position for anchor in doc_anchors]
    assert positions == reference_syncmer_positions(tokens, k, s)
    assert max(next_pos - pos for pos, next_pos in pairwise(positions)) <= k - s
    kmers = [tuple(tokens[pos : pos + k]) for pos in positions]
    hashes = [anchor.hash for anchor in doc_anchors]
    assert len(set(zip(kmers, hashes))) == len(set(kmers)) == len(set(hashes))


def test_passage_anchors_are_context_independent(spark):
    passage = generate_text(1, 300)
    num_shared = len(reference_syncmer_positions(passage.split(), 8, 3))
    similarity, best_alignment = compare(
        spark,
        f"{generate_text(2, 10)} {passage}",
        f"{generate_text(3, 47)} {passage} {generate_text(4, 250)}",
    )
    assert best_alignment == (num_shared, 37)
    assert 0.4 < similarity < 0.6


def test_similarity_is_zero_for_disjoint_and_one_for_equal_anchor_sets(spark):
    assert compare(spark, generate_text(1, 99), generate_text(2, 99)) == (0, None)
    assert compare(spark, None, "") == (1, (1, 0))
    assert compare(spark, "la " * 40, "la " * 50) == (1, None)


def test_extracts_anchors_from_cjk_text_without_spaces(spark):
    text = "".join(map(chr, range(0x4E00, 0x4F00)))
    assert compare(spark, text, f"前{text}")[1].shift == 1


def test_edge_case_fingerprints_match_only_for_equal_texts(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    fingerprints_df = docs.select(
        F.coalesce("text", F.lit("")).alias("text"),
        fingerprint(anchors("text")).alias("print"),
    )
    pairs = {(row["text"], row["print"]) for row in as_dicts(fingerprints_df)}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({signature for _, signature in pairs if signature})
    )
    assert (
        int(
            max((signature for _, signature in pairs), key=len)
            .split()[-1]
            .split(":")[0]
        )
        > 199_980
    )
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas")
        if node in get_query_plan(fingerprints_df)
    ]
    assert as_dicts(fingerprints_df.limit(0)) == []
