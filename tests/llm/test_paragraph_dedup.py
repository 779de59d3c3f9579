import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import values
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
from tidewatch.llm.hashing import WordHashes
from tidewatch.llm.minhash import Banding, jaccard_matrix
from tidewatch.llm.paragraph_dedup import ParagraphRules, remove_repeated_paragraphs
from tidewatch.llm.queries import repeated_paragraphs

WORD_PATTERN = re.compile(r"[^\W_]+")


def find_duplicate_positions(texts, length):
    """For each text, yield the character offsets covered by ``length``-word n-grams seen in an earlier text."""
    seen = set()
    for text in texts:
        matches = list(re.finditer(rf"({WORD_PATTERN.pattern})(?:[^\w\n]|_)*", text))
        words = [match[1].lower() for match in matches]
        ngrams = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        spans = [
            (matches[i].start(), matches[i + length - 1].end())
            for i, ngram in enumerate(ngrams)
            if ngram in seen
        ]
        yield {position for span in spans for position in range(*span)}
        seen.update(ngrams)


def brute_force_dedup(texts, min_words, passage_words=50):
    """Deduplicate ``texts`` by comparing every pair of paragraphs that share a shingle."""
    lines = [
        (doc_id, line, WORD_PATTERN.findall(line.lower()))
        for doc_id, text in enumerate(texts)
        for line in text.split("\n")
    ]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for _, _, words in lines
    ]
    inverted_index = defaultdict(list)
    for line_id, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(line_id)
    candidate_pairs = {
        pair
        for line_ids in inverted_index.values()
        for pair in combinations(line_ids, 2)
    }
    edges = [
        (i, j)
        for i, j in candidate_pairs
        if len(shingle_sets[i] & shingle_sets[j])
        / len(shingle_sets[i] | shingle_sets[j])
        >= 0.8
    ]
    roots = reference_components(len(lines), edges)

    removed_ids = set()
    nonempty_ids = [
        line_id for line_id, shingles in enumerate(shingle_sets) if shingles
    ]
    for (_, is_duplicate), group in groupby(
        nonempty_ids, lambda line_id: (lines[line_id][0], roots[line_id] != line_id)
    ):
        line_ids = list(group)
        if (
            is_duplicate
            and sum(len(lines[line_id][2]) for line_id in line_ids) >= min_words
        ):
            removed_ids.update(range(line_ids[0], line_ids[-1] + 1))

    removed_positions = (
        list(find_duplicate_positions(texts, passage_words))
        if passage_words
        else [set() for _ in texts]
    )
    offsets = Counter()
    for line_id, (doc_id, line, _) in enumerate(lines):
        if line_id in removed_ids:
            removed_positions[doc_id].update(
                range(offsets[doc_id], offsets[doc_id] + len(line) + 1)
            )
        offsets[doc_id] += len(line) + 1
    return [
        "".join(
            character for i, character in enumerate(f"{text}\n") if i not in removed
        ).removesuffix("\n")
        for text, removed in zip(texts, removed_positions)
    ]


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.999)
    num_pairs = 20_000
    assert banding.recall_at(0.8) >= 0.999 and banding.recall_at(0.3) < 0.05
    hashes = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 50), np.uint64)
    offsets = np.arange(num_pairs + 1) * 45
    left, right = (
        banding.keys(WordHashes(subset.ravel(), offsets))
        for subset in (hashes[:, 5:], hashes[:, :45])
    )
    assert (left == right).any(axis=1).mean() > 0.998
    assert (left == right).mean() == pytest.approx(0.8**banding.rows, abs=0.01)


def test_jaccard_similarities_are_exact_for_sets_of_any_size():
    sets = [np.arange(9_000), np.arange(1_000, 10_000), np.array([-1])]
    assert jaccard_matrix(sets).tolist() == [[1, 0.8, 0], [0.8, 1, 0], [0, 0, 1]]


def test_removes_later_near_duplicates_that_form_long_passage(spark):
    original = generate_text(1, 60)
    unique_text = generate_text(2, 9)
    near_duplicate = replace_word(original, 20)
    multiline_passage = "\n".join([generate_text(3, 25), "", generate_text(4, 25)])
    texts = [
        f"{original}\n{multiline_passage}",
        f"{unique_text}\n{near_duplicate.replace(' ', ', ')}\n",
        replace_word(near_duplicate, 40),
        replace_word(replace_word(original, 10), 30),
        f"new\n{multiline_passage}\n\nend",
        f"{generate_text(3, 25)}\nbetween\n{generate_text(4, 25)}",
        f"{generate_text(5, 50)}\n{generate_text(5, 50)}",
    ]
    result_df = remove_repeated_paragraphs(documents(spark, enumerate(texts)))
    assert values(result_df, "kept_text", "removed_paragraphs", by="doc_id") == [
        (texts[0], []),
        (f"{unique_text}\n", [1]),
        ("", [0]),
        (texts[3], []),
        ("new\n\nend", [1, 2, 3]),
        (texts[5], []),
        (generate_text(5, 50), [1]),
    ]


def test_removes_duplicate_passage_inside_later_paragraphs(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    prefix = generate_text(3, 40)
    suffix = generate_text(4, 40)
    texts = [
        f"{generate_text(5, 80)} {passage} {generate_text(6, 80)} {short_passage}",
        f"🦀 {prefix}. {passage.replace('a', 'A')}. {suffix}",
        f"{generate_text(7, 30)}: {passage.replace(' ', chr(10), 3)}!\nend",
        f"{generate_text(8, 30)} {short_passage} {generate_text(9, 30)}",
    ]
    docs_df = documents(spark, enumerate(texts))
    expected = [
        texts[0],
        f"🦀 {prefix}. {suffix}",
        f"{generate_text(7, 30)}: \nend",
        texts[3],
    ]
    assert (
        values(remove_repeated_paragraphs(docs_df), "kept_text", by="doc_id")
        == expected
    )


@pytest.mark.parametrize("length", [1, 9])
def test_finds_all_overlapping_and_periodic_passages(spark, length):
    rng = random.Random(length)
    tokens = ["a ", "a, ", "é ", "é\n", "word. "]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(120))) for _ in range(40)]
    texts += ["b " * 300, "x " + "b " * 200 + "y", "b c " * 90, "z " + "c b " * 70]
    result_df = remove_repeated_paragraphs(
        documents(spark, enumerate(texts)), ParagraphRules(passage_words=length)
    )
    assert values(result_df, "kept_text", by="doc_id") == brute_force_dedup(
        texts, 50, length
    )


def test_finds_all_near_duplicates_in_large_lsh_buckets(spark, monkeypatch):
    monkeypatch.setattr("tidewatch.llm.paragraph_dedup.PROBE_SPACING", 2)
    rng = random.Random(0)
    texts = [generate_text(1, 70)]
    for i in range(70):
        texts.append(replace_word(rng.choice(texts), rng.randrange(70), f"w{i}"))
    texts = rng.sample(texts, 50)
    rules = ParagraphRules(tile_rows=4, passage_words=None)
    deduplicated = values(
        remove_repeated_paragraphs(documents(spark, enumerate(texts)), rules),
        "kept_text",
        by="doc_id",
    )
    assert 1 < deduplicated.count("") < 49
    assert deduplicated == brute_force_dedup(texts, 50, None)


def test_handles_edge_case_rows_conflicting_columns_and_custom_separator(spark):
    rows = [*EDGE_CASE_ROWS, (7, f"a.|{generate_text(5, 120)}.|b|c")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual_rows = as_dicts(
        remove_repeated_paragraphs(docs_df, ParagraphRules(separator=".|"))
    )
    changed_texts = {(None, generate_text(6, 120)): "", rows[-1]: "a.|b|c"}
    expected = [
        (doc_id, text, changed_texts.get((doc_id, text), text or ""))
        for doc_id, text in rows
    ]
    assert Counter(
        (row["doc_id"], row["text"], row["kept_text"]) for row in actual_rows
    ) == Counter(expected)
    assert_conflicting_columns_preserved(actual_rows)


def test_handles_empty_table(spark):
    assert as_dicts(remove_repeated_paragraphs(documents(spark, []))) == []


def test_job_matches_reference_on_sample_documents(spark, samples):
    texts = (
        pq.read_table(samples / "sf0.001/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (kept_text, len(text) - len(kept_text))
        for text, kept_text in zip(texts, brute_force_dedup(texts, 50))
    ]
    result_df = repeated_paragraphs(spark, str(samples / "sf0.001"))
    assert values(result_df, "text", "n_removed_chars", by="doc_id") == expected
