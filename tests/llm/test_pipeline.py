import pytest

from corpus_pipeline import STAGES, run, without_benchmark_items, without_repeats
from tests.helpers import table, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_dicts,
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm.queries import load_tokenizer
from tidewatch.llm.staging import stage

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# An invented word that stands in for toxic content.
TOXIC_WORD = "grumbleworm"
PASSAGE = generate_text(50, 90)
ITEM = generate_text(51, 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [(n, int(n % 4 == 0)) for n in range(100, 260)] + [(None, 1), (1, None)]
    table(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", [(0, ITEM), (1, None)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def make_corpus(spark, rows):
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
    )


def test_pipeline_applies_every_stage(spark, data_dir):
    clean_rows = [(n, generate_text(n, 30)) for n in range(100, 260) if n % 4]
    toxic_rows = [
        (n, f"{TOXIC_WORD} {generate_text(n, 30)} {TOXIC_WORD}")
        for n in range(100, 268, 4)
    ]
    duplicate_rows = [
        (1, generate_text(1, 200)),
        (2, generate_text(1, 200).replace(" ", "  ")),
    ]
    overlapping_rows = [
        (3, f"{generate_text(3, 300)} <{PASSAGE}>"),
        (4, f"[{PASSAGE}] {generate_text(4, 300)}"),
        (5, PASSAGE),
    ]
    rows = [
        *clean_rows,
        *toxic_rows,
        *duplicate_rows,
        *overlapping_rows,
        (6, f"{generate_text(6, 40)} {ITEM}"),
    ]
    make_corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")

    decoded_df = run(spark, data_dir).withColumn(
        "text", load_tokenizer().decode("token_ids")
    )
    trimmed_rows = [
        (3, f"{generate_text(3, 300)} <>"),
        (4, f"[] {generate_text(4, 300)}"),
    ]
    assert values(decoded_df, "doc_id", "text") == [
        duplicate_rows[0],
        *trimmed_rows,
        *clean_rows,
    ]


@pytest.mark.parametrize(
    ("name", "rows_left"), list(zip(dict(STAGES), [13, 8, 9, 13, 13]))
)
def test_each_stage_handles_edge_case_rows_and_empty_tables(
    spark, data_dir, name, rows_left
):
    stage_fn = dict(STAGES)[name]
    docs_df = stage(with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS)))
    result_df = stage_fn(spark, docs_df, data_dir)
    rows = as_dicts(result_df)
    assert len(rows) == rows_left
    if name != STAGES[-1][0]:
        assert result_df.dtypes == docs_df.dtypes
        assert_conflicting_columns_preserved(rows)
    assert stage_fn(spark, docs_df.limit(0), data_dir).isEmpty()


def test_dedup_recomputes_n_chars(spark, data_dir):
    docs_df = make_corpus(spark, [(1, f"ä{PASSAGE}x"), (2, f"b{PASSAGE}yz")])
    assert values(without_repeats(spark, docs_df, data_dir), "text", "n_chars") == [
        ("byz", 3),
        ("äx", 2),
    ]


def test_removes_duplicate_50_word_passages_regardless_of_byte_overlap(spark, data_dir):
    passage = " ".join(f"é{n}" for n in range(50))
    short_passage = " ".join(f"x{n}" for n in range(49))
    assert len(passage.encode()) < 400
    reformatted = passage.upper().replace(" ", ",\n")
    texts = [
        f"a {passage} b",
        f"ç ({passage}) d",
        f"e {reformatted}",
        passage,
        f"f {short_passage} g",
        f"h {short_passage} i",
    ]
    deduplicated_df = without_repeats(
        spark, make_corpus(spark, enumerate(texts)), data_dir
    )
    assert values(deduplicated_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, "ç () d"),
        (2, "e "),
        (4, texts[4]),
        (5, texts[5]),
    ]


def test_passage_dedup_does_not_mask_benchmark_contamination(spark, tmp_path):
    item = " ".join(f"q{n}" for n in range(55))
    table(spark, "item_id bigint, text string", [(0, item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    deduplicated_df = without_repeats(
        spark,
        make_corpus(spark, enumerate([f"a {item} b", f"c {item} d", "e"])),
        str(tmp_path),
    )
    assert values(
        without_benchmark_items(spark, deduplicated_df, str(tmp_path)), "text"
    ) == ["e"]


def test_contaminated_documents_are_not_exempt_from_passage_dedup(spark, tmp_path):
    # The passage and both benchmark items are synthetic.
    passage, long_item = (
        " ".join(f"{letter}{n}" for n in range(55)) for letter in "pq"
    )
    items_df = table(spark, "item_id bigint, text string", [(0, long_item), (1, ITEM)])
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [
        f"a {long_item} b",
        f"c {long_item} d",
        f"e {passage} f",
        f"g {passage} h {ITEM}",
        f"i {passage} j",
        ITEM,
    ]

    deduplicated_df = without_repeats(
        spark, make_corpus(spark, enumerate(texts)), str(tmp_path)
    )
    assert values(deduplicated_df, "doc_id", "text") == [
        (0, texts[0]),
        (2, texts[2]),
        (4, "i  j"),
        (5, ITEM),
    ]
    assert values(
        without_benchmark_items(spark, deduplicated_df, str(tmp_path)), "doc_id"
    ) == [2, 4]
