import zlib

import pandas as pd
import pytest

from tests.helpers import table, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm.queries import toxicity_scores
from tidewatch.llm.toxicity import (
    PRIOR_SCORE,
    build_training_examples,
    load_model,
    save_model,
    train_model,
)

# A made-up insult used only for testing.
TOXIC_WORD = "grumbleworm"
LABELS_SCHEMA = "doc_id bigint, toxic int"


def scores(spark, model, texts):
    return values(
        documents(spark, enumerate(texts)).withColumn("score", model.score("text")),
        "score",
        by="doc_id",
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {TOXIC_WORD * (n % 4 == 0)} {generate_text(-n, 20)}",
        )
        for n in range(100, 300)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (1, 0),
        (2, 0),
        (4, None),
        (5, 0),
        (5, 0),
        (None, 1),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, *EDGE_CASE_ROWS]))
    return train_model(
        build_training_examples(
            docs, with_conflicting_columns(table(spark, LABELS_SCHEMA, labels))
        ),
        features=40,
    )


def test_detects_variants_of_learned_toxic_word(spark, model):
    clean_text = generate_text(1, 30)
    texts = [
        clean_text,
        f"{clean_text} {TOXIC_WORD}",
        f"{TOXIC_WORD.upper()}S! {clean_text}",
        f"{clean_text} xgrumblewormy",
    ]
    assert [score >= 0.5 for score in scores(spark, model, texts)] == [
        False,
        True,
        True,
        True,
    ]


def test_scores_texts_independently_without_truncation(spark, model):
    long_text = "calm " * 400_000
    clean_score, toxic_suffix_score, *fragment_scores = scores(
        spark,
        model,
        [long_text, long_text + f"{TOXIC_WORD} " * 50, "gru", "mbl", None, ""],
    )
    assert clean_score < 0.5 < toxic_suffix_score <= 1
    assert fragment_scores[2] == fragment_scores[3] == fragment_scores[1] == clean_score


def test_reloaded_model_produces_identical_scores(spark, model, folder):
    save_model(model, folder / "model")
    texts = [TOXIC_WORD, generate_text(1, 30)]
    assert scores(spark, load_model(folder / "model"), texts) == scores(
        spark, model, texts
    )


def test_document_is_toxic_if_any_label_is_positive(spark, tiny_limits):
    labels = table(
        spark, LABELS_SCHEMA, [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (9, 1)]
    )
    docs = documents(spark, [(1, "a"), (2, "b"), (None, "c"), (3, None)])
    assert values(build_training_examples(docs, labels)) == [(None, 0), ("a", 1)]


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], PRIOR_SCORE),
        ([("calm text", 0)], 0.05),
        ([(TOXIC_WORD, 1)], 0.55),
        ([("", 1), (None, 0), (None, 0)], 0.275),
    ],
)
def test_falls_back_to_base_rate_on_degenerate_training_data(spark, examples, expected):
    model = train_model(table(spark, "text string, label int", examples))
    assert scores(spark, model, [None, TOXIC_WORD]) == pytest.approx([expected] * 2)
    assert scores(spark, model, []) == []


def test_job_detects_held_out_toxic_documents_without_label_leakage(
    spark, samples, tmp_path
):
    labels = pd.read_parquet(samples / "sf0.1/labels.parquet")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    # Deliberately invert the held-out labels so that any leakage into training degrades the predictions.
    labels.assign(toxic=labels.toxic.where(~is_held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    docs = pd.read_parquet(samples / "sf0.1/documents.parquet")
    docs[docs.doc_id.isin(labels.doc_id)].to_parquet(
        tmp_path / "documents.parquet", index=False
    )

    scored = labels.merge(
        toxicity_scores(spark, str(tmp_path)).toArrow().to_pandas(),
        on="doc_id",
        how="left",
    )
    assert scored.held_out.equals(is_held_out)
    assert (scored.predicted == (scored.score >= 0.5)).all()
    held_out = scored[scored.held_out]
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.88
    assert held_out[held_out.predicted == 1].toxic.mean() > 0.97
