"""Clean and tokenize a corpus of raw documents for language model training.

Each stage consumes the full output of the previous one and is materialized to shared storage, so losing
an executor recomputes at most part of one stage. Every stage except the last preserves its input columns.
Null text is treated as empty, null and duplicate ids are allowed, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    mark_contaminated,
)
from tidewatch.llm.queries import load_tokenizer, read_table
from tidewatch.llm.simhash import drop_near_duplicates
from tidewatch.llm.staging import stage, staged
from tidewatch.llm.suffix_dedup import PASSAGE_WORDS, remove_repeats
from tidewatch.llm.toxicity import (
    TOXICITY_THRESHOLD,
    build_training_examples,
    train_model,
)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents in ``labels`` and drop toxic documents. With no labels, none are dropped."""
    model = train_model(
        build_training_examples(docs, read_table(spark, sf_dir, "labels"))
    )
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster. Duplicate rows share a cluster, as do all documents with no words."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long duplicate substrings and passages copied from earlier documents, dropping documents this empties.

    A document with a copied passage is dropped entirely if it contains a benchmark item. Removing the passage could
    hide the item from decontamination while leaving the surrounding text, such as its answer, in the corpus.
    ``n_chars`` is recomputed where the text changes. All other rows are unchanged, including nulls.
    """
    metadata = F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", metadata), passage_words=PASSAGE_WORDS
    )
    has_repeats = F.size("removed_spans") > 0
    text = (
        F.when(has_repeats, F.col("kept_text")).otherwise(F.col("text")).alias("text")
    )
    text_without_passages = F.when(
        F.size("passage_spans") > 0, F.col("cleaned_text")
    ).alias("shorter")
    text_versions_df = stage(
        deduped_df.select(
            "row", has_repeats.alias("has_repeats"), text, text_without_passages
        )
    )

    has_passages = F.col("shorter").isNotNull()
    search_df = text_versions_df.withColumn(
        "searched", F.when(has_passages, F.col("text"))
    )
    flagged_df = mark_contaminated(
        search_df, Benchmark(read_table(spark, sf_dir, "benchmark")), "searched"
    )

    is_unchanged = ~F.col("has_repeats") & ~has_passages
    final_text = F.coalesce("shorter", "text")
    row = F.col("row").withField("text", final_text)
    output_row = (
        F.when(is_unchanged, row)
        .otherwise(row.withField("n_chars", F.length(final_text)))
        .alias("row")
    )
    return (
        flagged_df.filter(~F.col("contaminated") & (is_unchanged | (final_text != "")))
        .select(output_row)
        .select("row.*")
    )


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether they decode back to its text. Empty text has no tokens."""
    return load_tokenizer().encode_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeats),
    ("benchmark_decontamination", without_benchmark_items),
    ("sentencepiece", as_pieces),
]


@staged
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    *cleaning_stages, (_, tokenize) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, clean in cleaning_stages:
        docs = stage(clean(spark, docs, sf_dir))
    return tokenize(spark, docs, sf_dir)
