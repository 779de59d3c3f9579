"""Jobs that run each text operator with its default parameters on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.columns import sanitize_text
from tidewatch.llm.decontamination import Benchmark, find_overlaps
from tidewatch.llm.main_text import main_text
from tidewatch.llm.paragraph_dedup import remove_repeated_paragraphs
from tidewatch.llm.piece_model import PieceModel
from tidewatch.llm.sharding import SHARD_BYTES, assign_shards, hash_prefix, write_shards
from tidewatch.llm.simhash import near_duplicate_groups
from tidewatch.llm.suffix_dedup import PASSAGE_WORDS, remove_repeats
from tidewatch.llm.toxicity import (
    TOXICITY_THRESHOLD,
    build_training_examples,
    train_model,
)
from tidewatch.llm.unigram import UnigramTokenizer
from tidewatch.storage import resolve_output_folder

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(vocabulary: str | None = None) -> UnigramTokenizer:
    """Load a tokenizer from a SentencePiece model file, defaulting to ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``."""
    return UnigramTokenizer(
        PieceModel.read(
            vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remaining bytes.

    ``n_removed_with_passages`` also counts the bytes in 50-word runs that appear in an earlier document.
    """
    n_bytes = F.octet_length(sanitize_text("text")).cast("long")
    deduped = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        passage_words=PASSAGE_WORDS,
    )
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (n_bytes - F.octet_length("cleaned_text")).alias("n_removed_with_passages"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` fold (one of five)."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)
    docs = read_table(spark, data_dir, "documents")
    model = train_model(
        build_training_examples(
            docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
        )
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report each one's best-covered item and its coverage."""
    docs = read_table(spark, data_dir, "documents")
    overlaps = find_overlaps(docs, Benchmark(read_table(spark, data_dir, "benchmark")))
    top_overlaps = overlaps.groupBy(F.col("doc_id").alias("holder")).agg(
        F.max(F.struct("coverage", "item_id")).alias("worst")
    )
    return (
        docs.select("doc_id")
        .join(top_overlaps, F.col("doc_id").eqNullSafe(F.col("holder")), "left")
        .select(
            "doc_id",
            F.col("worst").isNotNull().alias("contaminated"),
            F.coalesce("worst.coverage", F.lit(0.0)).alias("coverage"),
            "worst.item_id",
        )
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate earlier ones, and report the amount removed per document."""
    deduped = remove_repeated_paragraphs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        F.col("kept_text").alias("text"),
        F.size("removed_paragraphs").cast("long").alias("n_removed_paragraphs"),
        (F.length(sanitize_text("text")) - F.length("kept_text"))
        .cast("long")
        .alias("n_removed_chars"),
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents as shards of at most ``max_bytes`` of text, and return their shard assignments."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), max_bytes)
    return write_shards(
        sharded, resolve_output_folder(spark, output) / "shards"
    ).select(
        "doc_id",
        "shard_id",
        hash_prefix("shard_id").alias("hash_prefix"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "shard_bytes",
    )


def document_pieces(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize each document into piece ids and report whether they decode back to the original text."""
    return load_tokenizer(vocabulary).encode_documents(
        read_table(spark, data_dir, "documents")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length in code points."""
    texts = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
