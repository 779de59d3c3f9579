"""Synthetic documents and helpers for the text operator tests."""

import random
from collections.abc import Iterable, Sequence
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

# Column names that the operators use internally, plus names that need escaping.
CONFLICTING_COLUMNS = (
    *"id id_hash text_hash data spans numbers node root row count first slot shard bytes label score".split(),
    *"anchor digest payload original fingerprint coverage".split(),
    "with.dot",
    "with `quotes`",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, so that texts with different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase + "éß", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_word(text: str, position: int, replacement: str = "changed") -> str:
    words = text.split(" ")
    return " ".join([*words[:position], replacement, *words[position + 1 :]])


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "word"),
    (5, generate_text(5, 120)),
    (5, generate_text(5, 120)),
    (6, generate_text(6, 120)),
    (6, generate_text(7, 120)),
    (None, generate_text(8, 120)),
    (None, generate_text(6, 120)),
    (None, None),
    (-(2**63), "NUL \0, an emoji 🦀, a marker ▁ and 漢字かな\r\n"),
    (2**63 - 1, generate_text(9, 200_000)),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", list(rows)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def reference_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    roots = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots
