"""Stateless row-wise operators that require no shuffle."""

from collections.abc import Callable, Iterator, Mapping
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidewatch import rules
from tidewatch.functions.numbers import celsius
from tidewatch.functions.text import tokens
from tidewatch.functions.times import jittered


def map_rows(
    df: DataFrame,
    predicate: Column | None = None,
    mapper: Mapping[str, Column] | None = None,
    key_selector: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Filter by ``predicate``, set the columns in ``mapper``, then derive keys from the result.

    Each expression may be a built-in, which runs in the JVM, or a pandas UDF call.
    """
    filtered_df = df if predicate is None else df.where(predicate)
    return filtered_df.withColumns(dict(mapper or {})).withColumns(
        dict(key_selector or {})
    )


def flat_map_rows(
    df: DataFrame, expand: Column | Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Map each row to zero or more rows with the given ``schema``.

    ``expand`` is an array of structs to explode, skipping null elements. For logic that can't be written
    as an expression, pass a function that maps a pandas batch to its output rows instead.
    """
    if isinstance(expand, Column):
        exploded_df = df.select(
            F.explode(expand.cast(ArrayType(StructType.fromDDL(schema)))).alias(
                "result"
            )
        )
        return exploded_df.where(F.col("result").isNotNull()).select("result.*")

    def expand_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(expand, batches)

    return df.mapInPandas(expand_batches, schema)


def filter_readings(
    readings_df: DataFrame, min_temperature: float = rules.DEEP_COLD_F
) -> DataFrame:
    return readings_df.where(F.col("temperature") >= min_temperature)


def project_ids(readings_df: DataFrame) -> DataFrame:
    """Select each reading's ``seq`` and ``sensor_id``."""
    return readings_df.select("seq", "sensor_id")


def to_celsius(readings_df: DataFrame, column: str = "temperature") -> DataFrame:
    return readings_df.withColumn(column, celsius(column))


def split_ids(
    df: DataFrame, column: str = "sensor_id", separator: str = "_"
) -> DataFrame:
    """Explode ``column`` into one row per token, replacing it with ``token_index`` and ``token``."""
    return df.select(
        "*", F.posexplode(tokens(column, separator)).alias("token_index", "token")
    ).drop(column)


def jitter_timestamps(
    df: DataFrame,
    max_jitter: timedelta = rules.MAX_JITTER,
    time_col: str = "ts",
    seed_col: str = "seq",
) -> DataFrame:
    """Shift each timestamp forward by less than ``max_jitter`` to test how a job handles out-of-order events."""
    return (
        df.withColumn(time_col, jittered(time_col, seed_col, max_jitter))
        if max_jitter
        else df
    )


def smoke_levels(
    samples_df: DataFrame, threshold: float = rules.SMOKE_LIMIT
) -> DataFrame:
    """Add each sample's ``smoke_level``."""
    return samples_df.withColumn(
        "smoke_level",
        F.when(F.col("measure") > threshold, rules.HIGH).otherwise(rules.LOW),
    )


def build_transaction_alerts(
    transactions_df: DataFrame, is_suspicious: Column | None = None
) -> DataFrame:
    """Return an alert with the account's ``id`` for each transaction matching ``is_suspicious`` (all by default)."""
    suspicious_df = map_rows(
        transactions_df.where(F.col("account_id").isNotNull()), is_suspicious
    )
    return suspicious_df.select("seq", F.col("account_id").alias("id"))
