"""Input feed definitions: names, schemas and validation rules.

DataFrames are unordered, so each log records its arrival order in a ``seq`` column.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch import rules
from tidewatch.functions.columns import first_failed_check
from tidewatch.functions.numbers import is_finite
from tidewatch.sinks.logs import RANGE_COL
from tidewatch.storage import Folder
from tidewatch.streaming.options import RunOptions

# Supported file formats in lookup order, with their reader options.
TYPED_FORMATS = {"parquet": {}, "orc": {}}
FORMATS = {
    **TYPED_FORMATS,
    "json": {"mode": "failfast"},
    "csv": {"mode": "failfast", "header": "true"},
}

# Sort key that orders a feed's rows by their recorded arrival time.
ARRIVAL_ORDER = ("arrived_at", "seq")


class SchemaMismatchError(ValueError):
    """A declared column is missing from the stored data or has a different type."""


class InvalidRowsError(ValueError):
    """A feed that must be fully valid contains rows that fail validation."""


@dataclass(frozen=True)
class Feed:
    """A file or folder ``<data_dir>/<name>.<format>`` that can be read in batch or as a stream.

    ``checks`` returns a mapping from rejection reason to the condition that a valid row must
    satisfy.
    """

    name: str
    schema: str
    checks: Callable[[], dict[str, Column]] = dict

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the valid rows as a batch DataFrame."""
        return self.valid(self.read_raw(spark, data_dir))

    def stream(
        self,
        spark: SparkSession,
        data_dir: str,
        run: RunOptions = RunOptions(),
        *,
        any_order: bool = False,
    ) -> DataFrame:
        """Read the valid rows as a stream."""
        return self.valid(self.stream_raw(spark, data_dir, run, any_order=any_order))

    def read_raw(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all rows as a batch DataFrame, without validation."""
        location, file_format = self._locate(spark, data_dir)
        return spark.read.load(
            location.path, file_format, self.schema, **FORMATS[file_format]
        ).drop(RANGE_COL)

    def stream_raw(
        self,
        spark: SparkSession,
        data_dir: str,
        run: RunOptions = RunOptions(),
        *,
        any_order: bool = False,
    ) -> DataFrame:
        """Stream all rows without validation. With ``any_order``, a backlog is read a few files per micro-batch."""
        location, file_format = self._locate(spark, data_dir)
        if location.is_file():
            # The file stream source accepts only directories and globs, so match a single file with a glob.
            location = Folder(spark, str(data_dir)) / f"{{{self.name}.{file_format}}}"
        options = {**FORMATS[file_format], **run.source_options(spark, any_order)}
        return spark.readStream.load(
            location.path, file_format, self.schema, **options
        ).drop(RANGE_COL)

    def from_elements(
        self, spark: SparkSession, elements: Iterable[Sequence]
    ) -> DataFrame:
        """Create a DataFrame of the valid ``elements``. Omit ``seq``; it is assigned from each element's index."""
        indexed_rows = [(seq, *element) for seq, element in enumerate(elements)]
        return self.valid(spark.createDataFrame(indexed_rows, self.schema))

    def is_valid(self) -> Column:
        """Return a predicate that is true for rows that pass every check."""
        return reduce(operator.and_, self.checks().values(), F.lit(True))

    def valid(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_valid())

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows with all their columns, plus the first failed check as ``reason``."""
        return df.withColumn("reason", first_failed_check(self.checks())).filter(
            F.col("reason").isNotNull()
        )

    def require_schema(self, spark: SparkSession, data_dir: str) -> None:
        """Raise ``SchemaMismatchError`` if a declared column is missing or stored with a different type.

        ``timestamp_ntz`` columns are accepted and read as UTC. Text formats store no types, so a
        value of the wrong type fails at read time instead.
        """
        location, file_format = self._locate(spark, data_dir)
        dtypes = spark.read.load(
            location.path, file_format, **FORMATS[file_format]
        ).dtypes
        actual = {
            name: "timestamp" if dtype == "timestamp_ntz" else dtype
            for name, dtype in dtypes
        }
        expected = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        mismatches = [
            f"{name} should be {dtype} but is {actual.get(name, 'missing')}"
            for name, dtype in expected.items()
            if name not in actual
            or (file_format in TYPED_FORMATS and actual[name] != dtype)
        ]
        if mismatches:
            raise SchemaMismatchError(f"{location.path}: {'; '.join(mismatches)}")

    def _locate(self, spark: SparkSession, data_dir: str) -> tuple[Folder, str]:
        for file_format in FORMATS:
            location = Folder(spark, str(data_dir)) / f"{self.name}.{file_format}"
            if location.exists():
                return location, file_format
        raise FileNotFoundError(
            f"{data_dir} holds no {self.name}.{{{','.join(FORMATS)}}}"
        )


def _is_not_null(column: str) -> Column:
    return F.col(column).isNotNull()


READINGS = Feed(
    "sensor_readings",
    "seq bigint, sensor_id string, ts timestamp, temperature double, arrived_at timestamp",
    lambda: {
        "null_id": _is_not_null("sensor_id"),
        "null_ts": _is_not_null("ts"),
        "null_temperature": _is_not_null("temperature"),
        "not_finite": is_finite("temperature"),
    },
)

SMOKE = Feed(
    "smoke_samples",
    "seq bigint, ts timestamp, measure double, arrived_at timestamp",
    lambda: {
        "null_ts": _is_not_null("ts"),
        "null_measure": _is_not_null("measure"),
        "not_finite": is_finite("measure"),
    },
)

TRANSACTIONS = Feed(
    "account_transactions",
    "seq bigint, account_id bigint, ts timestamp, amount double",
    lambda: {
        "null_account": _is_not_null("account_id"),
        "null_ts": _is_not_null("ts"),
        "null_amount": _is_not_null("amount"),
        "not_finite": is_finite("amount"),
        "implausible_amount": F.abs("amount") < rules.IMPLAUSIBLE_PAYMENT,
    },
)

TRIPLES = Feed(
    "counter_triples",
    "seq bigint, triple array<int>",
    lambda: {
        "wrong_length": F.array_size("triple") == 3,
        "null_key": F.get("triple", 0).isNotNull(),
        "null_value": F.get("triple", 1).isNotNull(),
        "null_extra": F.get("triple", 2).isNotNull(),
    },
)

# This feed stores timestamps without a time zone; declaring them as ``timestamp`` reads them as UTC.
EVENTS = Feed(
    "events",
    "event_id bigint, ts timestamp, user_id bigint, event_type string, value double",
    lambda: {
        "null_user": _is_not_null("user_id"),
        "null_type": _is_not_null("event_type"),
        "null_ts": _is_not_null("ts"),
        "null_value": _is_not_null("value"),
        "not_finite": is_finite("value"),
    },
)

READING_LINES = Feed("reading_lines", "seq bigint, line string")
TRANSACTION_LINES = Feed("transaction_lines", "seq bigint, line string")
FRAUD_LABELS = Feed("fraud_labels", "txn_seq bigint, is_fraud boolean")
