"""Parse raw text lines into typed rows, with a status column that gives the reason for any rejection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import first_failed_check
from tidewatch.functions.numbers import is_finite
from tidewatch.functions.text import format_template

STATUS_OK = "ok"
MAX_EPOCH_MILLIS = 9_999_999_999_999

# Patterns for the three fields of a transaction line.
ACCOUNT_PATTERN = r"\A[0-9]{1,18}\z"
MILLIS_PATTERN = r"\A[0-9]{1,13}\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,9}(\.[0-9]{1,2})?\z"


def parse_reading_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``status``, ``sensor_id``, ``ts`` and ``temperature`` from the JSON object in ``line``.

    Types are not coerced: ``id`` must be a string, ``timestamp`` an integer literal of epoch
    milliseconds and ``temperature`` a finite number. Other fields are ignored.
    """
    # Spark's parser stops after the first value and ignores trailing text. To detect that, wrap the
    # line in an array with its own hash as a sentinel: the hash is the second element only if the
    # line contained exactly one value.
    sentinel = F.xxhash64("line")
    wrapped_df = lines_df.withColumn(
        "_json", F.try_parse_json(format_template("[{},{}]", "line", sentinel))
    )
    payload = F.try_variant_get(
        "_json", "$[0]", "struct<id: variant, timestamp: variant, temperature: variant>"
    )
    parsed_df = wrapped_df.withColumn(
        "_json",
        F.when(F.try_variant_get("_json", "$[1]", "bigint") == sentinel, payload),
    )

    def extract_field(name: str, as_type: str, *json_types: str) -> Column:
        value = F.col("_json")[name]
        return F.when(
            F.substring_index(F.schema_of_variant(value), "(", 1).isin(*json_types),
            value.try_cast(as_type),
        )

    typed_df = parsed_df.withColumns(
        {
            "sensor_id": extract_field("id", "string", "STRING"),
            "ts": extract_field("timestamp", "bigint", "BIGINT"),
            "temperature": extract_field(
                "temperature", "double", "BIGINT", "DECIMAL", "DOUBLE"
            ),
        }
    )
    checks = {
        "malformed": F.col("_json").isNotNull(),
        "bad_id": F.col("sensor_id").isNotNull(),
        "bad_timestamp": F.col("ts").between(0, MAX_EPOCH_MILLIS),
        "bad_temperature": is_finite("temperature"),
    }
    fields = {
        "sensor_id": F.col("sensor_id"),
        "ts": F.timestamp_millis("ts"),
        "temperature": F.col("temperature"),
    }
    return _with_status(typed_df, checks, fields).drop("_json")


def parse_transaction_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``status``, ``account_id``, ``ts`` and ``amount_cents`` from ``account,millis,amount`` lines.

    Fields are unquoted and may be padded with spaces. Amounts are parsed as decimals, so cents are exact.
    """
    parts = F.split("line", ",", 4)
    account, millis, amount = (F.trim(F.get(parts, position)) for position in range(3))
    checks = {
        "malformed": F.array_size(parts) == 3,
        "bad_account": account.rlike(ACCOUNT_PATTERN),
        "bad_timestamp": millis.rlike(MILLIS_PATTERN),
        "bad_amount": amount.rlike(AMOUNT_PATTERN),
    }
    fields = {
        "account_id": account.try_cast("bigint"),
        "ts": F.timestamp_millis(millis.try_cast("bigint")),
        "amount_cents": (amount.try_cast("decimal(11,2)") * 100).cast("bigint"),
    }
    return _with_status(lines_df, checks, fields)


def split_by_status(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into valid typed rows and rejected lines with their raw text and ``status``."""
    is_ok = F.col("status") == STATUS_OK
    return parsed_df.filter(is_ok).drop("line", "status"), parsed_df.filter(
        ~is_ok
    ).select("seq", "line", "status")


def _with_status(
    lines_df: DataFrame, checks: dict[str, Column], fields: dict[str, Column]
) -> DataFrame:
    status_df = lines_df.withColumn(
        "status", F.coalesce(first_failed_check(checks), F.lit(STATUS_OK))
    )
    return status_df.withColumns(
        {
            name: F.when(F.col("status") == STATUS_OK, value)
            for name, value in fields.items()
        }
    )
