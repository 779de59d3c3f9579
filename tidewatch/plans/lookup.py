"""Broadcast lookups against a small sorted table, which avoid shuffling the input rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidewatch.settings import MAX_LOOKUP_ROWS


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` above ``MAX_LOOKUP_ROWS`` rows (use a shuffle instead)."""
    max_rows = MAX_LOOKUP_ROWS.of(df)
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def lookup_as_of(
    spark: SparkSession,
    lookup_key: Column,
    sorted_keys: np.ndarray,
    values: pa.Array,
    inclusive: bool = True,
) -> Column:
    """Return the value for the last of ``sorted_keys`` below ``lookup_key``, or equal to it if ``inclusive``.

    ``sorted_keys`` must be ascending. The result is null if there is no match.
    Spark has no built-in binary search, so this makes one NumPy call per Arrow batch.
    """
    broadcast_table = spark.sparkContext.broadcast((sorted_keys, values))

    @F.arrow_udf(from_arrow_type(values.type))
    def look_up(lookup_keys: pa.Array) -> pa.Array:
        table_keys, table_values = broadcast_table.value
        indexes = (
            np.searchsorted(
                table_keys,
                lookup_keys.fill_null(0).to_numpy(),
                "right" if inclusive else "left",
            )
            - 1
        )
        is_missing = (indexes < 0) | lookup_keys.is_null().to_numpy(
            zero_copy_only=False
        )
        return table_values.take(pa.array(indexes, mask=is_missing))

    return look_up(lookup_key)
