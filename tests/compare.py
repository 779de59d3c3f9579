"""Helpers for comparing results against DuckDB's output for the same feeds."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewatch.jobs.definitions import with_valid_input_ctes


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run ``sql`` with a view for each Parquet file or directory in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def query(sql: str, data_dir: Path) -> pd.DataFrame:
    """Run ``sql``, which may reference the valid-input CTEs shared by the jobs' SQL definitions."""
    return to_sorted_pandas(run_sql(with_valid_input_ctes(sql), data_dir))


def to_sorted_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to a sorted pandas DataFrame, with timestamps as epoch microseconds and no loss of integer precision."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    target_schema = pa.schema(
        (f.name, pa.int64() if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    )
    sort_fields = sorted(
        target_schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.cast(target_schema).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
    return sorted_table.to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}.get
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a rounding tolerance."""
    actual_pdf = to_sorted_pandas(actual)
    expected_pdf = to_sorted_pandas(expected)
    assert list(actual_pdf.dtypes.items()) == list(expected_pdf.dtypes.items())
    assert len(actual_pdf) == len(expected_pdf)
    for name in actual_pdf:
        if not actual_pdf[name].equals(expected_pdf[name]):
            tolerance = (
                {"rtol": 1e-9, "atol": 1e-9}
                if actual_pdf[name].dtype == float
                else {"check_exact": True}
            )
            pd.testing.assert_series_equal(
                actual_pdf[name], expected_pdf[name], **tolerance
            )
