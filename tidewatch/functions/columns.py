"""Helpers for column-or-name arguments and null-safe conditions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return F.coalesce(
        *(F.when(~is_true(condition), name) for name, condition in checks.items())
    )
