"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial, wraps
from typing import ParamSpec

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame

from tidewatch.storage import materialize, temporary_tables

_SETTINGS = {
    # Shuffle files can be as large as the corpus, and nothing reads them once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

Arguments = ParamSpec("Arguments")


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table and clean up the upstream shuffle files.

    Spark can't split a skewed join key while one side is still an aggregation on that key, so stage that side.
    """
    conf = rows.sparkSession.conf
    original_settings = {key: conf.get(key) for key in _SETTINGS}
    try:
        for key, value in _SETTINGS.items():
            conf.set(key, value)
        return materialize(rows)
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)


@contextmanager
def workspace() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Drop the tables staged in this block on exit. Yields a ``stage`` function for tables that must outlive it."""
    outer_context = copy_context()
    with temporary_tables():
        yield partial(outer_context.run, stage)


def staged(build: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate ``build`` to stage its result and then drop the intermediate tables it staged."""

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with workspace() as stage_result:
            return stage_result(build(*args, **kwargs))

    return wrapper


def resolve_task_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a shared Spark-style ``path`` to a PyArrow file system and path for use in a Python task."""
    if "://" not in path or path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
