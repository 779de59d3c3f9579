"""Storage helpers for outputs, checkpoints and intermediate tables on the cluster's shared file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Spark estimates a source of unknown size at 2^63 bytes, then scales that down for pruned columns.
UNKNOWN_SIZE = 1 << 52

_temporary_tables: ContextVar[list[Folder]] = ContextVar("temporary_tables")


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system that Spark can access."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def numbers(self, partition_col: str) -> list[int]:
        """Return the partition values of the ``<partition_col>=<number>`` subfolders in ascending order."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as a single string to avoid one Py4J call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(
            int(number)
            for number in re.findall(rf"/{partition_col}=(-?\d+)[,}}]", listing)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def publish(self) -> Iterator[Folder]:
        """Yield a hidden staging folder and rename it to this path if the block succeeds.

        Readers never see a partial write, and a failed attempt needs no cleanup.
        """
        staging = (
            Folder(self.spark, self.path.rpartition("/")[0])
            / f"_drafts/{uuid.uuid4().hex}"
        )
        yield staging
        if self.exists() or not self._files.rename(staging._location, self._location):
            raise OSError(
                f"Could not publish {self.path}; is another run writing to the same place?"
            )

    def _remove(self) -> None:
        self._files.delete(self._location, True)


class FolderTracker:
    """Publishes and tracks folders so that a run deletes only the ones it created."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    @contextmanager
    def publish(self, folder: Folder) -> Iterator[Folder]:
        with folder.publish() as staging:
            yield staging
        self._made.add(folder.path)

    def discard(self, folder: Folder) -> None:
        """Delete ``folder`` only if it or its parent was published through this tracker."""
        if self._made & {folder.path, folder.path.rpartition("/")[0]}:
            self._made.discard(folder.path)
            folder._remove()


def create_scratch_folder(spark: SparkSession, name: str) -> Folder:
    """A new folder under the shared location that ``spark.checkpoint.dir`` names."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewatch-"))
        root = spark.sparkContext.getCheckpointDir()
    return Folder(spark, root) / f"{name}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the job's output folder: ``path`` if given, otherwise a new scratch folder for a one-off run."""
    return Folder(spark, str(path)) if path else create_scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size statistics.
    """
    folder = create_scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(folder.path)
    _temporary_tables.get([]).append(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of ``rows`` from Spark's file-based statistics, or from a row count for other sources."""
    estimate = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimate if estimate < UNKNOWN_SIZE else rows.count() * estimate_row_bytes(rows)
    )


def estimate_row_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for one uncompressed row, based on the schema."""
    return rows._jdf.schema().defaultSize()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables ``materialize`` wrote in the block, so they don't accumulate in a streaming job."""
    folders: list[Folder] = []
    token = _temporary_tables.set(folders)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for folder in folders:
            folder._remove()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override the given Spark SQL ``settings`` for the duration of the block."""
    original_values = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def persist(rows: DataFrame) -> DataFrame:
    """Cache ``rows``, letting AQE coalesce partitions to suit the data size.

    By default Spark keeps every shuffle partition, even empty ones. Each adds the overhead of a task
    and its status report to the driver on every read.
    """
    with overridden(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        return rows.persist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved to recover from executor loss."""
    try:
        yield persist(rows)
    finally:
        rows.unpersist()
