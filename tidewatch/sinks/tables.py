"""Parquet tables with append, upsert and replace semantics.

Every write goes to a numbered subfolder that is committed with an atomic rename. Results are never
overwritten or deleted, so a failed write can't corrupt existing data.
"""

import json
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tidewatch.functions.measures import Measures, merge_partial_exprs, aggregate_exprs
from tidewatch.functions.times import instant, utc_date
from tidewatch.storage import Folder, FolderTracker, cached

BATCH_COL = "batch"
DAY_COL = "day"

# Batch id for data backfilled before the stream starts. The stream's own batch ids start at 0.
BACKFILL_BATCH_ID = -1

# If a micro-batch covers more days than this, deduplication skips pruning and scans all stored keys.
MAX_SEARCHED_DAYS = 64


class AppendTable:
    """An append-only table with one ``batch=<id>`` partition per micro-batch."""

    def __init__(self, folder: Folder, partition_by: Sequence[str] = ()) -> None:
        self.folder = folder
        self._partition_by = partition_by
        self._about = folder / "_about"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows`` idempotently, skipping the write if ``batch_id`` already exists."""
        if not self._about.exists():
            with self._about.publish() as staging:
                staging.write_text("schema.json", rows.schema.json())
        if not self.has(batch_id):
            with self.part(batch_id).publish() as staging:
                rows.write.partitionBy(*self._partition_by).parquet(staging.path)

    def has(self, batch_id: int) -> bool:
        return self.part(batch_id).exists()

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return self.folder.numbers(BATCH_COL)

    def read(self) -> DataFrame:
        return self.read_batches(self.batches()).drop(BATCH_COL)

    def added_by(self, batch_id: int) -> DataFrame:
        return self.read_batches([batch_id]).drop(BATCH_COL)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given micro-batches, with each row's batch id in the ``batch`` column."""
        if not batch_ids:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")
        schema = StructType.fromJson(
            json.loads(self._about.read_text("schema.json"))
        ).add(BATCH_COL, "long")
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *(self.part(batch_id).path for batch_id in batch_ids)
        ).select(*schema.names)

    def part(self, batch_id: int) -> Folder:
        return self.folder / f"{BATCH_COL}={batch_id}"


class DeduplicatedTable:
    """An append-only table deduplicated on the ``identity`` key, however late a duplicate arrives.

    Duplicates have the same ``time``, so a micro-batch reads only the day partitions it covers, filtered
    to its own min/max range of ``time`` and of each integer key column. Whenever ``merge_every``
    micro-batches, or as many compacted segments, have accumulated, their keys are compacted into one segment.
    The number of folders to scan therefore grows logarithmically with the number of micro-batches.
    """

    def __init__(
        self,
        folder: Folder,
        identity: Sequence[str],
        time: str = "ts",
        merge_every: int = 8,
    ) -> None:
        self._table = AppendTable(folder, partition_by=[DAY_COL])
        self._identity = list(identity)
        self._time = time
        self._merge_every = merge_every
        self._merges = FolderTracker()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows whose key is in no earlier micro-batch. ``rows`` must be unique by key."""
        with cached(rows) if batch_id > 0 else nullcontext():
            self._table.write(
                self.unseen(rows, batch_id).withColumn(DAY_COL, utc_date(self._time)),
                batch_id,
            )

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows whose key does not appear in micro-batches 0 through ``batch_id - 1``."""
        if batch_id <= 0:
            return rows
        key_schema = rows.select(*dict.fromkeys([*self._identity, self._time])).schema
        segments = [
            self._stretch(first_id, size, key_schema)
            for first_id, size in self.stretches(batch_id)
        ]
        date = utc_date(self._time).cast("string")
        time_micros = F.unix_micros(self._time)
        integer_cols = [
            field.name
            for field in key_schema
            if isinstance(field.dataType, IntegralType)
        ]
        min_max_exprs = (
            F.array(F.min(column), F.max(column))
            for column in [time_micros, *integer_cols]
        )
        daily_bounds = (
            rows.groupBy(date).agg(*min_max_exprs).take(MAX_SEARCHED_DAYS + 1)
        )
        if len(daily_bounds) > MAX_SEARCHED_DAYS:
            existing_df = self._read(segments, key_schema)
        else:
            range_filters = (
                self._is_within(bounds, integer_cols) for bounds in daily_bounds
            )
            partitions = [
                segment / f"{DAY_COL}={day}"
                for segment in segments
                for day, *_ in daily_bounds
            ]
            existing_df = self._read(partitions, key_schema).filter(
                reduce(operator.or_, range_filters, F.lit(False))
            )
        # Force a sort-merge join: the keys compress so well that Spark would broadcast millions of them to every task.
        return rows.join(existing_df.hint("merge"), self._identity, "left_anti").select(
            *rows.columns
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(DAY_COL)

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted by the given micro-batch."""
        return self._table.added_by(batch_id).drop(DAY_COL)

    def stretches(self, num_batches: int) -> Iterator[tuple[int, int]]:
        """Yield the first batch id and size of each segment covering the first ``num_batches`` micro-batches."""
        size = 1
        while num_batches:
            if num_batches % (size * self._merge_every):
                num_batches -= size
                yield num_batches, size
            else:
                size *= self._merge_every

    def _is_within(self, day_bounds: Row, integer_cols: Sequence[str]) -> Column:
        _, time_bounds, *key_bounds = day_bounds
        key_filters = (
            F.col(name).between(*bounds)
            for name, bounds in zip(integer_cols, key_bounds)
        )
        return reduce(
            operator.and_,
            key_filters,
            F.col(self._time).between(*map(instant, time_bounds)),
        )

    def _stretch(self, first_id: int, size: int, key_schema: StructType) -> Folder:
        if size == 1:
            return self._table.part(first_id)
        segment = self._table.folder / f"_merged/{first_id}-{first_id + size - 1}"
        if not segment.exists():
            step = size // self._merge_every
            children = [
                self._stretch(start, step, key_schema)
                for start in range(first_id, first_id + size, step)
            ]
            keys_df = self._read(children, key_schema).withColumn(
                DAY_COL, utc_date(self._time)
            )
            with self._merges.publish(segment) as staging:
                keys_df.orderBy(DAY_COL, self._time, *self._identity).write.partitionBy(
                    DAY_COL
                ).parquet(staging.path)
            for child in children:
                self._merges.discard(child)
        return segment

    def _read(self, folders: Sequence[Folder], key_schema: StructType) -> DataFrame:
        paths = [folder.path for folder in folders if folder.exists()]
        return self._table.folder.spark.read.schema(key_schema).parquet(
            *paths, recursiveFileLookup=True
        )


class UpsertTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only the changed rows, and readers take the latest version of each key. Every
    ``compact_every`` upserts, the changes are compacted into a snapshot to keep reads fast.
    """

    def __init__(
        self, folder: Folder, keys: Sequence[str], compact_every: int = 32
    ) -> None:
        self.keys = list(keys)
        self._changes = AppendTable(folder / "changes")
        self._snapshots = AppendTable(folder / "snapshots")
        self._compact_every = compact_every

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, which must be unique by key, unless ``batch_id`` was already written."""
        self._changes.write(rows, batch_id)
        if batch_id > 0 and batch_id % self._compact_every == 0:
            self._snapshots.write(self.read_before(batch_id + 1), batch_id)

    def accumulate(self, rows: DataFrame, measures: Measures, batch_id: int) -> None:
        """Aggregate ``rows`` by key, merge with the stored aggregates for those keys and upsert the result."""
        with cached(
            rows.groupBy(*self.keys).agg(*aggregate_exprs(measures))
        ) as partials:
            existing_df = self.read_before(batch_id, matching=partials)
            if existing_df is not None:
                partials = (
                    partials.unionByName(existing_df)
                    .groupBy(*self.keys)
                    .agg(*merge_partial_exprs(measures))
                )
            self.write(partials, batch_id)

    def has(self, batch_id: int) -> bool:
        return self._changes.has(batch_id)

    def next_batch(self) -> int:
        """Return the batch id after the highest one written."""
        return max(self._changes.batches(), default=-1) + 1

    def read(self) -> DataFrame:
        current_df = self.read_before(self.next_batch())
        if current_df is None:
            raise FileNotFoundError(
                f"Nothing has been written to {self._changes.folder.path}"
            )
        return current_df

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the given micro-batch."""
        return self._changes.added_by(batch_id)

    def read_before(
        self, batch_id: int, matching: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the table as of just before ``batch_id``, or ``None`` if nothing had been written.

        If ``matching`` is given, filter to its keys before resolving the latest versions.
        """
        # Derive the ids from ``batch_id`` to avoid listing the folders of all earlier upserts.
        candidate_ids = reversed(
            range(self._compact_every, batch_id, self._compact_every)
        )
        snapshot = list(islice(filter(self._snapshots.has, candidate_ids), 1))
        changes = list(
            filter(
                self._changes.has,
                range(snapshot[0] + 1 if snapshot else BACKFILL_BATCH_ID, batch_id),
            )
        )
        sources = [
            (table, ids)
            for table, ids in ((self._snapshots, snapshot), (self._changes, changes))
            if ids
        ]
        if not sources:
            return None

        versions_df = reduce(
            DataFrame.unionByName, (table.read_batches(ids) for table, ids in sources)
        )
        columns = versions_df.drop(BATCH_COL).columns
        if matching is not None:
            versions_df = versions_df.join(matching, self.keys, "left_semi")
        if len(snapshot) + len(changes) == 1:
            return versions_df.select(*columns)
        latest_exprs = [
            F.max_by(name, BATCH_COL).alias(name)
            for name in columns
            if name not in self.keys
        ]
        return (
            versions_df.groupBy(*self.keys)
            .agg(F.max(BATCH_COL), *latest_exprs)
            .select(*columns)
        )


class VersionedOutput:
    """An output that each run fully replaces. The highest ``version=<n>`` is the current version."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def exists(self) -> bool:
        return bool(self.folder.numbers("version"))

    def publish(self, write_fn: Callable[[str], None]) -> Folder:
        """Call ``write_fn`` with a staging path, then commit its output as the current version."""
        version = (
            self.folder
            / f"version={max(self.folder.numbers('version'), default=0) + 1}"
        )
        with version.publish() as staging:
            write_fn(staging.path)
        return version

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` to Parquet as the current version and read them back."""
        version = self.publish(rows.write.partitionBy(*partition_by).parquet)
        return (
            rows.sparkSession.read.schema(rows.schema)
            .parquet(version.path)
            .select(*rows.columns)
        )

    def current(self) -> Folder:
        versions = self.folder.numbers("version")
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")
        return self.folder / f"version={versions[-1]}"

    def read(self) -> DataFrame:
        return self.folder.spark.read.parquet(self.current().path)


class NamedOutputs:
    """A group of named append-only tables, such as a main output and its side outputs."""

    def __init__(
        self, folder: Folder, names: Sequence[str], label: str = "channel"
    ) -> None:
        self.folder = folder
        self.tables = {name: AppendTable(folder / name) for name in names}
        self._label = label

    def receive(self, results: Mapping[str, DataFrame]) -> dict[AppendTable, DataFrame]:
        """Pair each named result with the table of that name."""
        return {self.tables[name]: df for name, df in results.items()}

    def read(self) -> DataFrame:
        """Union all outputs, with each output's name in the column named by ``label``."""
        dfs = (
            table.read().select(F.lit(name).alias(self._label), "*")
            for name, table in self.tables.items()
        )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )
