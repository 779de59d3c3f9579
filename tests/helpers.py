"""Helpers for building small test inputs and collecting results. Timestamps are epoch milliseconds."""

import io
import os
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch import settings
from tidewatch.sources.feeds import Feed
from tidewatch.storage import materialize
from tidewatch.streaming.carry import BatchState, StateContents

# Limits low enough for a few hundred rows to trigger the code paths for hot keys and large inputs.
TINY_LIMITS = {
    settings.MIN_HOT_ROWS.key: "1",
    settings.MIN_SUMMARIZED_ROWS.key: "1",
    settings.MAX_GROUP_ROWS.key: "12",
    settings.MAX_LOOKUP_ROWS.key: "3",
    settings.MAX_BROADCAST_ROWS.key: "2",
    settings.WARM_UP_ROWS.key: "4",
}
TINY_ARROW_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


def make_arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [
        pa.array(
            [row[index] for row in rows],
            pa.timestamp("ms") if pa.types.is_timestamp(dtype) else dtype,
        )
        for index, dtype in enumerate(arrow_schema.types)
    ]
    return pa.table(columns, names=arrow_schema.names).cast(arrow_schema)


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def numbered(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame like ``table``, with a 1-based row number in a leading ``seq`` column."""
    return table(
        spark, f"seq bigint, {schema}", [(seq, *row) for seq, row in enumerate(rows, 1)]
    )


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect the given columns as tuples (scalars for one column), sorted by ``by`` if given, otherwise by value."""
    names = columns or df.columns
    dtypes = dict(df.dtypes)
    exprs = [
        F.unix_millis(name) if dtypes[name] == "timestamp" else F.col(name)
        for name in (by or names[0], *names)
    ]
    sorted_rows = sorted(
        df.select(*exprs).collect(),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[1] if len(names) == 1 else tuple(row[1:]) for row in sorted_rows]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the highest task count among the stages that ``action`` runs."""
    tracker = spark.sparkContext.statusTracker()
    return max(
        info.numTasks
        for info in map(tracker.getStageInfo, _collect_stage_ids(spark, action))
        if info
    )


def sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    """Sum a Spark metric, such as ``shuffleWriteRecords``, over the stages that ``action`` runs."""
    # Streaming queries use their own job group, so select the stage IDs that fall between two small marker jobs.
    before_id = max(_collect_stage_ids(spark, spark.range(1).collect))
    action()
    after_id = min(_collect_stage_ids(spark, spark.range(1).collect))
    store = spark.sparkContext._jsc.sc().statusStore()
    return sum(
        getattr(store.lastStageAttempt(stage_id), metric)()
        for stage_id in range(before_id + 1, after_id)
    )


def _collect_stage_ids(spark: SparkSession, action: Callable[[], object]) -> set[int]:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }


def append_feed_file(
    data_dir: Path, feed: Feed, rows: Sequence[Sequence] | pa.Table
) -> None:
    """Atomically add a file to a feed's directory, with a later modification time than the existing files."""
    feed_dir = data_dir / f"{feed.name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(feed_dir.iterdir()))
    staging_path = feed_dir / "_incoming"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(feed.schema, rows),
        staging_path,
    )
    os.utime(staging_path, (time.time() + file_index,) * 2)
    staging_path.rename(feed_dir / f"{file_index:04}.parquet")


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a micro-batch is written but before Spark commits it to the checkpoint."""
    commits_dir = output_dir / "checkpoint/progress/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_micro_batches(
    df: DataFrame,
    last_seqs: Sequence[int],
    process_batch: Callable[[DataFrame, BatchState], DataFrame],
) -> list[DataFrame]:
    """Return ``process_batch`` results for the micro-batches ending at ``last_seqs``, then for a final empty batch."""

    def materialize_optional(result: DataFrame | None) -> DataFrame | None:
        return result if result is None else materialize(result)

    batches = [
        df.where(F.col("seq").between(prev_seq + 1, last_seq))
        for prev_seq, last_seq in zip([0, *last_seqs], last_seqs)
    ]
    results, previous_state = [], {}
    for batch_id, batch_df in enumerate([*batches, df.limit(0)]):
        state = BatchState(previous_state, final=batch_id == len(batches))
        results.append(materialize_optional(process_batch(batch_df, state)))
        if not state.final:
            previous_state = {
                name: StateContents(
                    materialize_optional(slot.kept.rows), slot.kept.value
                )
                for name, slot in state.slots.items()
            }
        state.close()
    return results


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
