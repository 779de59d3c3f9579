"""Sinks for streams that are stateless, or whose state is managed by Spark or stored in the output itself."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from functools import partial
from typing import Protocol
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.sinks.tables import BACKFILL_BATCH_ID, UpsertTable, NamedOutputs
from tidewatch.storage import Folder, cached, create_scratch_folder
from tidewatch.streaming.options import RunOptions


class Sink(Protocol):
    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` idempotently: a repeated call with the same ``batch_id`` must have no effect."""

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the rows written for ``batch_id``."""


def append_stream(
    stream_df: DataFrame,
    output: Folder,
    run_options: RunOptions = RunOptions(),
    query_name: str = "results",
) -> DataFrame:
    """Run a streaming query that appends ``stream_df`` to ``output / query_name``, and return that table.

    Spark's file sink logs the files of each micro-batch, so retries do not create duplicates.
    """
    reader, path = (
        stream_df.sparkSession.read.schema(stream_df.schema),
        (output / query_name).path,
    )
    printed_files = set(
        reader.parquet(path).inputFiles()
        if run_options.show and (output / query_name).exists()
        else ()
    )
    last_printed_batch_id = None

    def print_new_files(query: StreamingQuery) -> None:
        nonlocal last_printed_batch_id
        written_batch_ids = [
            progress.batchId
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        ]
        if written_batch_ids and written_batch_ids[-1] != last_printed_batch_id:
            last_printed_batch_id = written_batch_ids[-1]
            if new_files := set(reader.parquet(path).inputFiles()) - printed_files:
                printed_files.update(new_files)
                print_rows(reader.parquet(*map(unquote, new_files)), run_options.show)

    writer = (
        stream_df.writeStream.queryName(query_name)
        .format("parquet")
        .option("path", path)
    )
    run_options.execute(writer, output, print_new_files if run_options.show else None)
    return reader.parquet(path)


def split_stream(
    stream_df: DataFrame,
    split_batch: Callable[[DataFrame], Mapping[str, DataFrame]],
    outputs: NamedOutputs,
    run_options: RunOptions = RunOptions(),
    cache: bool = False,
) -> DataFrame:
    """Split each micro-batch across the named ``outputs``, and return their combined rows.

    Set ``cache`` if recomputing a micro-batch is more expensive than a scan.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if cache else nullcontext():
            dfs_by_table = outputs.receive(split_batch(batch_df))
            run_concurrently(
                batch_df.sparkSession,
                [
                    partial(table.write, df, batch_id)
                    for table, df in dfs_by_table.items()
                ],
            )

    for_each_batch(
        stream_df,
        write_batch,
        outputs.folder,
        run_options,
        shown=outputs.tables.values(),
    )
    return outputs.read()


def upsert_stream(
    stream_df: DataFrame,
    table: UpsertTable,
    output: Folder,
    run_options: RunOptions = RunOptions(),
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into ``table``, and return the table."""

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed micro-batch is already written, but Spark only commits its state if it is evaluated.
            changes_df.write.format("noop").mode("append").save()
        table.write(changes_df, batch_id)

    for_each_batch(
        stream_df,
        upsert_batch,
        output,
        run_options,
        output_mode="update",
        shown=[table],
    )
    return table.read()


def print_rows(
    df: DataFrame, shown: int = 20, run_options: RunOptions = RunOptions()
) -> None:
    """Print the first ``shown`` rows of ``df``, or of each micro-batch if it is streaming."""
    if df.isStreaming:
        folder = create_scratch_folder(df.sparkSession, "console")
        for_each_batch(
            df, lambda batch_df, _: print_rows(batch_df, shown), folder, run_options
        )
    else:
        df.show(shown, truncate=False)


def print_added_rows(sinks: Iterable[Sink], batch_id: int, shown: int) -> None:
    """Print the first ``shown`` rows written to each sink for ``batch_id``. Do nothing if ``shown`` is 0."""
    for sink in sinks if shown else ():
        print_rows(sink.added_by(batch_id), shown)


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: Folder,
    run_options: RunOptions = RunOptions(),
    output_mode: str = "append",
    shown: Iterable[Sink] = (),
) -> None:
    """Call ``write_batch`` on every micro-batch.

    If ``run_options.show`` is set, print the rows added to the ``shown`` sinks.
    If no micro-batch runs, write an empty one so that the outputs exist.
    """
    had_input = False

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal had_input
        had_input = True
        write_batch(batch_df, batch_id)
        print_added_rows(shown, batch_id, run_options.show)

    run_options.execute(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        output,
    )
    if not had_input:
        write_batch(empty_like(stream_df), BACKFILL_BATCH_ID)


def empty_like(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the columns of ``stream_df``."""
    columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in stream_df.schema
    )
    return stream_df.sparkSession.range(0).select(*columns).limit(0)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], None]]
) -> None:
    """Run independent Spark actions concurrently.

    The first runs in the calling thread, and the rest in threads that inherit its job group.
    """
    first_action, *other_actions = actions
    with ThreadPoolExecutor(max(len(other_actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        first_action()
        for future in futures:
            future.result()
