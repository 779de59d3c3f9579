"""Apply table operators to each micro-batch of a stream with exactly-once semantics."""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tidewatch.sinks.logs import RANGE_COL, write_ranges
from tidewatch.sinks.streams import Sink, for_each_batch, empty_like, print_added_rows
from tidewatch.sinks.tables import BACKFILL_BATCH_ID, AppendTable, NamedOutputs
from tidewatch.storage import (
    Folder,
    FolderTracker,
    estimate_size_bytes,
    temporary_tables,
)
from tidewatch.streaming.carry import BatchState, StateSlot
from tidewatch.streaming.options import Mode, RunOptions, get_default_step_bytes
from tidewatch.streaming.saved import StateCheckpoint

FEED_COL = "_feed"
INPUT_AFTER_END_MESSAGE = (
    "New input arrived after an earlier run had declared the end of input."
)

StepFunction = Callable[[DataFrame, BatchState], Mapping[Sink, DataFrame]]
CompactFunction = Callable[[DataFrame], DataFrame]


class FeedOrderError(RuntimeError):
    """Raised when input arrives out of order or after the declared end of input."""


def run_steps(
    stream: DataFrame,
    step_fn: StepFunction,
    output: Folder,
    run: RunOptions = RunOptions(),
    *,
    order: Sequence[str] = (),
    history: DataFrame | None = None,
    redelivers: bool = False,
    in_ranges: bool = True,
    condense: CompactFunction | None = None,
) -> None:
    """Call ``step_fn`` on each micro-batch of ``stream`` and write each result to its sink.

    A later run with the same ``output`` resumes from the checkpoint. If ``order`` is given, a large backlog
    is range-partitioned by those columns, and an out-of-order micro-batch fails the job unless ``redelivers``
    indicates that the feed can resend old rows. ``history`` is a stored table that is backfilled once to
    initialize the state before the stream starts. Disable ``in_ranges`` if the step costs no more than
    sorting the backlog and distributes input of any size on its own.
    ``condense`` compacts a backlog before it is range-partitioned. It must preserve the results of ``step_fn``
    and each feed's minimum and maximum position in ``order``.
    """
    processor = _MicroBatchProcessor(
        step_fn, output, run, order, redelivers, in_ranges, condense
    )
    if history is not None:
        processor.process(history, BACKFILL_BATCH_ID)
    for_each_batch(stream, processor.process, output, run)
    if run.mode is Mode.FINISH:
        processor.finish(stream)


def run_to_table(
    stream: DataFrame,
    step_fn: Callable[[DataFrame, BatchState], DataFrame],
    output: Folder,
    run: RunOptions = RunOptions(),
    *,
    order: Sequence[str] = (),
    history: DataFrame | None = None,
    name: str = "results",
    in_ranges: bool = True,
    condense: CompactFunction | None = None,
) -> DataFrame:
    """Call ``run_steps`` for a single result, append it to ``output / name`` and return that table."""
    table = AppendTable(output / name)

    def route_to_table(
        batch_df: DataFrame, state: BatchState
    ) -> Mapping[Sink, DataFrame]:
        return {table: step_fn(batch_df, state)}

    run_steps(
        stream,
        route_to_table,
        output,
        run,
        order=order,
        history=history,
        in_ranges=in_ranges,
        condense=condense,
    )
    return table.read()


def run_to_outputs(
    stream: DataFrame,
    step_fn: Callable[[DataFrame, BatchState], Mapping[str, DataFrame]],
    outputs: NamedOutputs,
    run: RunOptions = RunOptions(),
    *,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``run_steps`` for several named results, append them to ``outputs`` and return them as one DataFrame."""
    run_steps(
        stream,
        lambda batch_df, state: outputs.receive(step_fn(batch_df, state)),
        outputs.folder,
        run,
        order=order,
    )
    return outputs.read()


def union_streams(**streams: DataFrame) -> DataFrame:
    """Tag streams by name and union them so one step can process them all. Use ``feed`` to select one again."""
    tagged_streams = (
        stream.withColumn(FEED_COL, F.lit(name)) for name, stream in streams.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_streams,
    )


def feed(df: DataFrame, name: str) -> DataFrame:
    """Return the rows from the stream passed to ``union_streams`` as ``name``."""
    return df.filter(F.col(FEED_COL) == name).drop(FEED_COL)


class _MicroBatchProcessor:
    """Processes each micro-batch as one step or, for a large backlog, as one step per range partition.

    The partitioning plan is committed before the first step, and each step's state is committed after all of
    its outputs. A replay therefore skips completed steps and finishes writing the outputs of the next one.
    """

    PLAN = "plan.json"

    def __init__(
        self,
        step_fn: StepFunction,
        output: Folder,
        run: RunOptions,
        order: Sequence[str],
        redelivers: bool,
        in_ranges: bool,
        condense: CompactFunction | None,
    ) -> None:
        self._step = step_fn
        self._order = order
        self._checks_order = bool(order) and not redelivers
        self._in_ranges = bool(order) and in_ranges
        self._condense = condense
        self._shown = run.show
        self._single_batch = run.is_single_batch(output)
        self._inputs = output / "checkpoint/inputs"
        self._saved = StateCheckpoint(output / "checkpoint/carry")
        self._own = FolderTracker()
        self._has_finished = False

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == BACKFILL_BATCH_ID:
            if self._saved.step is None:
                self._run(batch_df, BACKFILL_BATCH_ID, final=False)
            return
        plan_dir = self._inputs / f"batch={batch_id}"
        if not plan_dir.exists():
            self._plan(batch_df, plan_dir, is_last=self._single_batch and batch_id == 0)
        first_step_id, is_last = json.loads(plan_dir.read_text(self.PLAN))
        ranges_dir = plan_dir / "ranges"
        reader = batch_df.sparkSession.read.schema(batch_df.schema)
        range_ids = ranges_dir.numbers(RANGE_COL) or [None]
        for step_id, range_id in enumerate(range_ids, first_step_id):
            if step_id >= self._next_step():
                step_df = (
                    batch_df
                    if range_id is None
                    else reader.parquet((ranges_dir / f"{RANGE_COL}={range_id}").path)
                )
                self._run(
                    step_df,
                    step_id,
                    final=is_last and range_id == range_ids[-1],
                    in_backlog=len(range_ids) > 1,
                )
        self._own.discard(ranges_dir)
        self._own.discard(self._inputs / f"batch={batch_id - 2}")

    def finish(self, stream: DataFrame) -> None:
        """Signal the end of input so that operators flush their buffered results."""
        if not (self._saved.has_ended or self._has_finished):
            if not self._end_mark().exists():
                self._end_mark().write_text(self.PLAN, "")
            self._run(empty_like(stream), self._next_step(), final=True)

    def _next_step(self) -> int:
        return 0 if self._saved.step is None else self._saved.step + 1

    def _end_mark(self) -> Folder:
        """Return the marker folder that exists if the next step was started as the final step.

        Outputs may already contain that step's ID, so it must still be the final step on replay.
        """
        return self._inputs / f"end={self._next_step()}"

    def _plan(self, batch_df: DataFrame, plan_dir: Folder, is_last: bool) -> None:
        if self._end_mark().exists():
            self._run(empty_like(batch_df), self._next_step(), final=True)
        if self._saved.has_ended:
            raise FeedOrderError(INPUT_AFTER_END_MESSAGE)
        num_ranges = (
            math.ceil(
                estimate_size_bytes(batch_df)
                / get_default_step_bytes(batch_df.sparkSession)
            )
            if self._in_ranges
            else 1
        )
        with self._own.publish(plan_dir) as staging_dir:
            if num_ranges > 1:
                parallelism = batch_df.sparkSession.sparkContext.defaultParallelism
                compacted_df = self._condense(batch_df) if self._condense else batch_df
                write_ranges(
                    compacted_df,
                    staging_dir / "ranges",
                    self._order,
                    num_ranges,
                    files_per_range=parallelism,
                    sort=False,
                    like=batch_df,
                )
            staging_dir.write_text(self.PLAN, json.dumps([self._next_step(), is_last]))

    def _run(
        self, df: DataFrame, step_id: int, final: bool, in_backlog: bool = False
    ) -> None:
        with temporary_tables(), closing(
            BatchState(self._saved.load(df.sparkSession), final, step_id, in_backlog)
        ) as state:
            # Ranges are stored in a columnar format, so the step's column-pruned scans are cheaper than caching.
            results = self._step(
                df if in_backlog else state.reuse_for_keeping(df), state
            )
            # A stateless job loses nothing at the end of input, so it can accept more input later.
            has_ended = final and bool(state.slots)
            if self._checks_order and not (has_ended and self._saved.step is None):
                _validate_feed_order(df, self._order, state.slot("order"))
            self._saved.save(
                state,
                has_ended,
                [
                    partial(sink.write, result_df, step_id)
                    for sink, result_df in results.items()
                ],
            )
        self._has_finished = final
        print_added_rows(results, step_id, self._shown)


def _validate_feed_order(df: DataFrame, order: Sequence[str], slot: StateSlot) -> None:
    """Raise if a feed's rows start before its high-water mark. Feeds without the ``order`` columns are skipped."""
    order_exprs = [
        (
            F.unix_micros(name)
            if df.schema[name].dataType == TimestampType()
            else F.col(name)
        )
        for name in order
    ]
    position = F.array(*order_exprs) if len(order_exprs) > 1 else order_exprs[0]
    feed_col = F.col(FEED_COL) if FEED_COL in df.columns else F.lit("input")
    bounds_df = (
        df.dropna(subset=list(order))
        .groupBy(feed_col)
        .agg(F.min(position), F.max(position))
    )

    high_water_marks = dict(slot.earlier.value or {})
    for name, min_position, max_position in bounds_df.collect():
        if name in high_water_marks and min_position < high_water_marks[name]:
            raise FeedOrderError(
                f"The {name} feed went back from {high_water_marks[name]} to {min_position} in {', '.join(order)}."
            )
        high_water_marks[name] = max_position
    slot.kept.value = high_water_marks
