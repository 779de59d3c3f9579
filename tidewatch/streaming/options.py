"""Run modes, triggers and batch size limits for streaming jobs."""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from enum import Enum

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewatch.functions.times import format_interval
from tidewatch.settings import STEP_BYTES_PER_CORE
from tidewatch.storage import Folder

POLL_SECONDS = 0.1


class Mode(Enum):
    """What a job does after processing all available input."""

    FINISH = "finish"
    """Treat the input as complete: close all windows, fire pending timers and stop."""

    PAUSE = "pause"
    """Stop, leaving windows and timers open for the next run to resume."""

    FOLLOW = "follow"
    """Keep running and process new files as they appear."""


@dataclass(frozen=True)
class RunOptions:
    """Options shared by all streaming jobs.

    Progress and state are checkpointed after every step, which processes at most ``get_default_step_bytes``
    of input. In ``FOLLOW`` mode, a micro-batch starts every ``trigger_interval`` until ``follow_for`` elapses,
    or indefinitely if it is unset. The first ``show`` rows each step adds to an output are printed as the job runs.

    An order-dependent job reads all pending files at once, regardless of row order, and splits a large
    backlog into ordered steps itself. Each micro-batch must continue where the previous one ended, so
    set ``max_files_per_batch`` only for feeds whose files were written in log order.
    """

    mode: Mode = Mode.FINISH
    max_files_per_batch: int | None = None
    trigger_interval: timedelta = timedelta(seconds=5)
    follow_for: timedelta | None = None
    show: int = 0

    def source_options(self, spark: SparkSession, any_order: bool) -> dict[str, str]:
        """Return the source's rate limit options. With ``any_order``, Spark's per-trigger limit sets the step size."""
        if self.max_files_per_batch:
            return {"maxFilesPerTrigger": str(self.max_files_per_batch)}
        return (
            {"maxBytesPerTrigger": str(get_default_step_bytes(spark))}
            if any_order
            else {}
        )

    def is_single_batch(self, output: Folder) -> bool:
        """Return whether the job writing to ``output`` will receive its entire input in one micro-batch."""
        return (
            self.mode is Mode.FINISH
            and not self.max_files_per_batch
            and not get_checkpoint_folder(output).exists()
        )

    def start(self, writer: DataStreamWriter, output: Folder) -> StreamingQuery:
        """Start the query with its checkpoint under ``output``."""
        writer = writer.option("checkpointLocation", get_checkpoint_folder(output).path)
        if self.mode is Mode.FOLLOW:
            return writer.trigger(
                processingTime=format_interval(self.trigger_interval)
            ).start()
        return writer.trigger(availableNow=True).start()

    def execute(
        self,
        writer: DataStreamWriter,
        output: Folder,
        on_poll: Callable[[StreamingQuery], bool | None] | None = None,
    ) -> None:
        """Run the query until it stops. ``on_poll`` is called on every poll and can return ``True`` to stop it."""
        query = self.start(writer, output)
        has_time_limit = self.mode is Mode.FOLLOW and self.follow_for is not None
        deadline = (
            time.monotonic() + self.follow_for.total_seconds()
            if has_time_limit
            else math.inf
        )
        try:
            has_stopped = False
            while not has_stopped and time.monotonic() < deadline:
                has_stopped = query.awaitTermination(POLL_SECONDS)
                if on_poll and on_poll(query):
                    break
        finally:
            query.stop()


def get_default_step_bytes(spark: SparkSession) -> int:
    return STEP_BYTES_PER_CORE.in_session(spark) * spark.sparkContext.defaultParallelism


def get_checkpoint_folder(output: Folder) -> Folder:
    """Return the checkpoint location (offsets and state store) of the job writing to ``output``."""
    return output / "checkpoint/progress"
