"""Ingest the smoke feed as a control stream."""

from pyspark.sql import DataFrame, SparkSession

from tidewatch import rules
from tidewatch.operators.transforms import smoke_levels
from tidewatch.sinks.streams import append_stream
from tidewatch.sources.feeds import SMOKE
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.options import RunOptions


def ingest_smoke_levels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    limit: float = rules.SMOKE_LIMIT,
) -> DataFrame:
    """Classify streamed smoke samples as HIGH or LOW and append them to a table.

    The table keeps ``seq`` and ``arrived_at``, so it can be replayed in arrival order.
    """
    levels = smoke_levels(
        SMOKE.stream(spark, data_dir, run, any_order=True), limit
    ).drop("measure")
    return append_stream(
        levels, resolve_output_folder(spark, output), run, "smoke-levels"
    ).drop("arrived_at")
