"""Running sums over ``(key, value, extra)`` triples."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.cli import run_job
from tidewatch.functions.text import format_array
from tidewatch.operators.rolling import rolling_sum
from tidewatch.sinks.tables import VersionedOutput
from tidewatch.sources.feeds import TRIPLES
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.carry import NO_STATE, BatchState
from tidewatch.streaming.options import RunOptions
from tidewatch.streaming.steps import run_to_table


def running_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """For each stored triple, format a line with its key, the key's running sum and the key's first extra value."""
    return _write_total_lines(TRIPLES.read(spark, data_dir), output)


def running_totals_of(
    spark: SparkSession, triples: Iterable[Sequence[int]], output: str | None = None
) -> DataFrame:
    """Compute ``running_totals`` over in-memory triples, in input order."""
    return _write_total_lines(
        TRIPLES.from_elements(spark, ([list(triple)] for triple in triples)), output
    )


def running_totals_live(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream the running sums. A paused job resumes from each key's saved total, without rereading old input."""
    stream = TRIPLES.stream(spark, data_dir, run)
    return run_to_table(
        stream,
        _compute_totals,
        resolve_output_folder(spark, output),
        run,
        order=["seq"],
        name="totals",
    )


def _compute_totals(triples: DataFrame, carry: BatchState = NO_STATE) -> DataFrame:
    fields = (
        F.get("triple", position).alias(name)
        for position, name in enumerate(["group_key", "value", "extra"])
    )
    totals = rolling_sum(
        triples.select("seq", *fields),
        ["group_key"],
        "value",
        keep_first=["extra"],
        carry=carry,
    )
    return totals.select("seq", "group_key", "total", "first_extra")


def _write_total_lines(triples: DataFrame, output: str | None) -> DataFrame:
    lines = _compute_totals(triples).withColumn(
        "line", format_array(F.array("group_key", "total", "first_extra"))
    )
    return VersionedOutput(
        resolve_output_folder(triples.sparkSession, output) / "totals"
    ).replace(lines)


def main() -> None:
    run_job(running_totals)


if __name__ == "__main__":
    main()
