"""Split a feed into a historical batch and a stream of subsequent rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.feeds import Feed
from tidewatch.storage import Folder
from tidewatch.streaming.options import RunOptions


def read_history_and_stream(
    feed: Feed,
    spark: SparkSession,
    data_dir: str,
    output: Folder,
    run: RunOptions,
    last_seq: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows through ``last_seq`` as a batch DataFrame, and all later ones as a stream.

    The cutoff defaults to the midpoint of the current log. It is checkpointed under ``output`` so that
    a resumed job uses the same value.
    """
    batch_df = feed.read(spark, data_dir)
    checkpoint = output / "checkpoint/handover"
    if not checkpoint.exists():
        if (
            last_seq is not None
            and feed.read_raw(spark, data_dir)
            .filter(F.col("seq") >= last_seq)
            .isEmpty()
        ):
            raise ValueError(
                f"The stored {feed.name} don't reach seq {last_seq}; rows still to come would be skipped."
            )
        with checkpoint.publish() as staging:
            staging.write_text(
                "last_seq",
                str(get_midpoint_seq(batch_df) if last_seq is None else last_seq),
            )
    cutoff = int(checkpoint.read_text("last_seq"))
    if last_seq not in (None, cutoff):
        raise ValueError(
            f"The job in {output.path} took its history up to seq {cutoff}, not {last_seq}."
        )
    return batch_df.filter(F.col("seq") <= cutoff), feed.stream(
        spark, data_dir, run
    ).filter(F.col("seq") > cutoff)


def get_midpoint_seq(df: DataFrame) -> int:
    """Return the midpoint of the ``seq`` range, or the minimum bigint value if ``df`` is empty."""
    min_seq, max_seq = df.agg(F.min("seq"), F.max("seq")).first()
    return -(2**63) if min_seq is None else (min_seq + max_seq) // 2
