from urllib.parse import urlparse

import pyarrow as pa
import pytest

from tests.helpers import append_feed_file, table, values
from tidewatch.sinks.streams import append_stream
from tidewatch.sources.feeds import SMOKE
from tidewatch.sources.history import read_history_and_stream
from tidewatch.storage import materialize
from tidewatch.streaming.options import RunOptions


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_feed_supports_batch_and_streaming_reads_in_each_format(
    spark, folder, file_format
):
    samples_df = table(
        spark,
        SMOKE.schema,
        [(1, 1709250300123, 0.5, 1709250300456), (2, None, 0.5, 1709250300456)],
    )
    samples_df.write.save(
        (folder / f"{SMOKE.name}.{file_format}").path, file_format, header=True
    )
    SMOKE.require_schema(spark, folder.path)
    streamed_df = append_stream(SMOKE.stream(spark, folder.path), folder)
    assert (
        values(SMOKE.read(spark, folder.path))
        == values(streamed_df)
        == [(1, 1709250300123, 0.5, 1709250300456)]
    )


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    naive_ts = pa.array([1000], pa.timestamp("us"))
    append_feed_file(
        tmp_path,
        SMOKE,
        pa.table(
            {"seq": [1], "ts": naive_ts, "measure": [0.5], "arrived_at": naive_ts}
        ),
    )
    SMOKE.require_schema(spark, str(tmp_path))
    assert values(SMOKE.read(spark, str(tmp_path))) == [(1, 1, 0.5, 1)]


def test_missing_feed_error_includes_feed_name(spark, folder):
    with pytest.raises(FileNotFoundError, match=SMOKE.name):
        SMOKE.read(spark, folder.path)


def test_history_cutoff_must_be_within_stored_data_and_cannot_change(
    spark, awkward_dir, folder
):
    arguments = SMOKE, spark, str(awkward_dir), folder, RunOptions()
    with pytest.raises(ValueError, match="don't reach"):
        read_history_and_stream(*arguments, last_seq=2**41)
    history_df, _ = read_history_and_stream(*arguments, last_seq=2**39)
    assert read_history_and_stream(*arguments)[0].count() == history_df.count()
    with pytest.raises(ValueError, match="took its history"):
        read_history_and_stream(*arguments, last_seq=0)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert values(materialized_df) == [0, 1, 2]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(uri).path.startswith(urlparse(checkpoint_dir).path)
        for uri in materialized_df.inputFiles()
    )
