from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import append_feed_file, numbered, get_query_plan, table, values
from tidewatch.functions.measures import greatest, row_count
from tidewatch.jobs.late_data.corrections import SENSOR_WINDOW_KEY, late_repair_merge
from tidewatch.sinks.streams import print_rows
from tidewatch.sinks.tables import (
    MAX_SEARCHED_DAYS,
    AppendTable,
    UpsertTable,
    DeduplicatedTable,
    VersionedOutput,
)
from tidewatch.sources.feeds import READINGS

DAY_MS = timedelta(days=1) // timedelta(milliseconds=1)


def make_failing_df(spark):
    return spark.range(1).select(F.raise_error(F.lit("lost")).cast("long").alias("id"))


def test_batch_append_is_atomic_and_idempotent(spark, folder):
    sink = AppendTable(folder)
    sink.write(spark.range(2), 0)
    with pytest.raises(Exception, match="lost"):
        sink.write(make_failing_df(spark), 1)
    assert values(sink.read()) == [0, 1]

    for _ in range(2):
        sink.write(spark.range(5, 6), 1)
    assert (
        values(AppendTable(folder).read())
        == values(spark.read.parquet(folder.path), "id")
        == [0, 1, 5]
    )


def test_failed_replace_preserves_current_version(spark, folder):
    output = VersionedOutput(folder)
    output.replace(spark.range(1))
    output.replace(spark.range(5, 6))
    with pytest.raises(Exception, match="lost"):
        output.replace(make_failing_df(spark))
    assert values(output.read()) == [5]


@pytest.mark.parametrize("days", [2, MAX_SEARCHED_DAYS + 1])
def test_deduplication_detects_duplicates_in_any_day_partition(spark, folder, days):
    sink = DeduplicatedTable(folder, ["seq"])
    df = numbered(
        spark, "ts timestamp", [(day * DAY_MS - 1,) for day in range(days)] + [(0,)]
    )
    sink.write(df.filter(F.col("seq") <= days), 0)
    sink.write(df.limit(0), 1)
    sink.write(df, 2)
    assert values(sink.added_by(2)) == [(days + 1, 0)]
    assert values(sink.read()) == values(df)


def test_deduplication_prunes_day_partitions_of_compacted_segments(spark, folder):
    sink = DeduplicatedTable(folder, ["seq"], merge_every=2)
    df = numbered(
        spark,
        "ts timestamp",
        [(seq % 2 * DAY_MS,) for seq in range(7)] + [(9 * DAY_MS,)],
    )
    for batch_id in range(7):
        sink.write(df.filter(F.col("seq") <= batch_id + 1), batch_id)
    assert values(sink.read(), "seq") == list(range(1, 8))
    assert sink.unseen(df.filter("seq = 8"), 7).inputFiles() == []
    scanned_dirs = {
        "/".join(Path(path).parts[-3:-1])
        for path in sink.unseen(df.filter("seq = 1"), 7).inputFiles()
    }
    assert scanned_dirs == {
        f"{segment}/day=1970-01-01" for segment in ("0-3", "4-5", "batch=6")
    }
    assert len(list(DeduplicatedTable(folder, ["seq"]).stretches(3000))) == 18


def test_deduplication_pushes_down_key_range_and_avoids_broadcast(spark, folder):
    sink = DeduplicatedTable(folder, ["kind", "seq"])
    df = numbered(
        spark,
        "kind string, ts timestamp",
        [("fire", seq % 2 * 1000) for seq in range(100)],
    )
    sink.write(df.filter("seq <= 98"), 0)
    new_df = sink.unseen(df.filter("seq >= 97"), 1)
    assert "GreaterThanOrEqual(seq,97)" in get_query_plan(new_df)
    assert "Broadcast" not in get_query_plan(new_df)
    assert values(new_df, "seq") == [99, 100]


def test_upserts_accumulate_exactly_once_across_replays_and_compaction(spark, folder):
    sink = UpsertTable(folder, ["id"], compact_every=2)
    batches = [[("a", 1), ("b", 9)], [("a", 5)], [("c", 2)], [("a", 3), ("a", 4)]]
    for batch_id in (0, 1, 2, 2, 3):
        batch_df = table(spark, "id string, n int", batches[batch_id])
        sink.accumulate(batch_df, {"cnt": row_count(), "most": greatest("n")}, batch_id)
    assert values(sink.read()) == [("a", 4, 5), ("b", 1, 9), ("c", 1, 2)]
    assert {"/".join(Path(path).parts[-3:-1]) for path in sink.read().inputFiles()} == {
        "snapshots/batch=2",
        "changes/batch=3",
    }


def test_late_repair_updates_only_affected_windows_and_is_idempotent(
    spark, tmp_path, folder
):
    def repair():
        late_repair_merge(spark, str(tmp_path), folder.path)
        return values(
            UpsertTable(folder / "averages", SENSOR_WINDOW_KEY).read(),
            "window_end",
            "avg_celsius",
        )

    append_feed_file(
        tmp_path,
        READINGS,
        [
            (1, "a", 0, 32, 0),
            (2, "a", 9000, 41, 0),
            (3, "a", 1, 212, 0),
            (4, "a", 1000, 50, 0),
        ],
    )
    assert repair() == repair() == [(1000, 50), (2000, 10), (10000, 5)]

    append_feed_file(tmp_path, READINGS, [(5, "a", 9001, 59, 0), (6, "a", 1001, 68, 0)])
    assert repair() == [(1000, 50), (2000, 15), (10000, 10)]


def test_prints_tables_and_streams_without_truncation(spark, tmp_path, capsys):
    append_feed_file(
        tmp_path, READINGS, [(1, "a long id that is not cut short", 0, 32, 0)]
    )
    print_rows(READINGS.read(spark, str(tmp_path)))
    print_rows(READINGS.stream(spark, str(tmp_path)))
    assert capsys.readouterr().out.count("a long id that is not cut short") == 2
