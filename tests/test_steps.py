import random
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import configured, append_feed_file, get_query_plan, values
from tidewatch.operators.callbacks import rolling_reduce
from tidewatch.operators.lateness import window_count
from tidewatch.operators.rolling import rolling_sum
from tidewatch.settings import STEP_BYTES_PER_CORE
from tidewatch.sinks.tables import AppendTable
from tidewatch.sources.feeds import Feed
from tidewatch.storage import Folder, materialize
from tidewatch.streaming.options import Mode, RunOptions
from tidewatch.streaming.steps import run_steps, run_to_table

NUMBERS_FEED = Feed("numbers", "seq bigint, id string, n int")
PAUSE = RunOptions(Mode.PAUSE)


class CrashingTable(AppendTable):
    def write(self, rows, batch_id):
        raise OSError("the machine went down")


def summed(rows, carry):
    return rolling_sum(rows, ["id"], "n", carry=carry)


@pytest.fixture
def add(tmp_path):
    return lambda *seqs: append_feed_file(
        tmp_path, NUMBERS_FEED, [(seq, "a", seq) for seq in seqs]
    )


@pytest.fixture
def copy(spark, folder):
    def run_copy(options=RunOptions()):
        stream_df = NUMBERS_FEED.stream(spark, folder.path, options)
        return values(
            run_to_table(
                stream_df, lambda rows, carry: rows, folder, options, order=["seq"]
            ),
            "seq",
        )

    return run_copy


@pytest.mark.parametrize("mode", [Mode.PAUSE, Mode.FINISH])
def test_crash_between_sink_writes_preserves_exactly_once_output(
    spark, folder, add, mode
):
    first_sink = AppendTable(folder / "first")
    second_sink = AppendTable(folder / "second")

    def run_to_sinks(*sinks, mode):
        def step(rows, carry):
            return dict.fromkeys(sinks, rolling_sum(rows, ["id"], "n", carry=carry))

        run_steps(
            NUMBERS_FEED.stream(spark, folder.path), step, folder, RunOptions(mode)
        )

    add(1, 2)
    if mode is Mode.PAUSE:
        run_to_sinks(first_sink, second_sink, mode=mode)
    add(3)
    with pytest.raises(StreamingQueryException, match="went down"):
        run_to_sinks(first_sink, CrashingTable(second_sink.folder), mode=mode)
    run_to_sinks(first_sink, second_sink, mode=mode)
    assert (
        values(first_sink.read(), "total")
        == values(second_sink.read(), "total")
        == [1, 3, 6]
    )


def test_input_after_final_step_crash_is_not_lost_to_batch_id_reuse(spark, folder, add):
    first_sink = AppendTable(folder / "first")
    second_sink = AppendTable(folder / "second")

    def run_to_sinks(*sinks, options=RunOptions()):
        run_steps(
            NUMBERS_FEED.stream(spark, folder.path),
            lambda rows, carry: dict.fromkeys(sinks, rows),
            folder,
            options,
        )

    add(1)
    run_to_sinks(first_sink, second_sink, options=PAUSE)
    with pytest.raises(OSError, match="went down"):
        run_to_sinks(first_sink, CrashingTable(second_sink.folder))
    add(2)
    run_to_sinks(first_sink, second_sink)
    assert (
        values(first_sink.read(), "seq") == values(second_sink.read(), "seq") == [1, 2]
    )


def test_source_of_unknown_size_is_counted_to_avoid_unbounded_splitting(spark, folder):
    def raise_with_row_count(rows, carry):
        raise InterruptedError(f"got {rows.count()} rows")

    rate_df = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=7)
    with pytest.raises(StreamingQueryException, match="got 7 rows"):
        run_steps(
            rate_df,
            raise_with_row_count,
            folder,
            RunOptions(Mode.FOLLOW, follow_for=timedelta(minutes=1)),
            order=["value"],
        )


def test_task_retry_preserves_exactly_once_output(
    spark, folder, add, tiny_limits, tmp_path
):
    failure_marker = tmp_path / "died"

    def sum_with_transient_failure(acc, value):
        if value == 20 and TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("the machine went down")
        return acc + value

    def step(rows, carry):
        return rolling_reduce(
            rows, ["id"], "n", sum_with_transient_failure, carry=carry, associative=True
        )

    add(*range(1, 301))
    sums_df = run_to_table(NUMBERS_FEED.stream(spark, folder.path), step, folder)
    assert failure_marker.exists()
    assert values(sums_df, "n") == list(accumulate(range(1, 301)))


def test_resume_with_different_window_is_rejected_and_preserves_state(
    spark, folder, add
):
    def run_window_count(window_seconds, options):
        def step(rows, carry):
            timestamped_df = rows.withColumn("ts", F.timestamp_seconds("seq"))
            return window_count(
                timestamped_df, ["id"], timedelta(seconds=window_seconds), carry=carry
            ).main

        return values(
            run_to_table(
                NUMBERS_FEED.stream(spark, folder.path), step, folder, options
            ),
            "window_end",
            "cnt",
        )

    add(1, 2)
    run_window_count(10, PAUSE)
    add(3)
    with pytest.raises(StreamingQueryException, match="saved state is for"):
        run_window_count(60, PAUSE)
    assert run_window_count(10, RunOptions()) == [(10_000, 3)]


def test_out_of_order_input_is_rejected(add, copy):
    add(5)
    copy(PAUSE)
    add(4, 6)
    with pytest.raises(StreamingQueryException, match="went back from 5 to 4"):
        copy(PAUSE)


@pytest.mark.parametrize("run", [RunOptions(), RunOptions(max_files_per_batch=1)])
def test_finished_stateful_job_can_be_rerun_but_rejects_new_input(
    spark, folder, add, run
):
    def compute_totals():
        return values(
            run_to_table(
                NUMBERS_FEED.stream(spark, folder.path, run), summed, folder, run
            ),
            "total",
        )

    add(1)
    assert compute_totals() == compute_totals() == [1]
    add(2)
    with pytest.raises(StreamingQueryException, match="declared the end of input"):
        compute_totals()


@pytest.mark.parametrize("run", [RunOptions(), RunOptions(max_files_per_batch=1)])
def test_finished_stateless_job_accepts_new_input_in_order(add, copy, run):
    add(1)
    assert copy(run) == copy(run) == [1]
    add(3)
    assert copy(run) == [1, 3]
    add(2)
    with pytest.raises(StreamingQueryException, match="went back from 3 to 2"):
        copy(run)


def test_unordered_backlog_is_checkpointed_per_range_and_resumes_after_crash(
    spark, folder, add
):
    attempted_ids = []

    def crash_once(rows, carry):
        attempted_ids.append(carry.batch_id)
        if attempted_ids == [0, 1, 2]:
            raise OSError("the machine went down")
        return summed(rows, carry)

    def run_job():
        return run_to_table(
            NUMBERS_FEED.stream(spark, folder.path), crash_once, folder, order=["seq"]
        )

    seqs = random.Random(0).sample(range(1000), 1000)
    add(*seqs[:500])
    add(*seqs[500:])
    small_step_conf = {
        STEP_BYTES_PER_CORE.key: str(3000 // spark.sparkContext.defaultParallelism)
    }
    with configured(spark, small_step_conf), pytest.raises(
        StreamingQueryException, match="went down"
    ):
        run_job()
    assert values(run_job(), "total") == list(accumulate(range(1000)))
    assert len(attempted_ids) > 4 and attempted_ids == [
        0,
        1,
        2,
        *range(2, len(attempted_ids) - 1),
    ]


def test_micro_batch_is_cached_but_materialized_backlog_ranges_are_not(
    spark, folder, add
):
    cached_flags = []

    def step(rows, carry):
        cached_flags.append(rows.is_cached)
        return summed(rows, carry)

    def run_job():
        return run_to_table(
            NUMBERS_FEED.stream(spark, folder.path), step, folder, PAUSE, order=["seq"]
        )

    add(0)
    run_job()
    add(*range(1, 1000))
    with configured(
        spark,
        {STEP_BYTES_PER_CORE.key: str(6000 // spark.sparkContext.defaultParallelism)},
    ):
        assert values(run_job(), "total") == list(accumulate(range(1000)))
    assert cached_flags[0] and len(cached_flags) > 2 and not any(cached_flags[1:])


def test_step_checkpoints_only_updated_keys_until_compaction(
    spark, folder, tmp_path, monkeypatch
):
    def count_state_rows(batch_id):
        return spark.read.parquet(
            (folder / f"checkpoint/carry/batch={batch_id}/running-0").path
        ).count()

    monkeypatch.setattr("tidewatch.streaming.saved.MAX_LAYERS", 3)
    keys_per_batch = [[None, *map(str, range(99))], [None], ["7"], ["7"], [None, "8"]]
    for batch_id, keys in enumerate(keys_per_batch):
        append_feed_file(
            tmp_path,
            NUMBERS_FEED,
            [(100 * batch_id + index, key, 1) for index, key in enumerate(keys)],
        )
        totals_df = run_to_table(
            NUMBERS_FEED.stream(spark, folder.path), summed, folder, PAUSE
        )
    assert list(map(count_state_rows, range(5))) == [100, 1, 1, 100, 2]
    assert values(totals_df, "total", by="seq")[100:] == [2, 2, 3, 3, 2]


def test_backlog_state_lookup_uses_single_scan_without_broadcast(
    spark, folder, tmp_path
):
    plans = []

    def count_rows(rows, carry):
        slot = carry.slot("counts").narrow_to(rows, ["id"])
        if slot.earlier.rows is not None:
            plans.append(get_query_plan(slot.earlier.rows))
        counts_df = (
            slot.union(rows.select("id", F.lit(1).alias("cnt")))
            .groupBy("id")
            .agg(F.sum("cnt").alias("cnt"))
        )
        slot.keep(counts_df)
        return counts_df

    append_feed_file(
        tmp_path,
        NUMBERS_FEED,
        [(seq, [None, "a", "b"][seq % 3], 1) for seq in range(900)],
    )
    input_bytes = sum(
        file.stat().st_size for file in (tmp_path / "numbers.parquet").iterdir()
    )
    with configured(
        spark,
        {
            STEP_BYTES_PER_CORE.key: str(
                input_bytes // 4 // spark.sparkContext.defaultParallelism
            )
        },
    ):
        counts_df = run_to_table(
            NUMBERS_FEED.stream(spark, folder.path), count_rows, folder, order=["seq"]
        )
    assert values(counts_df.groupBy("id").agg(F.max("cnt").alias("cnt"))) == [
        (None, 300),
        ("a", 300),
        ("b", 300),
    ]
    assert len(plans) >= 3
    assert not any("Broadcast" in plan for plan in plans)
    assert {plan.count("Join type") for plan in plans} == {1}


def test_failed_start_allows_rerun_with_different_options(spark, folder, add, copy):
    add(1)
    add(2)
    with pytest.raises(AnalysisException, match="Sorting is not supported"):
        run_to_table(
            NUMBERS_FEED.stream(spark, folder.path).orderBy("seq"),
            lambda rows, carry: rows,
            folder,
        )
    assert copy(RunOptions(max_files_per_batch=1)) == [1, 2]


def test_job_can_start_with_empty_source(tmp_path, add, copy):
    (tmp_path / "numbers.parquet").mkdir()
    assert copy(PAUSE) == []
    add(1)
    assert copy() == [1]


def test_resumed_job_does_not_reread_processed_files(tmp_path, add, copy):
    add(1)
    copy(PAUSE)
    # Deliberately corrupt the processed file so that rereading it would fail.
    (tmp_path / "numbers.parquet/0000.parquet").write_text("unreadable")
    add(2)
    assert copy() == [1, 2]


def test_follow_mode_processes_new_files_as_they_arrive(spark, folder, add):
    def step(rows, carry):
        [seq] = values(rows, "seq")
        if seq == 3:
            raise InterruptedError("seen enough")
        add(seq + 1)
        return rows

    add(1)
    options = RunOptions(
        Mode.FOLLOW,
        trigger_interval=timedelta(milliseconds=100),
        follow_for=timedelta(minutes=5),
    )
    with pytest.raises(StreamingQueryException, match="seen enough"):
        run_to_table(
            NUMBERS_FEED.stream(spark, folder.path, options), step, folder, options
        )
    assert values(AppendTable(folder / "results").read(), "seq") == [1, 2]


def test_follow_mode_stops_after_time_limit(tmp_path, copy):
    (tmp_path / "numbers.parquet").mkdir()
    assert copy(RunOptions(Mode.FOLLOW, follow_for=timedelta(seconds=1))) == []


def test_intermediate_tables_and_caches_are_cleaned_up_after_micro_batch(
    spark, folder, add
):
    paths, cached_dfs = [], []

    def step(rows, carry):
        materialized_df = materialize(rows)
        paths.extend(materialized_df.inputFiles())
        cached_dfs.append(carry.reuse(materialized_df))
        return materialized_df

    add(1)
    assert values(
        run_to_table(NUMBERS_FEED.stream(spark, folder.path), step, folder), "seq"
    ) == [1]
    assert paths and not any(Folder(spark, path).exists() for path in paths)
    assert not any(df.is_cached for df in cached_dfs)


def test_run_cleans_up_only_its_own_state_checkpoints(folder, add, copy):
    add(1)
    copy(PAUSE)
    for seq in range(2, 6):
        add(seq)
    copy(RunOptions(Mode.PAUSE, max_files_per_batch=1))
    assert (folder / "checkpoint/carry").numbers("batch") == [0, 3, 4]
