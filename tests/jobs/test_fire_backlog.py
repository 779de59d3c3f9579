"""On a backlog, ``fire_watch`` stores only alert candidates, but every reading still advances its feed's progress."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import configured, append_feed_file, sum_stage_metric, values
from tidewatch.jobs.alarms.fire import fire_watch
from tidewatch.settings import STEP_BYTES_PER_CORE
from tidewatch.sources.feeds import READINGS, SMOKE
from tidewatch.streaming.options import Mode, RunOptions

PAUSE = RunOptions(Mode.PAUSE)


def readings(timestamps, hot=()):
    return [(ts, "a", ts, 120.0 if ts in hot else 100.0, ts) for ts in timestamps]


@pytest.fixture
def watch(spark, tmp_path):
    def collect_alert_seqs(run=RunOptions(), **options):
        return values(
            fire_watch(spark, str(tmp_path), str(tmp_path / "output"), run, **options),
            "seq",
        )

    append_feed_file(tmp_path, SMOKE, [(0, 0, 0.9, 0)])
    with configured(
        spark,
        {STEP_BYTES_PER_CORE.key: str(50_000 // spark.sparkContext.defaultParallelism)},
    ):
        yield collect_alert_seqs
    assert len(list(tmp_path.glob("output/alerts/batch=*"))) > 1


def test_non_alerting_readings_are_not_stored(spark, tmp_path, watch):
    append_feed_file(tmp_path, READINGS, readings(range(5000), hot=[10, 4000]))
    assert sum_stage_metric(spark, watch, "outputRecords") < 100
    assert watch() == [10, 4000]


def test_duplicate_and_incomplete_readings_match_single_step_result(tmp_path, watch):
    incomplete_rows = [
        (7001, None, 1, 120.0, 1),
        (7002, "a", None, 120.0, 1),
        (7003, "a", 1, None, 1),
    ]
    null_arrival_rows = [(7004, "a", 1, 120.0, None), (7005, "a", 1, 50.0, None)]
    append_feed_file(
        tmp_path,
        READINGS,
        [
            *readings([10, 11, *range(5000)], hot=[10, 4000]),
            *incomplete_rows,
            *null_arrival_rows,
        ],
    )
    assert watch() == [10, 10, 4000]


@pytest.mark.parametrize(("last", "expected"), [(5000, [10]), (5001, [10, 4000])])
def test_non_alerting_readings_count_toward_wait_timeout(
    tmp_path, watch, last, expected
):
    append_feed_file(tmp_path, READINGS, readings(range(last + 1), hot=[10, 4000]))
    assert watch(PAUSE, patience=timedelta(seconds=1)) == expected


def test_out_of_order_non_alerting_readings_raise(tmp_path, watch):
    append_feed_file(tmp_path, READINGS, readings(range(5000)))
    assert watch(PAUSE) == []
    append_feed_file(tmp_path, READINGS, readings(range(4998, 9998)))
    with pytest.raises(
        StreamingQueryException, match="readings feed went back from 4999000 to 4998000"
    ):
        watch(PAUSE)
