"""Tests that micro-batch boundaries, restarts and replays do not change a streaming job's output."""

import inspect

import pytest

from tests import awkward_feeds
from tests.compare import assert_same_rows, run_sql
from tests.helpers import delete_last_commit
from tidewatch.jobs.catalog import JOBS
from tidewatch.jobs.definitions import load_sql_definition, has_sql_definition
from tidewatch.settings import MIN_HOT_ROWS, MIN_SUMMARIZED_ROWS
from tidewatch.streaming.options import Mode, RunOptions

# These jobs depend on input arrival time by design, so their restart behaviour is covered in their own tests.
TIMING_DEPENDENT_JOBS = {
    "average_temperature_periodic",
    "dead_feed_alerts",
    "rise_watch_wall_clock",
    "sensor_anomaly_scores",
}

STREAMING_JOBS = [
    job
    for name, job in JOBS.items()
    if "run" in inspect.signature(job).parameters and name not in TIMING_DEPENDENT_JOBS
]


@pytest.fixture(scope="module")
def interrupted(run_each, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("restarts")

    def crash_and_resume(spark, job):
        data_dir = base_dir / job.__name__ / "feeds"
        output_dir = base_dir / job.__name__ / "output"
        awkward_feeds.write_feed_batch(data_dir, 0)
        job(spark, str(data_dir), str(output_dir), RunOptions(Mode.PAUSE))
        delete_last_commit(output_dir)

        for batch_index in range(1, awkward_feeds.NUM_BATCHES):
            awkward_feeds.write_feed_batch(data_dir, batch_index)
        return job(
            spark,
            str(data_dir),
            str(output_dir),
            RunOptions(Mode.FINISH, max_files_per_batch=1),
        )

    return run_each(
        crash_and_resume, {MIN_HOT_ROWS.key: "1", MIN_SUMMARIZED_ROWS.key: "1"}
    )


@pytest.mark.slow
@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_interrupted_run_equals_uninterrupted(spark, interrupted, awkward_dir, job):
    expected = (
        run_sql(load_sql_definition(job), awkward_dir)
        if has_sql_definition(job)
        else job(spark, str(awkward_dir))
    )
    assert_same_rows(interrupted[job].result(), expected)
