"""By default, a large backlog of unordered files is committed in multiple steps without changing the result."""

import random

import pyarrow.parquet as pq
import pytest

from tests import awkward_feeds
from tests.compare import assert_same_rows, run_sql
from tests.helpers import append_feed_file
from tidewatch.jobs.catalog import JOBS
from tidewatch.jobs.definitions import load_sql_definition
from tidewatch.settings import STEP_BYTES_PER_CORE
from tidewatch.sources.feeds import READINGS

JOB_NAMES = """freeze_watch late_data_flag late_data_divert late_data_update late_data_jittered late_corrected_average
    fire_watch rise_watch window_band_drift alert_outbox small_then_large_fraud""".split()
STEP_BYTES = 6_000


@pytest.fixture(scope="module")
def backlog(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("backlog")
    for name, table in awkward_feeds.feeds().items():
        if name == READINGS.name:
            shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
            for file_index in range(3):
                append_feed_file(
                    data_dir, READINGS, table.take(shuffled_indices[file_index::3])
                )
        else:
            pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


@pytest.fixture(scope="module")
def results(spark, run_each, backlog):
    small_step_conf = {
        STEP_BYTES_PER_CORE.key: str(
            STEP_BYTES // spark.sparkContext.defaultParallelism
        )
    }
    return run_each(
        lambda session, job: job(session, str(backlog), str(backlog / job.__name__)),
        small_step_conf,
    )


@pytest.mark.slow
@pytest.mark.parametrize("job", [JOBS[name] for name in JOB_NAMES])
def test_backlog_is_committed_incrementally(results, backlog, job):
    assert_same_rows(results[job].result(), run_sql(load_sql_definition(job), backlog))
    assert (
        len(
            {batch_dir.name for batch_dir in (backlog / job.__name__).glob("*/batch=*")}
        )
        > 1
    )
