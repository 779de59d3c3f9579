import pyarrow.parquet as pq
import pytest

from tests import awkward_feeds
from tests.helpers import values
from tidewatch.jobs.catalog import JOBS
from tidewatch.jobs.late_data.reports import watermark_delay_sweep
from tidewatch.jobs.payments.alerts import payment_rule_scorecard

FIXED_ROW_COUNT_JOBS = (watermark_delay_sweep, payment_rule_scorecard)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, table in awkward_feeds.feeds().items():
        pq.write_table(table[:0], data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(run_each, empty_dir):
    return run_each(lambda spark, job: job(spark, empty_dir))


@pytest.mark.slow
@pytest.mark.parametrize(
    "job", [job for job in JOBS.values() if job not in FIXED_ROW_COUNT_JOBS]
)
def test_empty_input_returns_no_rows(results, job):
    assert results[job].result().num_rows == 0


def test_watermark_sweep_lists_every_setting_on_empty_input(spark, empty_dir):
    sweep_df = watermark_delay_sweep(spark, empty_dir)
    assert (
        values(sweep_df, "on_time_cnt", "updating_cnt", "dropped_cnt")
        == [(0, 0, 0)] * 12
    )


def test_scorecard_lists_every_rule_on_empty_input(spark, empty_dir):
    assert (
        values(
            payment_rule_scorecard(spark, empty_dir), "alert_cnt", "precision", "recall"
        )
        == [(0, None, None)] * 4
    )
