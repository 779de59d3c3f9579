"""Check that every job with a SQL definition produces the same result as that SQL."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.helpers import TINY_LIMITS
from tidewatch.jobs.catalog import JOBS
from tidewatch.jobs.definitions import load_sql_definition, has_sql_definition

pytestmark = [
    pytest.mark.slow,
    pytest.mark.parametrize(
        "job", [job for job in JOBS.values() if has_sql_definition(job)]
    ),
]


@pytest.fixture(scope="module")
def on_samples(run_each, samples):
    return run_each(lambda spark, job: job(spark, str(samples / "sf0.001")))


@pytest.fixture(scope="module")
def on_awkward_feeds(run_each, awkward_dir):
    return run_each(lambda spark, job: job(spark, str(awkward_dir)), TINY_LIMITS)


def test_matches_sql_on_sample_feeds(on_samples, samples, job):
    assert_same_rows(
        on_samples[job].result(), run_sql(load_sql_definition(job), samples / "sf0.001")
    )


def test_matches_sql_on_edge_case_feeds_with_large_input_strategies(
    on_awkward_feeds, awkward_dir, job
):
    expected = run_sql(load_sql_definition(job), awkward_dir)
    assert expected.num_rows
    assert_same_rows(on_awkward_feeds[job].result(), expected)
