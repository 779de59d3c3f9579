from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import configured

MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def run_each(request, spark):
    """Provide a runner that calls ``run_job(session, job)`` for each job in the module's selected tests.

    The runner returns futures keyed by job. Jobs run concurrently because, on small inputs,
    each spends most of its time in single-threaded query planning.
    """
    selected_tests = (
        item
        for item in request.session.items
        if item.module is request.module and "job" in item.fixturenames
    )
    jobs = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)

    def run_all(run_job, settings=None):
        def run_in_new_session(job):
            session = spark.newSession()
            with configured(session, settings or {}):
                return run_job(session, job).toArrow()

        with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
            return {job: pool.submit(run_in_new_session, job) for job in jobs}

    return run_all
