"""Check that every job with a reference SQL query returns the same result as that query.

Each job runs on the sample tables, and on edge-case data with large-table query plans in a time zone that observes DST.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daycast.cli import jobs
from daycast.plans import sql
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, run_sql

JOBS = jobs()

SETTINGS = {
    "tiny_data": {},
    "odd_data": {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
    },
}


@pytest.fixture(scope="module", params=SETTINGS)
def runs(request, spark):
    """Yield the input directory and a future for each selected job.

    Small jobs spend most of their time waiting, so they run concurrently.
    """
    input_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for setting in SETTINGS[request.param].items():
        session.conf.set(*setting)

    def run_job(name):
        return JOBS[name](session, input_dir).toArrow()

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        yield input_dir, {
            name: pool.submit(run_job, name) for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("name", sorted(JOBS.keys() & set(sql.names())))
def test_job_matches_reference_sql(runs, name):
    input_dir, futures = runs
    expected = run_sql(name, input_dir)
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)
