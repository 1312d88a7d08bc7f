"""Check that each job with equivalent SQL returns the same schema and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.equivalent_sql import load_sql
from tallyhouse.jobs import discover_jobs
from tests.building import changed_settings
from tests.comparing import assert_matches_sql, query_duckdb, collect_tuples

JOBS = discover_jobs()
SETTINGS = {
    "sample_dir": {},
    # Run edge cases in a DST time zone, with auto-broadcast disabled to mimic cluster-scale joins.
    "awkward_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    },
}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    """Return a comparison future per selected job. The jobs are small, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
        and item.callspec.params["comparisons"] == request.param
    ]

    def assert_job_matches_sql(name):
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, name)

    with changed_settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return {
            name: pool.submit(assert_job_matches_sql, name) for name in selected_jobs
        }


@pytest.mark.parametrize(
    "name",
    [
        "accounts_by_age",
        "distribution_report",
        "largest_deals",
        "top_company_groups",
    ],
)
def test_ranking_order_matches_sql(spark, awkward_dir, name):
    expected = collect_tuples(query_duckdb(awkward_dir, load_sql(name)))
    assert [row[:2] for row in collect_tuples(JOBS[name](spark, awkward_dir))] == [
        row[:2] for row in expected
    ]
