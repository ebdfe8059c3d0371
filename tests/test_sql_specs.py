"""Test that every job with a SQL spec returns exactly the same result as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from laneledger import jobs
from laneledger.specs import has_spec, load_sql_spec
from tests.support.comparing import assert_matches_sql

JOBS_WITH_SPECS = [name for name in jobs.__all__ if has_spec(name)]
END_TO_END_JOBS = [
    name for name in JOBS_WITH_SPECS if ".stages." not in getattr(jobs, name).__module__
]
CASES = [
    *((name, "awkward_dir") for name in JOBS_WITH_SPECS),
    *(
        (name, data_fixture)
        for name in END_TO_END_JOBS
        for data_fixture in ("sample_dir", "empty_dir")
    ),
]

# One job per join pattern between parcels and a table that is normally broadcast.
JOIN_STRATEGY_JOBS = [
    "price_shipments",
    "price_as_of_creation",
    "billed_vs_repriced",
    "tier_crossing_dates",
    "union_by_name",
    "duplicate_tracking_ids",
    "stream_weight_disputes",
]


def check(spark, name, data_dir):
    return assert_matches_sql(
        getattr(jobs, name)(spark, data_dir), data_dir, load_sql_spec(name)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (name, data_fixture): pool.submit(
                check, spark, name, request.getfixturevalue(data_fixture)
            )
            for name, data_fixture in sorted(selected_cases)
        }


@pytest.mark.parametrize("name", JOIN_STRATEGY_JOBS)
def test_job_matches_sql_spec_with_broadcasts_disabled(
    spark, name, awkward_dir, no_broadcasts
):
    assert check(spark, name, awkward_dir) > 0
