"""Test that every standard query with a SQL equivalent returns exactly the same result as that SQL."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from studyloom.cli import JOBS, STANDARD_JOBS
from tests.support import assert_matches_sql

# These are tested separately, against brute-force implementations or their guaranteed bounds.
QUERIES_WITHOUT_SQL = {
    "approx_copy_delay",
    "approx_score_norms",
    "approx_subjects_per_device",
    "assign_archive_volumes",
    "insert_skip_conflicts",
    "learn_diagnosis_group",
    "learn_motor_profiles",
    "learn_severity_from_survey",
    "pending_transfers",
    "stream_file_ledger",
}


def compare_with_sql(spark, name, folder):
    query = JOBS[name]
    sql = getattr(import_module(f"{query.__module__}_sql"), name.upper())
    return assert_matches_sql(query(spark, folder), sql, folder)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit all selected cases up front, one thread per job module, since a small query leaves most cores idle."""
    executors = defaultdict(lambda: ThreadPoolExecutor(1))
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            dataset = item.callspec.params["tables"]
            # These jobs publish views under the same names, so they must not run concurrently.
            executor = executors[
                (
                    "publishing"
                    if name in ("views_rebuild", "refresh_to_views")
                    else JOBS[name].__module__
                )
            ]
            futures[name, dataset] = executor.submit(
                compare_with_sql, spark, name, request.getfixturevalue(dataset)
            )
    yield futures
    for executor in executors.values():
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted({job.__name__ for job in STANDARD_JOBS} - QUERIES_WITHOUT_SQL)
)
@pytest.mark.parametrize("tables", ["study", "awkward_study", "empty_study"])
def test_query_matches_reference_sql(comparisons, tables, name):
    rows = comparisons[name, tables].result()
    assert rows or tables == "empty_study", "two empty results prove nothing"
