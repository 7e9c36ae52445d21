"""Test that every plan with a reference SQL statement returns exactly the same result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from aerolake.plans import all_plans, sql_statements
from tests.comparing import assert_tables_equal, run_sql

PLANS, STATEMENTS = all_plans(), sql_statements()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def run_plan(name: str, archive_dir: str):
        return PLANS[name](spark, archive_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["archive"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, archive): pool.submit(run_plan, name, request.getfixturevalue(archive))
        for name, archive in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("archive", ["sample_archive", "awkward_archive"])
def test_plan_matches_reference_sql(request, results, archive, name):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(archive))
    assert len(expected) > 0
    assert_tables_equal(results[name, archive].result(), expected)


def test_every_plan_has_docstring():
    assert all(plan.__doc__ for plan in PLANS.values())
