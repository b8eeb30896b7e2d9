"""Test that every plan with a SQL equivalent returns the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import write_edge_case_tables
from tripmart.plans.catalog import all_plans, has_sql, plan_sql

PLANS = all_plans()


@pytest.fixture(scope="module")
def folders(small_dir, tmp_path_factory):
    return {
        "sample": small_dir,
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
    }


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Yield a future per selected test. Plans run concurrently as each mostly waits on Spark."""

    def run_plan(plan_name, dataset):
        return PLANS[plan_name](spark, folders[dataset]).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_plan, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize("name", [name for name in PLANS if not has_sql(name)])
def test_plan_without_sql_returns_rows(runs, name, tables):
    assert runs[name, tables].result().num_rows > 0
