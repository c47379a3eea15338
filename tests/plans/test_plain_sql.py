"""Test that every report and job with a plain SQL reference matches its rows and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from eventmart.catalog import JOBS, REPORTS
from eventmart.plain_sql import plain_sql, statements
from eventmart.session import session_conf
from tests.support import LARGE_SCALE_CONF, assert_matches_sql, get_physical_plan

TASKS = REPORTS | JOBS
TASKS_WITH_SQL = sorted(set(TASKS) & set(statements()))
TASKS_WITHOUT_SQL = sorted(
    set(TASKS) - {*TASKS_WITH_SQL, "import_table", "extract_database"}
)


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, empty_dir):
    return {
        "realistic": data_root / "sf0.01",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Compute each selected case's plan and rows concurrently, since planning dominates runtime."""

    def run_case(name, dataset):
        session = spark.newSession()
        with session_conf(session, LARGE_SCALE_CONF if dataset == "awkward" else {}):
            result_df = TASKS[name](session, folders[dataset])
            return get_physical_plan(result_df), result_df.toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", TASKS_WITH_SQL)
def test_rows_match_plain_sql(outcomes, folders, name, tables):
    plan, rows = outcomes[name, tables].result()
    assert_matches_sql(rows, folders[tables], plain_sql(name))
    assert rows.num_rows > 0 or tables == "empty"
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", TASKS_WITHOUT_SQL)
def test_empty_input_returns_no_rows(outcomes, name, tables):
    _, rows = outcomes[name, tables].result()
    assert rows.num_rows == 0
