"""Compare every job that has an exact result with its reference SQL query."""

import threading
from functools import partial

import pytest

from pulsegate.jobs import JOBS
from pulsegate.sources.published import Published
from tests.comparing import SQL, assert_same_rows, run_sql
from tests.running import run_in_parallel

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

_thread_state = threading.local()


@pytest.fixture(scope="module", autouse=True)
def published_plans():
    """Capture the physical plan of each published table, since a job's result only shows the plan that reads it back."""
    original_replace = Published.replace

    def capture_plan_and_replace(self, df, *partition_by):
        getattr(_thread_state, "plans", []).append(get_executed_plan(df))
        return original_replace(self, df, *partition_by)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Published, "replace", capture_plan_and_replace)
        yield


@pytest.fixture(scope="module")
def sample_results(spark, sample_tables, request):
    return run_in_parallel(request, partial(rows_and_plan, spark, sample_tables))


@pytest.mark.parametrize("name", SQL)
def test_job_matches_sql_on_sample_tables(sample_results, sample_tables, name):
    assert_plan_and_rows(
        *sample_results[name].result(), run_sql(sample_tables, SQL[name])
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def rows_and_plan(spark, data_dir, name):
    _thread_state.plans = []
    result_df = JOBS[name](spark, data_dir)
    return result_df.toArrow(), "\n".join(
        [*_thread_state.plans, get_executed_plan(result_df)]
    )


def assert_plan_and_rows(actual, plan, expected):
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
