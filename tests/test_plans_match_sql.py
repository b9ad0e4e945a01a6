"""Compare every analysis expressible in plain SQL with its reference query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from growthloom.catalogue import ANALYSES
from growthloom.plans import (
    attribution_sql,
    economics_sql,
    experiments_sql,
    profiling_sql,
    streams_sql,
    subscribers_sql,
    tickets_sql,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql

SQL_MODULES = (
    experiments_sql,
    attribution_sql,
    economics_sql,
    tickets_sql,
    subscribers_sql,
    profiling_sql,
    streams_sql,
)
STATEMENTS = {
    **{
        name: getattr(module, name.upper())
        for module in SQL_MODULES
        for name in ANALYSES
        if hasattr(module, name.upper())
    },
    "attribution_cac_job": attribution_sql.MARGINAL_CAC,
    "budget_allocation_job": attribution_sql.BUDGET_ALLOCATION,
    "correlation_matrix_job": profiling_sql.CORRELATION_MATRIX,
}
UNSCALABLE_STEPS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.mark.parametrize("name", STATEMENTS)
def test_analysis_matches_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def check_analysis(data_dir):
        result_df = ANALYSES[name](spark, data_dir)
        assert_same_rows(result_df, run_sql(data_dir, STATEMENTS[name]))
        assert not UNSCALABLE_STEPS.search(get_physical_plan(result_df))

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_analysis, [sample_dir, awkward_dir, empty_dir]))


@pytest.mark.parametrize("name", [name for name in ANALYSES if name not in STATEMENTS])
def test_analyses_without_reference_sql_accept_empty_tables(spark, empty_dir, name):
    result_df = ANALYSES[name](spark, empty_dir)
    assert not UNSCALABLE_STEPS.search(get_physical_plan(result_df))
    rows = result_df.collect()
    counts = [
        value
        for row in rows
        for column, value in row.asDict().items()
        if column.startswith("n_")
    ]
    assert not any(counts)
