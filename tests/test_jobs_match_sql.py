"""Check that each deterministic job returns the same rows as its DuckDB reference query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from riskloom.cli import find_jobs
from tests.helpers import assert_matches_sql, get_physical_plan

JOBS = find_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, awkward_dir, name):
    result_df = JOBS[name](spark, awkward_dir)
    assert_matches_sql(result_df, STATEMENTS[name], awkward_dir)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    ("name", "limit"),
    [("describe_columns", 1000), ("cohort_imputed_history", 2)],
)
def test_job_matches_reference_sql_when_skewed_groups_are_split(
    spark, awkward_dir, rows_per_task, name, limit
):
    rows_per_task(limit)
    assert_matches_sql(JOBS[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)
