"""Test each job against its SQL definition on sample, edge-case and empty tables."""

import os

import pytest

from pacegrid import definitions
from pacegrid.jobs import JOBS
from pacegrid.streaming.runner import StreamConfig
from tests.support import assert_matches_sql_definition, start_concurrent_runs

SOURCES = ("sample_tables", "awkward_tables", "empty_tables")
JOBS_WITH_SQL = [name for name in JOBS if definitions.exists(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if not definitions.exists(name)]


@pytest.fixture(scope="module")
def outcome(request, spark):
    """Yield a function that returns a job's result and physical plan for a given source."""
    available_sources = SOURCES if "TEST_DATA_DIR" in os.environ else SOURCES[1:]
    source_dirs = {
        source: request.getfixturevalue(source) for source in available_sources
    }

    def run_job(name, source):
        options = {"pace": StreamConfig()} if name == "live_consumer" else {}
        result = JOBS[name](spark, str(source_dirs[source]), **options)
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    yield from start_concurrent_runs(request, run_job)


@pytest.mark.parametrize("source", SOURCES)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(request, outcome, name, source):
    source_dir = request.getfixturevalue(source)
    result, plan = outcome(name=name, source=source)
    assert_matches_sql_definition(result, source_dir, name)
    assert result.num_rows or source == "empty_tables"
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("source", ["empty_tables"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_handles_empty_tables(outcome, name, source):
    result, _ = outcome(name=name, source=source)
    assert result.num_rows == {"index_weights": 5, "activity_regression": 12}.get(
        name, 0
    )
