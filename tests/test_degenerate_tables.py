"""Check that every job reading the input tables handles empty tables and tables with only edge-case rows."""

import inspect

import pytest

from siftwork.cli import discover_jobs
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    with_training_limits,
    run_jobs_concurrently,
    get_sql_path,
    write_tables,
)


def needs_only_tables(job):
    required = [
        name
        for name, p in inspect.signature(job).parameters.items()
        if p.default is inspect.Parameter.empty
    ]
    return required == ["spark", "data_dir"]


JOBS = {
    name: with_training_limits(job)
    for name, job in discover_jobs().items()
    if needs_only_tables(job) and not get_sql_path(job).exists()
}


@pytest.fixture(scope="module", params=["no rows", "odd rows"])
def results(request, spark, tmp_path_factory):
    tables = (
        EDGE_CASE_ROWS
        if request.param == "odd rows"
        else dict.fromkeys(EDGE_CASE_ROWS, [])
    )
    return run_jobs_concurrently(
        spark, JOBS, write_tables(tmp_path_factory.mktemp("degenerate"), **tables)
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_finishes(results, name):
    result = results[name].result().to_pandas()
    if "probability" in result:
        assert result.probability.between(0, 1).all()
