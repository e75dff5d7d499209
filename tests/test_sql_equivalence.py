"""Check that each job with a reference SQL file matches the result of running that query in DuckDB."""

import pytest

from siftwork.cli import discover_jobs
from siftwork.sources.tables import SCHEMAS
from tests.support import (
    TABLE_SIZE_CONFS,
    assert_matches_sql,
    run_jobs_concurrently,
    settings,
    get_sql_path,
    write_tables,
)

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_sql_path(job).exists()
}


@pytest.fixture(scope="module", params=[*TABLE_SIZE_CONFS, "empty tables"])
def folder_and_results(request, spark, data_dir, tmp_path_factory):
    input_dir = data_dir
    if request.param == "empty tables":
        input_dir = write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
        )
    with settings(spark, TABLE_SIZE_CONFS.get(request.param, {})):
        return input_dir, run_jobs_concurrently(spark, JOBS_WITH_SQL, input_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(folder_and_results, name):
    input_dir, futures = folder_and_results
    assert_matches_sql(
        futures[name].result(), get_sql_path(JOBS_WITH_SQL[name]).read_text(), input_dir
    )
