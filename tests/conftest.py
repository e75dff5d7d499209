import inspect
import os
from functools import partial
from pathlib import Path

import pytest

from siftwork.session import build_session
from siftwork.sources.tables import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    TABLE_SIZE_CONFS,
    with_training_limits,
    read_rows,
    run_jobs_concurrently,
    settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with daylight saving time, to expose time zone dependencies.

    Failed tasks are retried once, to mimic a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory):
    """The medium dataset with edge-case rows appended."""
    tables = {
        name: read_rows(data_root / "sf0.01", name) + EDGE_CASE_ROWS[name]
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def small_dir(data_root, tmp_path_factory):
    """The smallest dataset with edge-case rows appended, for tests with a slow reference implementation."""
    tables = {
        name: read_rows(data_root / "sf0.001", name) + EDGE_CASE_ROWS[name]
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("small"), **tables)


@pytest.fixture(scope="session")
def large_dir(data_root):
    """A dataset with enough held-out rows to evaluate a model."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def trained(request, spark, large_dir, tmp_path_factory):
    """Run the module's `MODEL_JOBS` concurrently on the large dataset; return a job -> (result, output dir) lookup."""
    out_dirs = {
        job: tmp_path_factory.mktemp(job.__name__) for job in request.module.MODEL_JOBS
    }
    bound_jobs = {
        job: (
            partial(job, out_dir=out_dir)
            if "out_dir" in inspect.signature(job).parameters
            else job
        )
        for job, out_dir in out_dirs.items()
    }
    futures = run_jobs_concurrently(
        spark,
        {job: with_training_limits(fn) for job, fn in bound_jobs.items()},
        large_dir,
    )
    return lambda job: (futures[job].result().to_pandas(), out_dirs[job])


@pytest.fixture(params=TABLE_SIZE_CONFS)
def any_size(request, spark):
    """Run a test with the default config, and again with a config that simulates large tables."""
    with settings(spark, TABLE_SIZE_CONFS[request.param]):
        yield
