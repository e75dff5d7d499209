"""Test helpers for building input tables and comparing results."""

import inspect
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from siftwork.operators.joins import HOT_KEY_ROWS_CONF
from siftwork.sizing import BROADCAST_LIMIT_KEY
from siftwork.sources.tables import SCHEMAS

# Session configs that force small tables onto the large-table code paths: no broadcasts and a low hot-key threshold.
TABLE_SIZE_CONFS = {
    "small tables": {},
    "large tables": {
        BROADCAST_LIMIT_KEY: "0",
        HOT_KEY_ROWS_CONF: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    },
}

TRAINING_LIMITS = dict(
    rounds=10,
    depth=4,
    iterations=15,
    passes=3,
    batches=1,
    max_depth=4,
    max_rounds=8,
    trials=6,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
}


def write_rows(path, rows, schema):
    """Write dicts to a single Parquet file; missing keys become nulls."""
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        write_rows(f"{data_dir}/{name}.parquet", rows, SCHEMAS[name])
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_pandas_df(data_dir, name):
    """Read a table into pandas, replacing infinite values with NaN."""
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    float_pdf = pdf.select_dtypes("float")
    return pdf.assign(**float_pdf.where(float_pdf.abs() < math.inf))


def read_feed_lines(data_dir, feed):
    return {
        row["line_id"]: row["raw_line"]
        for row in read_rows(data_dir, "source_lines")
        if row["feed"] == feed
    }


def read_latest_export(out_dir, name, **options):
    """Read the latest version of a CSV export into pandas."""
    version_dir = max(Path(out_dir, name).glob("v*"))
    parts = [pd.read_csv(file, **options) for file in sorted(version_dir.glob("*.csv"))]
    return pd.concat(
        [part for part in parts if len(part)] or parts[:1], ignore_index=True
    )


def with_training_limits(job):
    """Return the job with its default training parameters capped at `TRAINING_LIMITS`."""
    parameters = inspect.signature(job).parameters
    names_to_cap = TRAINING_LIMITS.keys() & parameters.keys()
    return partial(
        job,
        **{
            name: min(TRAINING_LIMITS[name], parameters[name].default or math.inf)
            for name in names_to_cap
        },
    )


def run_jobs_concurrently(spark, jobs, data_dir):
    """Run short jobs concurrently to save time; each future holds a job's Arrow table or its exception."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for name, job in jobs.items()
        }


def _as_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def collect_tuples(table):
    return [tuple(row.values()) for row in _as_arrow(table).to_pylist()]


def to_pandas_df(df):
    return df.toArrow().to_pandas()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if value is None:
        return (0,)
    return 1, round(value, 6) if isinstance(value, float) else value


def _same(got, expected):
    if isinstance(got, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(got) == len(expected) and all(map(_same, got, expected))
    if isinstance(got, float) and expected is not None:
        return math.isclose(got, expected, rel_tol=1e-8, abs_tol=1e-12)
    return got == expected


def assert_rows(table, expected):
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    got = sorted(collect_tuples(table), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got_row, expected_row in zip(got, expected):
        assert _same(
            got_row, expected_row
        ), f"got {got_row!r:.600}, expected {expected_row!r:.600}"
    assert len(got) == len(expected), f"got {len(got)} rows, expected {len(expected)}"


def get_sql_path(job):
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def assert_matches_sql(table, sql, data_dir):
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(file)).create_view(file.stem)
        result, expected = _as_arrow(table), conn.sql(sql)
        assert result.column_names == expected.columns
        assert_rows(result, expected.fetchall())


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def auc(labels, scores):
    """Compute ROC AUC using the Mann-Whitney U statistic."""
    is_positive = pd.Series(list(labels)) == 1
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    rank_sum = pd.Series(list(scores)).rank()[is_positive].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)
