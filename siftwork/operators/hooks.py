"""Run a user's own pandas functions over a table, batch by batch.

Prefer native expressions where they exist: every hook moves its input to Python and back.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from siftwork.functions.columns import named

GROUPS_PER_BATCH = 10_000

Reducer = Callable[[pd.Series], object]


def apply_scalar(
    rows: DataFrame,
    columns: Sequence[str],
    function: Callable[..., pd.Series],
    dtype: str,
    into: str,
) -> DataFrame:
    """Add one value per row. `function` gets one Series per column and returns one of the same length."""

    @F.pandas_udf(dtype)
    def per_batch(*batch: pd.Series) -> pd.Series:
        return function(*batch)

    return rows.withColumn(into, per_batch(*map(named, columns)))


def apply_table(
    rows: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Turn each row into any number of rows. `function` maps a batch of rows to a frame of `schema`."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(function, batches)

    return rows.mapInPandas(per_task, schema)


def _reduce_sorted_groups(
    batches: Iterator[pa.RecordBatch], summarise: Reducer, merge: Reducer
) -> Iterator[tuple]:
    """(*keys, summary) for each run of equal keys in sorted batches whose last column holds the values."""

    def pieces() -> Iterator[tuple[tuple, object]]:
        for batch in batches:
            values, start = batch.columns[-1].to_pandas(), 0
            for key, members in groupby(
                zip(*(column.to_pylist() for column in batch.columns[:-1]))
            ):
                end = start + sum(1 for _ in members)
                yield key, summarise(values.iloc[start:end])
                start = end

    for key, run in groupby(pieces(), key=lambda piece: piece[0]):
        summaries = [summary for _, summary in run]
        yield *key, summaries[0] if len(summaries) == 1 else merge(pd.Series(summaries))


def apply_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    summarise: Reducer,
    merge: Reducer,
    dtype: str,
    into: str,
) -> DataFrame:
    """One value per group, in two steps so that no task ever holds a whole group.

    `summarise` reduces any part of a group's values to one value of `dtype`, before the shuffle.
    `merge` reduces several such summaries, in any order, to one.
    """
    grouping = [named(key) for key in keys]
    values = rows.select(*grouping, named(column).alias(into))
    schema = values.withColumn(into, F.lit(None).cast(dtype)).schema
    layout = to_arrow_schema(schema)

    def reduced(table: DataFrame, first_step: Reducer) -> DataFrame:
        def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            results = _reduce_sorted_groups(batches, first_step, merge)
            while chunk := list(islice(results, GROUPS_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), schema=layout)

        return table.sortWithinPartitions(*grouping).mapInArrow(per_task, schema)

    return reduced(reduced(values, summarise).repartition(*grouping), merge)
