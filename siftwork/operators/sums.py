"""Tree aggregation of NumPy arrays over a DataFrame, e.g. the histograms for one pass of an iterative learner."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

FAN_IN = 16
CODEC = "lz4"
PARTIAL_SUM_SCHEMA = StructType().add("size", LongType()).add("packed", BinaryType())
INDEXED_PARTIAL_SUM_SCHEMA = StructType(list(PARTIAL_SUM_SCHEMA)).add(
    "number", IntegerType()
)

Arrays = list[np.ndarray]


def _added(terms: Iterable[Iterable[np.ndarray]]) -> Arrays:
    terms = iter(terms)
    totals = list(next(terms, ()))
    for arrays in terms:
        for total, array in zip(totals, arrays, strict=True):
            total += array
    return totals


def _serialize_sums(totals: Arrays) -> Iterator[pa.RecordBatch]:
    if totals:
        pickled = pickle.dumps(totals, pickle.HIGHEST_PROTOCOL)
        yield pa.record_batch(
            {
                "size": [len(pickled)],
                "packed": [pa.compress(pickled, CODEC, asbytes=True)],
            }
        )


def _deserialize_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    for batch in batches:
        for size, compressed in zip(*batch.columns):
            yield pickle.loads(
                pa.decompress(compressed.as_buffer(), size.as_py(), CODEC)
            )


def tree_sum(
    df: DataFrame,
    n_tasks: int,
    map_fn: Callable[[pa.RecordBatch], Iterable[Iterable[np.ndarray]]],
) -> Arrays:
    """Sum the terms that `map_fn` yields per Arrow batch. Every term must have the same sequence of array shapes.

    Up to `n_tasks` tasks each compute a partial sum. These are merged `FAN_IN` at a time over as many shuffles as
    needed, so no task or driver receives more than `FAN_IN` of them. Returns an empty list for empty input.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_sums(
            _added(term for batch in batches for term in map_fn(batch))
        )

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_sums(_added(_deserialize_sums(batches)))

    partial_sums = df.coalesce(n_tasks).mapInArrow(sum_partition, PARTIAL_SUM_SCHEMA)
    while n_tasks > FAN_IN:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        shuffled = partial_sums.withColumn(
            "target", F.spark_partition_id() % n_tasks
        ).repartitionById(n_tasks, "target")
        partial_sums = shuffled.drop("target").mapInArrow(merge, PARTIAL_SUM_SCHEMA)
    return _added(_deserialize_sums(partial_sums.toArrow().to_batches()))


def sum_and_finalize(
    df: DataFrame,
    n_tasks: int,
    map_fn: Callable[[Iterable[pa.RecordBatch]], Sequence[Arrays]],
    groups: Sequence[Sequence[int]],
    finalize_fn: Callable[[int, Arrays], Arrays],
) -> list[Arrays]:
    """Sum the per-partition term lists from `map_fn` by position, and return `finalize_fn` applied to each total.

    Terms are indexed from 0. Each group of indices in `groups` is summed and finalised in its own task, so raw totals
    never reach the driver. `map_fn` must return no terms for an empty partition; if all are empty, so is the result.
    """

    def sum_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[tuple[int, Arrays]]:
        return enumerate(map_fn(batches))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterable[tuple[int, Arrays]]:
        totals = {}
        for batch in batches:
            for index, arrays in zip(
                batch["number"].to_pylist(),
                _deserialize_sums([batch.drop_columns("number")]),
            ):
                totals[index] = (
                    _added([totals[index], arrays]) if index in totals else arrays
                )
        return totals.items()

    def add_stage(
        input_df: DataFrame, aggregate_fn: Callable, is_last: bool
    ) -> DataFrame:
        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index, arrays in aggregate_fn(batches):
                for batch in _serialize_sums(
                    finalize_fn(index, arrays) if is_last else arrays
                ):
                    yield batch.append_column("number", pa.array([index], pa.int32()))

        return input_df.mapInArrow(process_partition, INDEXED_PARTIAL_SUM_SCHEMA)

    group_by_index = {
        index: group_id for group_id, indices in enumerate(groups) for index in indices
    }
    group_expr = f"array({', '.join(str(group_by_index[index]) for index in range(len(group_by_index)))})[number]"
    totals = add_stage(df.coalesce(n_tasks), sum_partition, n_tasks == 1)
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / (FAN_IN * len(groups)))
        routed = totals.selectExpr(
            "*",
            f"{group_expr} * {n_tasks} + spark_partition_id() % {n_tasks} AS target",
        )
        totals = add_stage(
            routed.repartitionById(n_tasks * len(groups), "target").drop("target"),
            merge,
            n_tasks == 1,
        )
    return list(
        _deserialize_sums(
            totals.toArrow().sort_by("number").drop_columns("number").to_batches()
        )
    )
