"""Utilities for processing Arrow batches as flat NumPy arrays, in small slices that bound task memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
TARGET_SLICE_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 1 << 10
SPLITMIX_GAMMA = 0x9E3779B97F4A7C15

Built = TypeVar("Built")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def splitmix64(seeds: np.ndarray, step: np.ndarray | int) -> np.ndarray:
    """Return the `step`-th value of the SplitMix64 sequence for each seed."""
    return mix64(seeds + np.atleast_1d(step).astype(np.uint64) * SPLITMIX_GAMMA)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def get_ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's list index and its position within that list."""
    list_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        list_indices,
        np.arange(len(list_indices)) - counts_to_offsets(counts)[list_indices],
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def flatten_string_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets of its strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. Inverse of `flatten_string_array`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(values: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets, treating null lists as empty. Inverse of `build_list_array`."""
    return values.flatten(), counts_to_offsets(
        pc.list_value_length(values).fill_null(0).to_numpy()
    )


def iter_batch_slices(
    batch: pa.RecordBatch, row_bytes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of about `TARGET_SLICE_BYTES` each. Oversized rows are not split."""
    slice_starts = find_run_starts(
        counts_to_offsets(row_bytes + ROW_OVERHEAD_BYTES)[:-1] // TARGET_SLICE_BYTES
    )
    for start, end in pairwise([*slice_starts, len(batch)]):
        yield batch.slice(start, end - start)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets a limit. This does not affect results.

    The default batch is 10,000 rows. For full documents that is tens of megabytes, and each task holds several
    copies in off-heap memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_text_batches(
    df: DataFrame, transform: Callable[[dict[str, pa.Array]], Mapping], schema: str
) -> DataFrame:
    """Apply `transform` to the columns of each batch slice, sizing slices by the `text` column.

    `transform` must return at least the columns in `schema`.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(
                batch, pc.binary_length(batch["text"]).to_numpy()
            ):
                yield pa.RecordBatch.from_pydict(
                    transform(dict(zip(chunk.column_names, chunk.columns))),
                    arrow_schema,
                )

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def broadcast_worker_resource(
    spark: SparkSession, factory: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Broadcast `source` and return a getter that tasks call to obtain `factory(source)`.

    The resource is built lazily and cached once per Python worker. `source` must be bounded in size.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_resource() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["source"])
        return state["built"]

    return get_resource
