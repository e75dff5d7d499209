"""Spark ML vector columns with size metadata, so they can be assembled without scanning the data."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwork.functions.columns import ColumnOrName, named

SPARSE_VECTOR_TYPE = 0


def get_vector_size(df: DataFrame, name: str) -> int:
    return df.schema[name].metadata["ml_attr"]["num_attrs"]


def with_vector(df: DataFrame, name: str, vector: Column, size: int) -> DataFrame:
    """Add or replace a vector column and record its size in the column metadata."""
    return df.withColumn(name, vector).withMetadata(
        name, {"ml_attr": {"num_attrs": size}}
    )


def with_dense_vector(df: DataFrame, name: str, size: int) -> DataFrame:
    """Convert a numeric array column to a dense vector column."""
    return with_vector(
        df, name, array_to_vector(named(name).cast("array<double>")), size
    )


def _build_sparse_struct(entries: ColumnOrName, size: int) -> Column:
    entry_map = named(entries).cast("map<int, double>")
    vector_type = F.lit(SPARSE_VECTOR_TYPE).cast("byte")
    fields = {
        "type": vector_type,
        "size": F.lit(size),
        "indices": F.map_keys(entry_map),
        "values": F.map_values(entry_map),
    }
    return F.struct(*[field.alias(name) for name, field in fields.items()])


def sparse_vector_via_json(entries: ColumnOrName, size: int) -> Column:
    """Build a sparse vector from a map of ascending indices to values. Suited to constants or a few indicators.

    Spark cannot cast a struct to its vector type, but `from_json` can build one without leaving the JVM.
    """
    vector_json = F.to_json(
        F.struct(_build_sparse_struct(entries, size).alias("vector"))
    )
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def sparse_vector_via_arrow(entries: ColumnOrName, size: int) -> Column:
    """Like `sparse_vector_via_json`, but suited to many floating-point values, which are slow to serialize as JSON.

    An identity Arrow UDF returns each batch unchanged, typed as `VectorUDT`.
    """

    @F.arrow_udf(VectorUDT())
    def cast_to_vectors(structs: pa.Array) -> pa.Array:
        return structs

    return cast_to_vectors(_build_sparse_struct(entries, size))


def multi_hot_vector(ids: ColumnOrName, vocabulary: np.ndarray, size: int) -> Column:
    """Encode ascending `ids` as a sparse vector with a 1 at each id's index in the sorted `vocabulary` array."""

    @F.arrow_udf(VectorUDT())
    def encode_multi_hot(id_lists: pa.Array) -> pa.Array:
        indices = np.searchsorted(vocabulary, id_lists.values.to_numpy()).astype(
            np.int32
        )
        scalar_fields = [
            np.full(len(id_lists), SPARSE_VECTOR_TYPE, np.int8),
            np.full(len(id_lists), size, np.int32),
        ]
        list_fields = [
            pa.ListArray.from_arrays(id_lists.offsets, values)
            for values in (indices, np.ones(len(indices)))
        ]
        return pa.StructArray.from_arrays(
            [*scalar_fields, *list_fields], ["type", "size", "indices", "values"]
        )

    return encode_multi_hot(named(ids))
