"""Sparse representation of feature vectors and quantile binning of their values."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.matrices import (
    flatten_to_numpy,
    lengths,
    get_parent_indices,
    get_element_positions,
)
from siftwork.functions.numbers import finite
from siftwork.functions.vectors import get_vector_size
from siftwork.operators.models import MISSING_SENTINEL
from siftwork.operators.ordering import with_running_totals


def unpack_vector(col_name: str = "features") -> tuple[Column, Column]:
    """Return the indices (null for a dense vector) and values of a Spark ML vector column."""
    return F.unwrap_udt(col_name)["indices"], F.unwrap_udt(col_name)["values"]


class SparseRows(NamedTuple):
    """A sparse matrix of `count` rows in coordinate (COO) format. Unlisted entries are 0; missing values are NaN."""

    count: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, indices: pa.Array, values: pa.Array) -> "SparseRows":
        sizes = lengths(values)
        flat_values = flatten_to_numpy(values)
        row = get_parent_indices(sizes)
        feature = get_element_positions(sizes)
        feature[indices.is_valid().to_numpy(zero_copy_only=False)[row]] = (
            flatten_to_numpy(indices)
        )
        return cls(
            len(values),
            row,
            feature,
            np.where(
                np.isfinite(flat_values) & (flat_values != MISSING_SENTINEL),
                flat_values,
                np.nan,
            ),
        )


class Bins(NamedTuple):
    """The concatenated bins (cells) of all features, each with its `feature` index and lower `edge`.

    A feature's first bin holds missing values and has a NaN edge. The remaining edges ascend from negative infinity
    and always include 0.
    """

    feature: np.ndarray
    edge: np.ndarray

    @classmethod
    def cut_at(cls, width: int, feature: np.ndarray, edge: np.ndarray) -> "Bins":
        """Build the default bins for `width` features, plus one per `edge`. Edges must be distinct, finite and nonzero."""
        default_edges = [np.nan, -np.inf, 0.0]
        feature = np.concatenate(
            [np.repeat(np.arange(width), len(default_edges)), feature]
        )
        edge = np.concatenate([np.tile(default_edges, width), edge])
        order = np.lexsort((edge, ~np.isnan(edge), feature))
        return cls(feature[order], edge[order])

    @property
    def starts(self) -> np.ndarray:
        """The offset of each feature's first bin, followed by the total number of bins."""
        return np.append(np.flatnonzero(np.isnan(self.edge)), len(self.edge))

    def cells_of(self, rows: SparseRows) -> np.ndarray:
        unique_edges = np.unique(self.edge[~np.isnan(self.edge)])

        def sort_key(feature: np.ndarray, value: np.ndarray) -> np.ndarray:
            return feature * (len(unique_edges) + 1) + np.where(
                np.isnan(value), 0, np.searchsorted(unique_edges, value, "right")
            )

        return (
            np.searchsorted(
                sort_key(*self), sort_key(rows.feature, rows.value), "right"
            )
            - 1
        )


def compute_quantile_bins(
    df: DataFrame, n_rows: int, bins_per_feature: int
) -> tuple[Bins, int]:
    """Bin each feature at its exact quantiles, or at every distinct value if it has low cardinality.

    Also returns the number of nonzero values. Zeros are filtered out, so a sparse feature needs only a few bins.
    """
    indices, values = unpack_vector()
    entries = df.select(
        indices.alias("positions"), F.posexplode(values).alias("place", "value")
    )
    nonzero = entries.where(
        (finite("value") != 0) & (F.col("value") != MISSING_SENTINEL)
    )
    counts = nonzero.groupBy(
        F.coalesce(F.get("positions", "place"), "place").alias("feature"), "value"
    ).count()
    cumulative = with_running_totals(
        counts.withColumn("kinds", F.lit(1)),
        ["value"],
        ["count", "kinds"],
        by=["feature"],
    )
    quantile = F.floor(
        (F.col("count_so_far") - F.col("count") / 2) * bins_per_feature / max(n_rows, 1)
    )
    bin_id = F.when(
        F.col("kinds_total") <= bins_per_feature, F.col("kinds_so_far")
    ).otherwise(quantile)
    bin_stats = (
        cumulative.groupBy("feature", bin_id, F.col("value") > 0)
        .agg(F.min("value"), F.sum("count"))
        .toArrow()
    )

    bins = Bins.cut_at(
        get_vector_size(df, "features"),
        bin_stats[0].to_numpy(),
        bin_stats[3].to_numpy(),
    )
    return bins, int(bin_stats[4].to_numpy().sum())
