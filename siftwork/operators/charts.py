"""Aggregations for charts. Each result is small enough to plot, regardless of the input row count."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.columns import named
from siftwork.functions.numbers import finite
from siftwork.operators.joins import join_lookup
from siftwork.operators.ordering import exact_quantiles
from siftwork.operators.profiling import QUARTILES, count_values
from siftwork.sizing import create_small_df
from siftwork.sources.workspace import checkpoint

WHISKER_IQR_FACTOR = 1.5
GRID_PADDING_BANDWIDTHS = 3


def _select_finite_rows(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return df.select(
        *keep, *[finite(column).alias(column) for column in columns]
    ).dropna(subset=list(columns))


def _collect_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float | None, float | None]]:
    min_max_row = df.agg(
        *[F.struct(F.min(column), F.max(column)) for column in columns]
    ).collect()[0]
    return dict(zip(columns, map(tuple, min_max_row)))


def _min_max_scale(
    column: str, low: float | None, high: float | None, to: int
) -> Column:
    """Scale a column linearly from [low, high] to [0, to]. A constant column maps to 0."""
    return F.lit(0.0) if low == high else to * (named(column) - low) / (high - low)


def _bin_index(column: str, low: float | None, high: float | None, bins: int) -> Column:
    return F.least(
        F.floor(_min_max_scale(column, low, high, bins)), F.lit(bins - 1)
    ).cast("int")


def _count_values_by_group(df: DataFrame, column: str, by: str) -> DataFrame:
    return checkpoint(
        count_values(
            df.dropna(subset=by).select(by, finite(column).alias("value")), [by]
        )
    )


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Count values in equal-width bins, including empty bins. The last bin includes its upper edge."""
    values_df = _select_finite_rows(df, [column])
    low, high = _collect_ranges(values_df, [column])[column]
    if low is not None and low == high:
        low, high = low - 0.5, high + 0.5
    edges = (
        []
        if low is None
        else [low + index * (high - low) / bins for index in range(bins + 1)]
    )
    bins_df = create_small_df(
        df.sparkSession,
        zip(range(bins), edges, edges[1:]),
        "bin int, bin_low double, bin_high double",
    )
    counts_df = values_df.groupBy(_bin_index(column, low, high, bins).alias("bin")).agg(
        F.count("*").alias("n")
    )
    return bins_df.join(counts_df, "bin", "left").fillna(0, "n")


def box_stats(df: DataFrame, column: str, by: str) -> DataFrame:
    """Compute exact quartiles, whiskers within 1.5 interquartile ranges and the outlier count per group."""
    counts_df = _count_values_by_group(df, column, by)
    quartiles_df = checkpoint(exact_quantiles(counts_df, [by], QUARTILES))
    max_whisker_length = WHISKER_IQR_FACTOR * (F.col("q75") - F.col("q25"))
    is_inlier = F.col("value").between(
        F.col("q25") - max_whisker_length, F.col("q75") + max_whisker_length
    )
    return (
        join_lookup(counts_df, quartiles_df, [by], "inner")
        .groupBy(by)
        .agg(
            F.sum("n").alias("n"),
            *[F.first(name).alias(name) for name in QUARTILES],
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
    )


def _kde_axis_params(column: str, n_points: int, n_dims: int) -> Column:
    """Build the aggregate expression for one KDE axis: the bandwidth (Scott's rule), grid start and grid step."""
    bandwidth = F.stddev_samp(column) * F.pow(F.count("*"), -1 / (n_dims + 4))
    start = F.min(column) - GRID_PADDING_BANDWIDTHS * bandwidth
    step = (F.max(column) + GRID_PADDING_BANDWIDTHS * bandwidth - start) / (
        n_points - 1
    )
    axis = F.struct(
        bandwidth.alias("bandwidth"), start.alias("start"), step.alias("step")
    )
    return F.when(F.min(column) < F.max(column), axis)


def density(
    df: DataFrame, columns: Sequence[str], by: str, n_points: int = 100
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) per group on a regular grid with `n_points` per axis.

    Returns `<column>_point`, `<column>_bandwidth` and `<column>_at` per column, plus `density`. Duplicate values
    share one kernel evaluation. Groups in which any column is constant are omitted.
    """
    values_df = _select_finite_rows(df.dropna(subset=by), columns, keep=[by])
    axes = [
        _kde_axis_params(column, n_points, len(columns)).alias(f"{column}_axis")
        for column in columns
    ]
    grids_df = checkpoint(
        values_df.groupBy(by).agg(F.count("*").alias("group_size"), *axes).dropna()
    )
    terms_df = join_lookup(
        values_df.groupBy(by, *columns).count(), grids_df, [by], "inner"
    )
    kernel = F.col("count") / F.col("group_size")
    coordinates = []
    for column in columns:
        axis = named(f"{column}_axis")
        terms_df = terms_df.withColumn(
            f"{column}_point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        )
        grid_value = axis["start"] + named(f"{column}_point") * axis["step"]
        bandwidth = axis["bandwidth"]
        distance = (grid_value - named(column)) / bandwidth
        kernel = (
            kernel
            * F.exp(-0.5 * distance * distance)
            / (bandwidth * math.sqrt(2 * math.pi))
        )
        coordinates += [
            F.first(bandwidth).alias(f"{column}_bandwidth"),
            F.first(grid_value).alias(f"{column}_at"),
        ]
    grid_index_cols = [f"{column}_point" for column in columns]
    return terms_df.groupBy(by, *grid_index_cols).agg(
        *coordinates, F.sum(kernel).alias("density")
    )


def hexbin(df: DataFrame, x: str, y: str, grid_size: int = 15) -> DataFrame:
    """Count points per hexagonal bin, assigning each point to the nearest centre in two offset lattices.

    Cell coordinates are the centre coordinates doubled, so that they are integers.
    """
    points_df = _select_finite_rows(df, [x, y])
    ranges = _collect_ranges(points_df, [x, y])
    scaled_df = points_df.select(
        _min_max_scale(x, *ranges[x], to=grid_size).alias("u"),
        _min_max_scale(y, *ranges[y], to=int(grid_size / math.sqrt(3))).alias("v"),
    )
    u, v = F.col("u"), F.col("v")
    base_centre = (F.rint(u), F.rint(v))
    offset_centre = (F.floor(u) + 0.5, F.floor(v) + 0.5)
    base_dist, offset_dist = (
        (u - cu) * (u - cu) + 3 * ((v - cv) * (v - cv))
        for cu, cv in (base_centre, offset_centre)
    )
    cell_cols = [
        (2 * F.when(base_dist < offset_dist, base_coord).otherwise(offset_coord))
        .cast("int")
        .alias(name)
        for name, base_coord, offset_coord in zip(
            ("cell_u", "cell_v"), base_centre, offset_centre
        )
    ]
    return scaled_df.groupBy(*cell_cols).agg(F.count("*").alias("n"))


def pair_grid(
    df: DataFrame, columns: Sequence[str], by: str, bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram per column pair and group, as an alternative to a scatter matrix."""
    points_df = _select_finite_rows(df, columns, keep=[by])
    ranges = _collect_ranges(points_df, columns)
    binned_df = points_df.select(
        by,
        *[
            _bin_index(column, *ranges[column], bins).alias(column)
            for column in columns
        ],
    )
    panels = [
        F.struct(
            F.lit(x).alias("column_x"),
            F.lit(y).alias("column_y"),
            named(x).alias("bin_x"),
            named(y).alias("bin_y"),
        )
        for x, y in combinations(columns, 2)
    ]
    cells_df = binned_df.select(by, F.inline(F.array(*panels)))
    return cells_df.groupBy("column_x", "column_y", by, "bin_x", "bin_y").agg(
        F.count("*").alias("n")
    )
