"""Ranks, running totals and quantiles over groups of any size.

A window function processes each group in a single task. These operators instead range-partition the rows,
process each partition independently, and apply a window to just one subtotal per group and partition. The
partitions are checkpointed so that subtotals and rows stay consistent even if an executor is lost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName, named
from siftwork.sizing import fits_broadcast
from siftwork.sources.workspace import checkpoint

RANGE_COLUMNS = ("_group", "_range")
WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def _range_partition(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    sort_keys = [named(key) for key in (*by, *order_by)]
    helper_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
        "_group": F.struct(*map(named, by)) if by else F.lit(0),
    }
    return checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(helper_cols)
    )


def _sum_preceding_ranges(subtotal_col: str) -> Column:
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(subtotal_col).over(preceding_window), F.lit(0))


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    into: str = "place",
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group, beginning at `start`. `order_by` should have no ties."""
    partitioned_df = _range_partition(df, by, order_by)
    sizes = partitioned_df.groupBy(*RANGE_COLUMNS).agg(
        F.count("*").alias("size"), F.min("_position").alias("first")
    )
    offsets = sizes.select(
        *RANGE_COLUMNS,
        (_sum_preceding_ranges("size") - F.col("first") + start).alias("_offset"),
    )
    # Ungrouped data has one offset per partition; with groups, check the table size before broadcasting.
    offsets = checkpoint(offsets) if by else offsets
    joined_df = partitioned_df.join(
        F.broadcast(offsets) if not by or fits_broadcast(offsets) else offsets,
        list(RANGE_COLUMNS),
    )
    return joined_df.select(
        *map(named, df.columns), (F.col("_position") + F.col("_offset")).alias(into)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `<column>_so_far` (inclusive cumulative sum) and `<column>_total` (group total) for each column."""
    partitioned_df = _range_partition(df, by, order_by)
    subtotals = partitioned_df.groupBy(*RANGE_COLUMNS).agg(
        *[F.sum(column).alias(column) for column in columns]
    )
    offsets = subtotals.select(
        *RANGE_COLUMNS,
        *[
            _sum_preceding_ranges(column).alias(f"_before_{column}")
            for column in columns
        ],
        *[
            F.sum(column).over(Window.partitionBy("_group")).alias(f"{column}_total")
            for column in columns
        ],
    )
    range_window = (
        Window.partitionBy(*RANGE_COLUMNS)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = partitioned_df.withColumns(
        {f"_within_{column}": F.sum(column).over(range_window) for column in columns}
    )
    return partial_sums.join(offsets, list(RANGE_COLUMNS)).select(
        *map(named, df.columns),
        *[
            (F.col(f"_before_{name}") + F.col(f"_within_{name}")).alias(
                f"{name}_so_far"
            )
            for name in columns
        ],
        *[f"{column}_total" for column in columns],
    )


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their rank in `place`.

    Spark's window group limit keeps only `k` rows per group in each task before the shuffle. That optimization
    does not apply to a large `k`, so this falls back to range-partitioned ranking.
    """
    if k > int(df.sparkSession.conf.get(WINDOW_GROUP_LIMIT_CONF)):
        return (
            with_row_number(df, order_by, by)
            .where(F.col("place") <= k)
            .withColumn("place", F.col("place").cast("int"))
        )
    row_number = F.row_number().over(
        Window.partitionBy(*map(named, by)).orderBy(*map(named, order_by))
    )
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def exact_quantiles(
    counts_df: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per group from a frequency table of (`value`, `n`).

    This avoids Spark's exact `percentile`, which holds all distinct values of a group in one task's memory.
    """

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("n_so_far") > position, F.col("value")))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("n_total") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    cumulative_df = with_running_totals(counts_df, ["value"], ["n"], by)
    return cumulative_df.groupBy(*by).agg(
        *[interpolate_quantile(p).alias(name) for name, p in probabilities.items()]
    )


def quantile_cutoffs(
    df: DataFrame, value_col: str, by: Sequence[str], probability: float
) -> DataFrame:
    """Return each group's size `n` and `cutoff`: the smallest value strictly above its interpolated quantile, or null.

    A value exceeds the quantile if and only if more than `probability * (n - 1)` values are smaller, so no
    floating-point interpolation is needed. Rows are pre-aggregated before the shuffle, so a task sorts one count
    per distinct value regardless of group size. Intended for low-cardinality columns, such as integer scores.
    """
    counts = df.groupBy(*by, value_col).agg(F.count("*").alias("_n"))
    group_window = Window.partitionBy(*by)
    n_smaller = F.sum("_n").over(group_window.orderBy(value_col)) - F.col("_n")
    candidate = F.when(
        F.try_divide(n_smaller, F.sum("_n").over(group_window) - 1) > probability,
        F.col(value_col),
    )
    return (
        counts.withColumn("_above", candidate)
        .groupBy(*by)
        .agg(F.sum("_n").alias("n"), F.min("_above").alias("cutoff"))
    )
