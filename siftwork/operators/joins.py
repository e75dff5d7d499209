"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.columns import named
from siftwork.operators.ordering import with_row_number
from siftwork.sizing import fits_broadcast, get_shuffle_partitions
from siftwork.sources.workspace import checkpoint

HOT_KEY_ROWS_CONF = "spark.siftwork.minHotKeyRows"
DEFAULT_HOT_KEY_ROWS = 5_000
MAX_STRIPE_ROWS = 1_000_000
STRIPES_PER_TASK = 8
TILE_COLUMNS = ("_left_stripe", "_right_stripe")
MIN_PAIR_TILE_ROWS = 16
PAIR_TILES_PER_TASK = 16
PAIRS_PER_TASK = 100_000
MAX_PAIR_TASKS = 200_000

Lookup = tuple[DataFrame, Sequence[str]]


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    join_key = F.struct(*map(named, on)).alias("_key")
    is_left = F.col("is_left")
    keys_df = left.select(join_key, F.lit(True).alias("is_left")).union(
        right.select(join_key, F.lit(False))
    )
    return keys_df.groupBy("_key").agg(
        F.count_if(is_left).alias("left"), F.count_if(~is_left).alias("right")
    )


def _find_hot_keys(key_counts_df: DataFrame, stripe_rows: Column) -> DataFrame:
    """Return keys with more than `stripe_rows` rows on either side, with each side's stripe (salt bucket) count."""
    stripe_counts = [
        F.greatest(F.ceil(F.col(side) / stripe_rows), F.lit(1))
        .cast("int")
        .alias(f"_{side}_stripes")
        for side in ("left", "right")
    ]
    return checkpoint(
        key_counts_df.where(F.greatest("left", "right") > stripe_rows).select(
            "_key", *stripe_counts
        )
    )


def _assign_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    hot_keys_df = (
        F.broadcast(hot_keys_df) if fits_broadcast(hot_keys_df) else hot_keys_df
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        # The salt is independent of row order, so retries reproduce it; the partition ID spreads duplicate rows.
        row_hash = F.xxhash64(F.spark_partition_id(), *map(named, df.columns))
        return (
            df.withColumn("_key", F.struct(*map(named, on)))
            .join(hot_keys_df, "_key", "left")
            .fillna(1, ["_left_stripes", "_right_stripes"])
            .withColumn(salt_col, F.pmod(row_hash, F.col(f"{salt_col}s")).cast("int"))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
            .drop("_key", f"{salt_col}s")
        )

    return salt_and_replicate(left, *TILE_COLUMNS), salt_and_replicate(
        right, *reversed(TILE_COLUMNS)
    )


def tile_join_inputs(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add `TILE_COLUMNS` to both sides so that each pair of rows with the same key joins in exactly one tile.

    Each side of a hot key is split into stripes (salt buckets) of about `tile_rows` rows, and each row is
    replicated once per stripe of the other side. Keys that are small on both sides form a single tile.
    """
    hot_keys_df = _find_hot_keys(_count_rows_per_key(left, right, on), F.lit(tile_rows))
    if hot_keys_df.isEmpty():
        single_tile = dict.fromkeys(TILE_COLUMNS, F.lit(0))
        return left.withColumns(single_tile), right.withColumns(single_tile)
    left, right = _assign_tiles(left, right, on, hot_keys_df)
    return left.drop("_right_stripes"), right.drop("_left_stripes")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting keys that are hot on either side to spread them across tasks.

    A key is hot if it holds a significant fraction of the average rows per task. If given, `left_keys` is used to
    count keys instead of `left`; it should be cheaper to read and have the same hot keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how!r}")
    spark = left.sparkSession
    right = right.dropna(subset=list(on))
    key_counts_df = _count_rows_per_key(
        left if left_keys is None else left_keys, right, on
    )
    target_rows = F.sum(F.col("left") + F.col("right")) / (
        STRIPES_PER_TASK * get_shuffle_partitions(spark)
    )
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    hot_keys_df = _find_hot_keys(
        key_counts_df,
        key_counts_df.agg(
            F.greatest(F.lit(min_rows), F.least(target_rows, F.lit(MAX_STRIPE_ROWS)))
        ).scalar(),
    )
    if hot_keys_df.isEmpty():
        return left.join(right, list(on), how)
    left, right = _assign_tiles(left, right, on, hot_keys_df)
    joined_df = left.join(
        right.withColumn("_matched", F.lit(True)), [*on, *TILE_COLUMNS], how
    )
    # A key with several right stripes always has matches, so drop the unmatched rows that empty stripes produce.
    filtered_df = joined_df.where(F.col("_matched") | (F.col("_right_stripes") == 1))
    return filtered_df.drop(
        "_matched", "_left_stripes", "_right_stripes", *TILE_COLUMNS
    )


def join_lookups(
    df: DataFrame,
    lookups: Sequence[Lookup],
    how: str = "left",
    parts_of: DataFrame | None = None,
) -> DataFrame:
    """Join each lookup table to `df` on its join keys, broadcasting small tables and using a salted join otherwise.

    The keys for all shuffle joins are read from `df` in one pass up front, so each join runs once. The size check
    evaluates a table, so checkpoint expensive ones first. If all lookups are subsets of one small table, pass it as
    `parts_of` to check only its size.
    """
    broadcast_all = parts_of is not None and fits_broadcast(parts_of)
    broadcast_flags = [
        broadcast_all or fits_broadcast(lookup_df) for lookup_df, _ in lookups
    ]
    shuffle_join_keys = [
        on
        for (_, on), can_broadcast in zip(lookups, broadcast_flags)
        if not can_broadcast
    ]
    keys_df = df
    if len(shuffle_join_keys) > 1:
        keys_df = checkpoint(
            df.select(
                *map(
                    named, sorted({column for on in shuffle_join_keys for column in on})
                )
            )
        )
    for (lookup_df, on), can_broadcast in zip(lookups, broadcast_flags):
        df = (
            df.join(F.broadcast(lookup_df), list(on), how)
            if can_broadcast
            else salted_join(df, lookup_df, on, how, keys_df)
        )
    return df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a single lookup table to `df`. See `join_lookups`."""
    return join_lookups(df, [(lookup_df, on)], how)


def semi_join_any(
    df: DataFrame, keys_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` that match `keys_df` on at least one of `columns`, each returned once.

    Uses one equi-join per column, because an OR in the join condition would force a nested loop join.
    """
    match_cols = [f"_hit_{i}" for i in range(len(columns))]
    lookups = [
        (
            checkpoint(keys_df.select(named(column)).distinct()).withColumn(
                match_col, F.lit(True)
            ),
            [column],
        )
        for column, match_col in zip(columns, match_cols)
    ]
    return (
        join_lookups(df, lookups)
        .where(F.coalesce(*match_cols))
        .select(*map(named, df.columns))
    )


def rows_occurring_once(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows that occur exactly once in the union of both inputs.

    Unlike a symmetric difference, this also drops rows that are duplicated within one input.
    """
    counts_df = (
        left.unionByName(right)
        .groupBy(*map(named, left.columns))
        .agg(F.count("*").alias("_n"))
    )
    return counts_df.where(F.col("_n") == 1).drop("_n")


def with_other_prefix(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column not in `keep` with `other_`, to mark the other side of a pairwise join."""
    return df.toDF(*[name if name in keep else f"other_{name}" for name in df.columns])


def pair_with_earlier_records(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    later_filter: Column | bool = True,
    earlier_filter: Column | bool = True,
) -> DataFrame:
    """Pair each record with every strictly earlier record (`other_...`) in its group, skipping null keys and times.

    The later record of a pair must satisfy `later_filter`, and the earlier one `earlier_filter`.

    The output is inherently quadratic in the group size, so each group is split into time-ordered stripes, and each
    stripe is joined only to itself and earlier stripes. The task count scales with the number of pairs. Only input
    records are shuffled: pairs are pipelined from the join into downstream scoring or writing.
    """
    df = with_row_number(
        df.dropna(subset=[*group_cols, time_col]),
        [time_col],
        group_cols,
        "_place",
        start=0,
    )
    group_sizes_df = checkpoint(
        df.groupBy(*group_cols).agg(F.count("*").alias("_size"))
    )
    num_pairs = group_sizes_df.agg(F.sum(F.col("_size") ** 2 / 2)).collect()[0][0] or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, min(int(num_pairs / PAIRS_PER_TASK), MAX_PAIR_TASKS))
    stripe_rows = max(
        MIN_PAIR_TILE_ROWS,
        math.isqrt(int(num_pairs / (num_tasks * PAIR_TILES_PER_TASK))),
    )

    stripe, last_stripe = (
        F.floor(row_index / stripe_rows)
        for row_index in (F.col("_place"), F.col("_size") - 1)
    )
    indexed_df = join_lookup(df, group_sizes_df, group_cols, "inner")
    on = [*group_cols, *TILE_COLUMNS]
    later_df, earlier_df = (
        side_df.withColumns(dict(zip(TILE_COLUMNS, stripe_exprs)))
        .drop("_place", "_size")
        .repartition(num_tasks, *on)
        for side_df, *stripe_exprs in (
            (
                indexed_df.where(F.lit(later_filter)),
                stripe,
                F.explode(F.sequence(F.lit(0), stripe)),
            ),
            (
                indexed_df.where(F.lit(earlier_filter)),
                F.explode(F.sequence(stripe, last_stripe)),
                stripe,
            ),
        )
    )
    pairs_df = later_df.join(with_other_prefix(earlier_df, keep=on).hint("merge"), on)
    return pairs_df.where(named(f"other_{time_col}") < named(time_col)).drop(
        *TILE_COLUMNS
    )
