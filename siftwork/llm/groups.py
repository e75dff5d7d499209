"""Skew-aware helpers for joining rows to per-group aggregates, using broadcast joins and key salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.operators.joins import (
    DEFAULT_HOT_KEY_ROWS,
    HOT_KEY_ROWS_CONF,
    STRIPES_PER_TASK,
)
from siftwork.sizing import (
    get_broadcast_limit,
    fits_broadcast,
    estimate_row_bytes,
    get_shuffle_partitions,
)

# A hash table of narrow rows uses several times the memory of the rows themselves.
HASH_TABLE_OVERHEAD_FACTOR = 8
SAMPLED_ROWS_PER_SALT = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the broadcast limit."""
    return F.broadcast(df) if fits_broadcast(df, HASH_TABLE_OVERHEAD_FACTOR) else df


def _get_hot_key_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is hot, chosen so that at most `STRIPES_PER_TASK` keys per task are."""
    min_threshold = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    return max(
        min_threshold, total_rows // (STRIPES_PER_TASK * get_shuffle_partitions(spark))
    )


def salt_hot_keys(df: DataFrame, key: str, salt_columns: Sequence[str]) -> DataFrame:
    """Add a salt column, `stripe`, that splits the rows of each hot key evenly and is null for other keys.

    This keeps window partitions over the key and `stripe` small. Hot keys are detected from a hash-based sample;
    sampling affects only how the work is distributed, and a salted key always has multiple rows.
    """
    sample_modulus = max(
        1, _get_hot_key_threshold(df.sparkSession, df.count()) // SAMPLED_ROWS_PER_SALT
    )
    sample = df.where(
        F.pmod(F.xxhash64(key, *salt_columns), F.lit(sample_modulus)) == 0
    )
    salt_counts = sample.groupBy(key).agg(
        F.ceil(F.count("*") / SAMPLED_ROWS_PER_SALT).alias("stripe")
    )
    with_salt_counts = df.join(
        F.broadcast(salt_counts.where(F.col("stripe") > 1)), key, "left"
    )
    return with_salt_counts.withColumn(
        "stripe", F.pmod(F.xxhash64(F.spark_partition_id(), *salt_columns), "stripe")
    )


def skew_aware_join(
    df: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `groups`, a materialized table with one row per join key and that key's row count in `size`.

    Hot keys are identified from `size`, so `df` is scanned only once. The rows of a hot key are salted with
    a hash of `salt_columns` and the partition id.
    """
    spark, on = df.sparkSession, list(on)
    total_rows, max_group_size, groups_bytes = groups.agg(
        F.sum("size"), F.max("size"), F.sum(estimate_row_bytes(groups))
    ).first()
    if HASH_TABLE_OVERHEAD_FACTOR * (groups_bytes or 0) <= get_broadcast_limit(spark):
        return df.join(F.broadcast(groups), on, how)

    hot_key_threshold = _get_hot_key_threshold(spark, total_rows)
    if max_group_size <= hot_key_threshold:
        return df.join(groups, on, how)

    n_salts = F.ceil(F.col("size") / hot_key_threshold)
    hot_keys = groups.where(n_salts > 1).select(*on, n_salts.alias("_stripes"))
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *salt_columns),
        F.coalesce("_stripes", F.lit(1)),
    )
    salted_df = df.join(F.broadcast(hot_keys), on, "left").withColumn("_stripe", salt)
    replicated_groups = groups.withColumn(
        "_stripe", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_groups, [*on, "_stripe"], how).drop(
        "_stripe", "_stripes"
    )
