"""Reproducible random splits and folds.

Each row is assigned by a seeded hash of its key, independent of row order and partitioning. For exact split
sizes, a few histogram passes find the hash thresholds. The result is a plain column expression, so rows are
never sorted or shuffled, and the same split applies to any table or stream with the key.
Stratified splits need thresholds for an unbounded number of classes, so they are joined from a lookup table.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.columns import named
from siftwork.operators.joins import join_lookup
from siftwork.operators.ordering import with_running_totals
from siftwork.sizing import collect_bounded
from siftwork.sources.workspace import checkpoint

HASH_BITS = 62
BITS_PER_PASS = 10
SPLIT_SEED, FOLD_SEED, CHANCE_SEED = 1, 2, 3


def _hash_key(key: Sequence[str], seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *map(named, key)), 64 - HASH_BITS
    )


@dataclass
class _ThresholdSearch:
    """State of the search for one hash threshold.

    `threshold` is the current lower bound, and `missing` is how many more hashes must fall below the final value.
    """

    missing: int
    threshold: int = 0
    undecided: int = 0

    def narrow(self, buckets: Sequence[tuple[int, int]], shift: int) -> None:
        for bucket, size in buckets:
            if bucket << shift < self.threshold:
                continue
            if size > self.missing:
                self.threshold, self.undecided = bucket << shift, size
                return
            self.missing -= size
            self.threshold = (bucket + 1) << shift


def _collect_hash_histogram(
    hashes_df: DataFrame, shift: int, num_searches: int
) -> list[tuple[int, int]]:
    bucket_counts = hashes_df.groupBy(F.shiftright("draw", shift)).count()
    return sorted(
        map(
            tuple,
            collect_bounded(
                bucket_counts, num_searches << BITS_PER_PASS, "hash buckets"
            ),
        )
    )


def _assign_exact_splits(
    population: DataFrame,
    key: Sequence[str],
    boundaries_fn: Callable[[int], list[int]],
    seed: int,
) -> Column:
    """Return each key's zero-based split index, with the n keys ordered by hash and split at `boundaries_fn(n)`."""
    key_hash, shift = _hash_key(key, seed), HASH_BITS - BITS_PER_PASS
    hashes_df = population.select(key_hash.alias("draw"))
    histogram = _collect_hash_histogram(hashes_df, shift, 1)
    searches = pending = [
        _ThresholdSearch(position)
        for position in boundaries_fn(sum(size for _, size in histogram))
    ]
    while True:
        for search in pending:
            search.narrow(histogram, shift)
        pending = [search for search in pending if search.missing]
        if not pending or shift == 0:
            break
        candidates_df = hashes_df.where(
            F.shiftright("draw", shift).isin([s.threshold >> shift for s in pending])
        )
        fits_one_pass = (
            max(search.undecided for search in pending) <= 1 << BITS_PER_PASS
        )
        shift = 0 if fits_one_pass else max(shift - BITS_PER_PASS, 0)
        histogram = _collect_hash_histogram(candidates_df, shift, len(pending))
    return sum(
        [(key_hash >= search.threshold).cast("int") for search in searches], F.lit(0)
    )


def _with_stratified_splits(
    rows: DataFrame,
    population: DataFrame,
    draw: Column,
    by: str,
    split_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `_part`, computed by `split_fn` from a key's zero-based hash rank within its class and the class size."""
    stratum = F.struct(named(by)).alias("_class")
    hashes_df = population.select(stratum, draw.alias("draw"), F.lit(1).alias("n"))
    ranked_df = with_running_totals(hashes_df, ["draw"], ["n"], ["_class"])
    split_idx = (
        split_fn(F.col("n_so_far") - 1, F.col("n_total")).cast("int").alias("part")
    )
    lower_bounds = ranked_df.groupBy("_class", split_idx).agg(
        F.min("draw").alias("draw")
    )
    thresholds = checkpoint(
        lower_bounds.groupBy("_class").agg(
            F.collect_list(F.struct("draw", "part")).alias("_cuts")
        )
    )
    assigned_split = F.array_max(
        F.filter("_cuts", lambda bound: bound["draw"] <= draw)
    )["part"]
    return (
        join_lookup(rows.select("*", stratum), thresholds, ["_class"])
        .withColumn("_part", assigned_split)
        .drop("_class", "_cuts")
    )


def exact_holdout(
    population: DataFrame,
    key: Sequence[str],
    valid_share: float = 0.2,
    seed: int = SPLIT_SEED,
) -> Column:
    """Assign exactly `valid_share` of the keys (rounded up) to 'valid' and the rest to 'train'.

    `population` must have one row per key.
    """
    fraction = Fraction(str(valid_share))
    split_idx = _assign_exact_splits(
        population, key, lambda size: [math.ceil(fraction * size)], seed
    )
    return F.when(split_idx == 0, "valid").otherwise("train")


def with_subsets(
    rows: DataFrame,
    key: Sequence[str],
    is_labelled: Column,
    valid_share: float = 0.2,
    by: str | None = None,
) -> DataFrame:
    """Add `subset`: an exact train/validation split of the labelled rows, and 'test' for all others.

    If `by` is given, the split is stratified: `valid_share` applies within each class, rounded to the nearest row.
    """
    population = rows.where(is_labelled)
    fraction = Fraction(str(valid_share))

    def is_train(rank: Column, class_size: Column) -> Column:
        return (
            2 * rank + 1
        ) * fraction.denominator > 2 * fraction.numerator * class_size

    if by is None:
        split = exact_holdout(population, key, valid_share)
    else:
        rows = _with_stratified_splits(
            rows, population, _hash_key(key, SPLIT_SEED), by, is_train
        )
        split = F.when(F.col("_part") == 0, "valid").otherwise("train")
    return rows.withColumn("subset", F.when(is_labelled, split).otherwise("test")).drop(
        "_part"
    )


def bernoulli_holdout(
    key: Sequence[str], valid_share: float = 0.2, seed: int = CHANCE_SEED
) -> Column:
    """Assign each key to 'valid' with probability `valid_share`, else 'train', independently of other rows."""
    return F.when(
        _hash_key(key, seed) < int(valid_share * 2**HASH_BITS), "valid"
    ).otherwise("train")


def folds(
    population: DataFrame, key: Sequence[str], count: int, seed: int = FOLD_SEED
) -> Column:
    """Assign each key a fold from 0 to `count - 1`. Fold sizes differ by at most 1."""
    return _assign_exact_splits(
        population,
        key,
        lambda size: [size * fold // count for fold in range(1, count)],
        seed,
    )


def with_stratified_folds(
    rows: DataFrame, key: Sequence[str], count: int, by: str
) -> DataFrame:
    """Add a `fold` from 0 to `count - 1`. Within each class of `by`, fold sizes differ by at most 1."""
    assigned_df = _with_stratified_splits(
        rows,
        rows,
        _hash_key(key, FOLD_SEED),
        by,
        lambda rank, n: F.floor(rank * count / n),
    )
    return assigned_df.withColumnRenamed("_part", "fold")
