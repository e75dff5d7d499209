"""Column profiles and frequency tables. The number of scans does not grow with the number of columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.columns import named
from siftwork.functions.numbers import finite
from siftwork.operators.ordering import exact_quantiles, top_k
from siftwork.operators.reshaping import (
    iter_column_groups,
    expand_array,
    unpivot_numeric,
    unpivot_text,
    numeric_columns,
    text_columns,
)
from siftwork.sizing import create_small_df

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
SKETCH_ACCURACY = 1_000


def count_distinct_with_null(column: str) -> Column:
    """Return an aggregate expression that counts distinct values, including null as one value."""
    return F.count_distinct(named(column)) + (
        F.count("*") > F.count(named(column))
    ).cast("int")


def top_values_subquery(
    df: DataFrame, column: str, limit: int, descending: bool
) -> Column:
    """Return a scalar subquery for the sorted array of a column's `limit` highest or lowest non-null values."""
    value = named(column)
    top_values = (
        df.select(value)
        .dropna()
        .orderBy(value.desc() if descending else value)
        .limit(limit)
    )
    return top_values.agg(
        F.sort_array(F.collect_list(value), asc=not descending)
    ).scalar()


def value_counts(df: DataFrame, columns: Sequence[str], top_n: int) -> DataFrame:
    """Return each column's `top_n` most frequent values, including null. Ties sort lexicographically, nulls first."""
    counts = (
        unpivot_text(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    ranked_df = top_k(counts, ["column_name"], [F.desc("n"), "value"], top_n)
    return ranked_df.select("column_name", "place", "value", "n")


def count_levels_by_class(
    df: DataFrame, columns: Sequence[str], class_conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each named condition for every non-null `level` of each column."""
    levels = unpivot_text(
        df.withColumns(dict(class_conditions)), columns, keep=list(class_conditions)
    ).dropna(subset="value")
    counts = [F.count_if(name).alias(name) for name in class_conditions]
    return levels.groupBy("column_name", F.col("value").alias("level")).agg(*counts)


def add_missing_column_rows(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each of `columns` missing from `stats_df`, which has one row per `column_name`."""
    names_df = create_small_df(
        stats_df.sparkSession, [[column] for column in columns], "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left")


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and exact quartiles within non-null groups."""
    keys = [*by, "column_name"]
    long_df = unpivot_numeric(df, columns, keep=by)
    moments = long_df.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles = exact_quantiles(count_values(long_df, keys), keys, QUARTILES)
    summary = moments.join(quartiles, keys, "left")
    return summary.select(
        *keys, "n", "mean", "stddev", "min_value", *QUARTILES, "max_value"
    )


def count_values(long_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the occurrences (`n`) of each non-null `value` in each group."""
    return (
        long_df.where(F.col("value").isNotNull())
        .groupBy(*by, "value")
        .agg(F.count("*").alias("n"))
    )


def estimate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate quartiles in a single pass using a mergeable sketch, with a rank error of at most 0.1%."""
    probabilities = F.lit(list(QUARTILES.values()))
    sketches = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count(value).alias("n"),
            F.percentile_approx(value, probabilities, SKETCH_ACCURACY).alias(
                "quartiles"
            ),
        )
        for column, value in zip(columns, map(finite, columns))
    ]
    stats_df = df.agg(F.array(*sketches).alias("sketches")).select(F.inline("sketches"))
    return stats_df.select(
        "column_name", "n", *expand_array(F.col("quartiles"), list(QUARTILES))
    )


def profile_columns(
    df: DataFrame,
    exclude: Sequence[str] = (),
    by: Sequence[str] = (),
    max_missing: float = 0.7,
) -> DataFrame:
    """Compute the missing rate, distinct count, mode and `verdict` of every string and numeric column."""
    value, n = F.col("value"), F.col("count")

    def build_profile(long_df: DataFrame, kind: str) -> DataFrame:
        mode = F.min(F.when(value.isNotNull(), F.struct((-n).alias("minus_n"), value)))
        return (
            long_df.groupBy(*by, "column_name", "value")
            .count()
            .groupBy(*by, "column_name")
            .agg(
                F.lit(kind).alias("kind"),
                (F.sum(F.when(value.isNull(), n).otherwise(0)) / F.sum(n)).alias(
                    "missing_share"
                ),
                F.count(value).alias("n_distinct"),
                mode["value"].alias(f"top_{kind}"),
                F.coalesce(-mode["minus_n"], F.lit(0)).alias("top_count"),
            )
        )

    excluded_cols = [*exclude, *by]
    text_profile = build_profile(
        unpivot_text(df, text_columns(df, excluded_cols), by), "text"
    )
    numeric_profile = build_profile(
        unpivot_numeric(df, numeric_columns(df, excluded_cols), by), "number"
    )
    verdict = (
        F.when(F.col("missing_share") > max_missing, "mostly_missing")
        .when(F.col("n_distinct") == 1, "constant")
        .otherwise("keep")
    )
    stat_cols = [
        "kind",
        "missing_share",
        "n_distinct",
        "top_text",
        "top_number",
        "top_count",
    ]
    profile_df = text_profile.unionByName(numeric_profile, allowMissingColumns=True)
    return profile_df.select(*by, "column_name", *stat_cols, verdict.alias("verdict"))


def drop_uninformative_columns(df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Drop the columns that `profile_df` flags as constant or mostly missing."""
    flagged_rows = (
        profile_df.where(F.col("verdict") != "keep").select("column_name").collect()
    )
    return df.drop(*[row.column_name for row in flagged_rows])


def find_non_constant_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the numeric columns that have at least two distinct finite values."""
    checks = [F.min(value) < F.max(value) for value in map(finite, columns)]
    return [
        column
        for column, varies in zip(columns, df.agg(*checks).collect()[0])
        if varies
    ]


def crosstab(
    df: DataFrame, index_col: str, pivot_col: str, mean_cols: Sequence[str] = ()
) -> tuple[DataFrame, list[DataFrame]]:
    """Cross-tabulate two string columns into a long table of `n` and means, plus a wide count table per column group.

    Combinations that never occur are included with a count of 0.
    """
    non_null_df = df.dropna(subset=[index_col, pivot_col])
    cell_stats = F.struct(
        F.count("*").alias("n"),
        *[F.avg(finite(name)).alias(f"mean_{name}") for name in mean_cols],
    )
    cells_df = (
        non_null_df.groupBy(index_col, pivot_col)
        .agg(cell_stats.alias("cell"))
        .groupBy(index_col)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(pivot_col, "cell"))).alias(
                "cells"
            )
        )
    )
    cells, long_dfs, wide_dfs = F.col("cells"), [], []
    for name_map in iter_column_groups(
        non_null_df.select(pivot_col), taken=[index_col]
    ):
        exploded_df = cells_df.withColumn(
            pivot_col, F.explode(F.lit(list(name_map)).cast("array<string>"))
        )
        long_dfs.append(
            exploded_df.select(
                index_col, pivot_col, cells[named(pivot_col)].alias("cell")
            ).select(index_col, pivot_col, "cell.*")
        )
        wide_dfs.append(
            cells_df.select(
                index_col,
                *[cells[level]["n"].alias(name) for level, name in name_map.items()],
            ).fillna(0)
        )
    return reduce(DataFrame.union, long_dfs).fillna(0, "n"), wide_dfs


def group_modes(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return the row count `n` and each column's mode per key, ignoring nulls and breaking ties by lowest value.

    Values are pre-aggregated into counts, so a key may have any number of rows and distinct values.
    """
    counts = df.groupingSets(
        [[*key, column] for column in columns], *key, *columns
    ).agg(F.count("*").alias("_n"))
    modes = [
        F.min(F.when(named(name).isNotNull(), F.struct(-F.col("_n"), name)))[
            name
        ].alias(name)
        for name in columns
    ]
    return counts.groupBy(*key).agg(
        F.expr(f"sum(_n) div {len(columns)}").alias("n"), *modes
    )
