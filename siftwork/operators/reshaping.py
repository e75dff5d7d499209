"""Reshape between wide and long formats. In long format, any number of columns needs only one scan and one shuffle."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from siftwork.functions.columns import (
    make_unique_column_names,
    named,
    with_columns_evaluated_once,
)
from siftwork.functions.numbers import finite
from siftwork.functions.vectors import sparse_vector_via_arrow, with_vector
from siftwork.sizing import repartition_by_key

GROUP_WIDTH_SETTING = "spark.siftwork.columnsPerGroup"
DEFAULT_GROUP_WIDTH = 1_000


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def _unpivot(
    df: DataFrame, value_cols: dict[str, Column], keep: Sequence[str], dtype: str
) -> DataFrame:
    if not value_cols:
        placeholder_cols = (
            F.lit("").alias("column_name"),
            F.lit(None).cast(dtype).alias("value"),
        )
        return df.select(*map(named, keep), *placeholder_cols).where(F.lit(False))
    aliased_cols = [value.alias(name) for name, value in value_cols.items()]
    return df.unpivot(
        [named(column) for column in keep], aliased_cols, "column_name", "value"
    )


def unpivot_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `keep`, `column_name` and `value`, casting values to string."""
    return _unpivot(
        df, {column: named(column).cast("string") for column in columns}, keep, "string"
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `keep`, `column_name` and `value`, where values are finite doubles or null."""
    return _unpivot(df, {column: finite(column) for column in columns}, keep, "double")


def _iter_sorted_distinct(names_df: DataFrame) -> Iterator[str]:
    return (
        row.name
        for row in names_df.toDF("name")
        .dropna()
        .distinct()
        .orderBy("name")
        .toLocalIterator()
    )


def _to_unique_column_names(
    names: Sequence[str], taken: Sequence[str]
) -> dict[str, str]:
    return dict(zip(names, make_unique_column_names(names, taken=[*taken, ""])))


def build_column_name_map(
    names_df: DataFrame, taken: Sequence[str] = ()
) -> dict[str, str]:
    """Map the sorted distinct strings of a single-column DataFrame to unique column names for a wide table.

    Intended for names that a fitted model already holds, such as its class labels. Otherwise use `iter_wide_tables`.
    """
    return _to_unique_column_names(list(_iter_sorted_distinct(names_df)), taken)


def iter_column_groups(
    names_df: DataFrame, taken: Sequence[str] = ()
) -> Iterator[dict[str, str]]:
    """Yield the `build_column_name_map` mapping in groups capped at the session's column limit per plan or file.

    Always yields at least one group, which may be empty.
    """
    group_width = int(
        names_df.sparkSession.conf.get(GROUP_WIDTH_SETTING, str(DEFAULT_GROUP_WIDTH))
    )
    name_iter = _iter_sorted_distinct(names_df)
    taken = list(taken)
    group = _to_unique_column_names(list(islice(name_iter, group_width)), taken)
    while True:
        yield group
        taken += group.values()
        if not (
            group := _to_unique_column_names(
                list(islice(name_iter, group_width)), taken
            )
        ):
            return


def iter_wide_tables(
    df: DataFrame,
    kept: Sequence[str],
    names_df: DataFrame,
    values_fn: Callable[[Column], Column],
) -> Iterator[DataFrame]:
    """Yield a wide table with one column per name, for any number of names, in groups for `Workspace.save_wide`.

    `values_fn` maps an array of names to a row's array of values. The first group includes all `kept` columns;
    later groups include only the first of them, as the join key.
    """
    for group_idx, name_map in enumerate(iter_column_groups(names_df, kept)):
        values_df = with_columns_evaluated_once(
            df, _cells=values_fn(F.lit(list(name_map)).cast("array<string>"))
        )
        leading_cols = kept[:1] if group_idx else kept
        yield values_df.select(
            *map(named, leading_cols),
            *expand_array(F.col("_cells"), list(name_map.values())),
        )


def expand_array(array: Column, names: Sequence[str]) -> list[Column]:
    """Expand an array into one named column per element."""
    return [F.get(array, index).alias(name) for index, name in enumerate(names)]


def with_sparse_vector(
    df: DataFrame,
    key: Sequence[str],
    entries_df: DataFrame,
    size: int,
    output_col: str,
    scale: Callable[[Column], Column] = named,
) -> DataFrame:
    """Add a sparse vector from `entries_df` (`key`, `index`, `value`), applying `scale` to each row's value array."""
    entry = F.struct(F.col("index").cast("int"), F.col("value").cast("double"))
    size = max(size, 1)
    maps_df = entries_df.groupBy(*key).agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias(output_col)
    )
    joined_df = repartition_by_key(df, *key).join(maps_df, list(key), "left")
    scaled_map = F.map_from_arrays(
        F.map_keys(named(output_col)), scale(F.map_values(named(output_col)))
    )
    return with_vector(
        joined_df,
        output_col,
        sparse_vector_via_arrow(F.coalesce(scaled_map, F.create_map()), size),
        size,
    )
