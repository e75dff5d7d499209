"""Encoders that convert categorical and numeric columns into model features."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName, named
from siftwork.functions.numbers import finite, parse_number
from siftwork.functions.vectors import sparse_vector_via_json, with_vector
from siftwork.operators.joins import join_lookup, join_lookups
from siftwork.operators.ordering import with_row_number
from siftwork.operators.reshaping import (
    unpivot_text,
    iter_wide_tables,
    with_sparse_vector,
)
from siftwork.sources.workspace import checkpoint

OTHER_LEVEL = "others"
MAX_ONE_HOT_LEVELS = 15


def _distinct_levels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_text(rows, columns).where(F.col("value").isNotNull()).distinct()


def collapse_levels(column: ColumnOrName, allowed_levels: Sequence[str]) -> Column:
    """Replace any value not in `allowed_levels`, including null, with 'others'."""
    return F.when(named(column).isin(*allowed_levels), named(column)).otherwise(
        OTHER_LEVEL
    )


def active_one_hot_names(columns: Sequence[str]) -> Column:
    """Return the sorted `<column>_<level>` names of a row's active indicators, as a sparse one-hot encoding."""
    names = [
        F.concat(F.lit(f"{column}_"), named(column).cast("string"))
        for column in columns
    ]
    return F.sort_array(F.array_compact(F.array(*names)))


def choose_encoding(n_levels: Column, is_numeric: Column) -> Column:
    """Return 'drop' for a constant column, 'number' if numeric, 'flags' if low-cardinality, and otherwise 'codes'."""
    return (
        F.when(n_levels == 1, "drop")
        .when(is_numeric, "number")
        .when(n_levels <= MAX_ONE_HOT_LEVELS, "flags")
        .otherwise("codes")
    )


def with_encoded_fields(
    rows: DataFrame,
    key: str,
    fields_df: DataFrame,
    encodings_df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add a sparse feature vector built from the long-format `fields_df` (`key`, `column_name`, `value`).

    The `route` in `encodings_df` selects each field's encoding: 'number' is parsed, 'flags' is one-hot encoded, and
    'codes' is ordinal encoded from 1. Missing fields are 0 and fields with any other route are skipped. Fields are
    never pivoted into columns, so there can be any number of them.
    """
    route, value = F.col("route"), F.col("value")
    levels_df = join_lookup(
        fields_df.select("column_name", "value").dropna().distinct(),
        encodings_df,
        ["column_name"],
        "inner",
    )
    encoded_df = with_row_number(
        levels_df.where(route.isin("number", "flags", "codes")),
        ["value"],
        ["column_name"],
        "code",
    )
    encoded_value = (
        F.when(route == "number", parse_number(value))
        .when(route == "flags", 1)
        .otherwise(F.col("code"))
    )
    feature_key = F.struct(
        "column_name", F.when(route == "flags", value).alias("level")
    )
    encoded_df = checkpoint(
        encoded_df.select(
            "column_name",
            "value",
            encoded_value.alias("number"),
            feature_key.alias("slot"),
        )
    )
    feature_index_df = checkpoint(
        with_row_number(
            encoded_df.select("slot").distinct(), ["slot"], into="index", start=0
        )
    )
    lookup_df = checkpoint(
        join_lookup(
            encoded_df.dropna(subset="number"), feature_index_df, ["slot"], "inner"
        ).drop("slot")
    )
    entries_df = join_lookup(
        fields_df, lookup_df, ["column_name", "value"], "inner"
    ).withColumn("value", F.col("number"))
    return with_sparse_vector(
        rows, [key], entries_df, feature_index_df.count(), output_col
    )


def _with_codes(
    rows: DataFrame,
    lookup_df: DataFrame,
    columns: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    join_keys = {
        f"_level_{name}": named(column).cast("string")
        for column, name in zip(columns, output_cols, strict=True)
    }
    lookups = [
        (
            lookup_df.where(F.col("column_name") == column)
            .select("value", "code")
            .toDF(join_key, name),
            [join_key],
        )
        for column, name, join_key in zip(columns, output_cols, join_keys)
    ]
    return join_lookups(rows.withColumns(join_keys), lookups, parts_of=lookup_df).drop(
        *join_keys
    )


class LevelOneHotEncoder:
    """One-hot encoder that maps null and unseen values to all zeros. The lookup table stays distributed."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self.columns = list(columns)
        self.table = checkpoint(
            with_row_number(
                _distinct_levels(rows, columns),
                ["column_name", "value"],
                into="code",
                start=0,
            )
        )
        self.count = self.table.count()

    def names(self) -> DataFrame:
        """Return the feature names, `<column>_<level>`, ordered by vector index."""
        return self.table.orderBy("code").select(
            F.concat_ws("_", "column_name", "value").alias("name")
        )

    def with_vector(self, rows: DataFrame, output_col: str = "levels") -> DataFrame:
        """Add the one-hot encoding of all fitted columns as a single sparse vector."""
        code_cols = [f"_code_{index}" for index in range(len(self.columns))]
        size = max(self.count, 1)
        active_indices = F.array_compact(F.array(*code_cols))
        entries = F.map_from_entries(
            F.transform(
                F.sort_array(active_indices), lambda code: F.struct(code, F.lit(1.0))
            )
        )
        encoded_df = _with_codes(rows, self.table, self.columns, code_cols)
        return with_vector(
            encoded_df, output_col, sparse_vector_via_json(entries, size), size
        ).drop(*code_cols)

    def wide(self, rows: DataFrame, kept: Sequence[str]) -> Iterator[DataFrame]:
        """Return the `kept` columns and a 0/1 indicator column per level, using `iter_wide_tables`."""

        def build_indicators(names: Column) -> Column:
            return F.transform(
                names, lambda name: F.array_contains("_hot", name).cast("int")
            )

        return iter_wide_tables(
            rows.withColumn("_hot", active_one_hot_names(self.columns)),
            kept,
            self.names(),
            build_indicators,
        )


class OrdinalEncoder:
    """Indexes each column's distinct values from 0 in code point order. The lookup table stays distributed."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self.columns = list(columns)
        self.table = checkpoint(
            with_row_number(
                _distinct_levels(rows, columns),
                ["value"],
                ["column_name"],
                "code",
                start=0,
            )
        )

    def apply(self, rows: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add each fitted column's code as the matching output column. Null and unseen values encode to null."""
        return _with_codes(rows, self.table, self.columns, output_cols)

    def apply_binary(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Binary-encode the fitted columns and return the DataFrame and the names of the added bit columns.

        Codes start at 1, with 0 reserved for null and unseen values.
        """
        cardinalities = dict(self.table.groupBy("column_name").count().collect())
        code_cols = [f"_code_{index}" for index in range(len(self.columns))]
        bit_cols = {
            f"{column}_bit_{bit}": F.getbit(
                F.coalesce(F.col(code_col) + 1, F.lit(0)), F.lit(bit)
            ).cast("int")
            for column, code_col in zip(self.columns, code_cols)
            for bit in reversed(range(cardinalities.get(column, 1).bit_length()))
        }
        return self.apply(rows, code_cols).withColumns(bit_cols).drop(*code_cols), list(
            bit_cols
        )


@dataclass(frozen=True)
class Scaler:
    """Standardises columns by mean and population standard deviation. Missing values are mean-imputed (z-score 0)."""

    moments: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> "Scaler":
        moments = [
            F.struct(F.avg(value), F.stddev_pop(value))
            for value in map(finite, columns)
        ]
        return cls(dict(zip(columns, map(tuple, rows.agg(*moments).collect()[0]))))

    def scaled(self) -> Column:
        """Return the z-scores as an array. A standard deviation of 0 is treated as 1."""
        z_scores = [
            (
                F.lit(0.0)
                if mean is None
                else F.coalesce((finite(column) - mean) / (stddev or 1.0), F.lit(0.0))
            )
            for column, (mean, stddev) in self.moments.items()
        ]
        return F.array(*z_scores)

    def missing_flags(self) -> Column:
        """Return an indicator array with 1 for each missing value."""
        return F.array(
            *[finite(column).isNull().cast("int") for column in self.moments]
        )
