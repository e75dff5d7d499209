"""Helpers for safe column naming and for evaluating expensive expressions only once."""

from collections.abc import Callable, Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def named(column: ColumnOrName) -> Column:
    """Resolve a literal column name, which may contain dots, spaces or symbols. A Column is returned as is."""
    return (
        F.col("`" + column.replace("`", "``") + "`")
        if isinstance(column, str)
        else column
    )


def make_unique_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Make data-derived column names unique by appending `__2`, `__3`, etc. Case-insensitive, like Spark."""
    used_names = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidates = chain([name], (f"{name}__{suffix}" for suffix in count(2)))
        unique_names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(unique_names[-1].lower())
    return unique_names


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns (e.g. parsed values) so later filters and projections do not recompute them.

    The optimizer inlines a plain projection into every filter that references it, but never a generator's output.
    """
    passthrough_cols = [named(name) for name in df.columns if name not in columns]
    return df.select(
        *passthrough_cols,
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )
