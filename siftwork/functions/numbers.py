"""Numeric parsing and cleaning. Throughout the library, missing numbers are represented as null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from siftwork.functions.columns import ColumnOrName, named

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def finite(column: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = named(column).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def parse_integer(column: ColumnOrName, dtype: DataType | str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as `dtype`; null on overflow or for any other string."""
    text = named(column)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def parse_number(column: ColumnOrName) -> Column:
    """Parse a finite decimal number; null for any other string, including `NaN` and `1d`, which a cast accepts."""
    text = named(column)
    return F.when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide `numerator` by `denominator`, returning 0 if the denominator is zero."""
    return F.when(denominator != 0, numerator / denominator).otherwise(0.0)


def log_or_zero(column: ColumnOrName) -> Column:
    """Return the natural logarithm for positive values and 0 otherwise."""
    value = named(column)
    return F.when(value > 0, F.log(value)).otherwise(0.0)
