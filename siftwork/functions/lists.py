"""Column expressions for delimited strings and numeric arrays."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwork.functions.columns import ColumnOrName, evaluate_once, named
from siftwork.functions.numbers import parse_number
from siftwork.functions.strings import matches


def split_delimited(column: ColumnOrName, sep: str = ",") -> Column:
    """Split a string on `sep`, keeping empty items. Null input yields an empty array."""
    # A single character, escaped only when necessary, uses the JVM's non-regex fast path for splitting.
    pattern = sep if sep in (" ", ",") else re.escape(sep)
    return F.coalesce(F.split(named(column), pattern), F.array())


def extract_digit_sequences(column: ColumnOrName) -> Column:
    """Extract all maximal sequences of ASCII digits, such as the ids in the list literal `['12', '34']`."""
    return matches(column, "[0-9]+")


def total(numbers: ColumnOrName) -> Column:
    return F.aggregate(named(numbers), F.lit(0.0), lambda acc, x: acc + x)


def mean_of_delimited_numbers(column: ColumnOrName, sep: str = ",") -> Column:
    """Return the mean of the items that parse as finite numbers, or null if there are none."""
    numbers = F.array_compact(
        F.transform(split_delimited(column, sep), lambda item: parse_number(item))
    )
    return evaluate_once(
        numbers, lambda values: F.try_divide(total(values), F.size(values))
    )


def count_segment_items(
    column: ColumnOrName, segment_sep: str, item_sep: str, num_segments: int
) -> Column:
    """Count the items in each of the first `num_segments` segments. A missing segment counts as 0."""
    return evaluate_once(
        split_delimited(column, segment_sep),
        lambda segments: F.array(
            *[
                F.size(split_delimited(F.get(segments, index), item_sep))
                for index in range(num_segments)
            ]
        ),
    )


def argmax(numbers: ColumnOrName) -> Column:
    """Return the zero-based index of the first maximum element."""
    values = named(numbers)
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def zero_array(size: int) -> Column:
    return F.array_repeat(F.lit(0.0), size)


def summed(name: str, size: int) -> Column:
    """Return an aggregate expression for the element-wise sum of a column of arrays of length `size`."""
    return F.expr(
        f"array({', '.join(f'sum(`{name}`[{index}])' for index in range(size))})"
    )


def divide_by_scalar(vector: ColumnOrName, divisor: Column) -> Column:
    """Divide each element by `divisor`, leaving the vector unchanged if the divisor is 0."""
    values = named(vector)
    divisors = F.array_repeat(
        F.when(divisor == 0, 1.0).otherwise(divisor), F.size(values)
    )
    return F.zip_with(values, divisors, lambda x, y: x / y)


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale the vector to unit L2 norm. A zero vector is left unchanged."""
    return divide_by_scalar(
        vector, F.sqrt(total(F.transform(named(vector), lambda x: x * x)))
    )


def take_last(array: ColumnOrName, count: int) -> Column:
    """Return the last `count` elements, or the whole array if it is shorter."""
    return evaluate_once(
        named(array),
        lambda items: F.when(
            F.size(items) > count, F.slice(items, -count, count)
        ).otherwise(items),
    )


def pad_with_zeros(ids: ColumnOrName, length: int, pad_left: bool = True) -> Column:
    """Zero-pad an array of at most `length` ids to exactly `length` elements."""
    values = named(ids)
    padding = F.array_repeat(F.lit(0), length - F.size(values))
    return F.concat(padding, values) if pad_left else F.concat(values, padding)
