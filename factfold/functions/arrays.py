"""Expressions on integer arrays, such as a month of daily values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    coalesce,
    lit,
    try_element_at,
)


def array_sum(values: Column) -> Column:
    """Sum the non-null elements, returning 0 if there are none."""
    zero = lit(0).cast("bigint")
    return aggregate(values, zero, lambda acc, x: acc + coalesce(x, zero))


def array_cumulative_sum(values: Column) -> Column:
    """Return the inclusive running total of the array."""
    return aggregate(
        values,
        array().cast("array<bigint>"),
        lambda acc, x: array_append(
            acc, x + coalesce(try_element_at(acc, lit(-1)), lit(0))
        ),
    )


def array_max_position(values: Column) -> Column:
    """Return the 1-based position of the first occurrence of the maximum element."""
    return array_position(values, array_max(values)).cast("int")
