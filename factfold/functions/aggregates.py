"""Aggregate expressions whose result does not depend on row order."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    collect_set,
    count,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)


@dataclass(frozen=True)
class BandThresholds:
    """Thresholds for bucketing a mean into labelled bands.

    A mean gets the label of the highest threshold it exceeds, or ``otherwise`` if it exceeds none.
    """

    above: Mapping[str, int]
    otherwise: str


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sorted_set(value: Column | str) -> Column:
    """Collect the distinct non-null values in ascending order."""
    return sort_array(collect_set(value))


def sorted_list(value: Column | str) -> Column:
    """Collect the non-null values in ascending order. Structs sort field by field."""
    return sort_array(collect_list(value))


def ordered_list(value: Column, sort_key: Column) -> Column:
    """Collect the values in ascending order of ``sort_key``."""
    return sorted_list(struct(sort_key.alias("order"), value.alias("value")))["value"]


def exact_mean(column: str) -> Column:
    """Return the mean of a decimal column as a double. ``avg`` would round it to a few decimals."""
    return try_divide(F.sum(column).cast("double"), count(column))


def mean_band(column: str, bands: BandThresholds) -> Column:
    """Return the band label for the exact mean, or null if there are no non-null values.

    Compares the sum with ``threshold * count`` to avoid rounding errors from division.
    """
    label = when(count(column) > 0, bands.otherwise)
    for name, threshold in sorted(bands.above.items(), key=lambda band: band[1]):
        label = when(F.sum(column) > count(column) * threshold, name).otherwise(label)
    return label
