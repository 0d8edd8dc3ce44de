"""Expressions on date lists and date maps.

A date list is an ascending array of distinct dates. A date map has one date list per key and is
sorted by key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    create_map,
    date_add,
    datediff,
    flatten,
    get,
    map_entries,
    map_from_entries,
    map_values,
    map_zip_with,
    sort_array,
    struct,
    transform,
    zip_with,
)

from factfold.functions.dates import date_to_int


def empty_datemap() -> Column:
    """Return an empty date map."""
    return create_map().cast("map<string,array<date>>")


def union_datelists(left: Column, right: Column) -> Column:
    """Return the sorted union of two date lists, treating null as empty."""
    return sort_array(array_union(coalesce(left, array()), coalesce(right, array())))


def union_datemaps(left: Column, right: Column) -> Column:
    """Merge two date maps, taking the union of the dates for each key."""
    merged = map_zip_with(left, right, lambda _, old, new: union_datelists(old, new))
    return map_from_entries(sort_array(map_entries(merged)))


def datemap_dates(datemap: Column) -> Column:
    """Flatten a date map into a single date list across all keys."""
    return sort_array(array_distinct(flatten(map_values(datemap))))


def datemap_entries(datemap: Column, key_name: str) -> Column:
    """Convert the map to ``array<struct<key_name, dates>>``, since maps are not comparable."""
    entries = sort_array(map_entries(datemap))
    return entries.cast(f"array<struct<{key_name}:string,dates:array<date>>>")


def dates_to_ints(dates: Column) -> Column:
    """Convert each date to a YYYYMMDD integer."""
    return transform(dates, date_to_int)


def date_runs(dates: Column) -> Column:
    """Return the maximal runs of consecutive dates as ``array<struct<start, days>>``."""

    def find_run_boundaries(offset: int) -> Column:
        return F.filter(
            dates,
            lambda day, i: ~get(dates, i + offset).eqNullSafe(date_add(day, offset)),
        )

    return zip_with(
        find_run_boundaries(-1),
        find_run_boundaries(1),
        lambda start, end: struct(
            start.alias("start"), (datediff(end, start) + 1).alias("days")
        ),
    )
