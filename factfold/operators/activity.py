"""Date lists: one array of activity dates per key.

Each task deduplicates its events by date before the shuffle, and list size is bounded by the date
range, so the cost of a key depends on its number of active days rather than its event volume.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    get,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import MapType, StringType

from factfold.functions.aggregates import sorted_list, sorted_set
from factfold.functions.datelists import (
    datemap_dates,
    dates_to_ints,
    union_datelists,
    union_datemaps,
)
from factfold.functions.json_dates import parse_datelist
from factfold.functions.nulls import all_not_null
from factfold.operators.merge import upsert_with_combiners, insert_ignore


def build_activity_datelist(
    events: DataFrame, keys: Sequence[str], day: Column, name: str = "dates"
) -> DataFrame:
    """Collect each key's distinct dates, ascending. Events with a null key or day are skipped."""
    return (
        events.filter(all_not_null(*keys, day))
        .groupBy(*keys)
        .agg(sorted_set(day).alias(name))
    )


def build_activity_datemap(
    events: DataFrame, keys: Sequence[str], subkey: str, day: Column, name: str
) -> DataFrame:
    """Build a map from ``subkey`` value to date list for each key."""
    datelists = build_activity_datelist(events, [*keys, subkey], day)
    datemap = map_from_entries(sorted_list(struct(subkey, "dates")))
    return datelists.groupBy(*keys).agg(datemap.alias(name))


def cumulate_datelist(
    state: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a batch, taking the union of stored and new values for each date list or date map.

    Batches may be split, reordered and replayed.
    """
    combiners = {
        field.name: (
            union_datemaps if isinstance(field.dataType, MapType) else union_datelists
        )
        for field in batch.drop(*keys).schema
    }
    return upsert_with_combiners(state, batch, keys, combiners)


def cumulate_datemap(
    state: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    on_conflict: Literal["merge", "ignore"] = "merge",
) -> DataFrame:
    """Load new date maps. On a key conflict, 'merge' unions both; 'ignore' keeps the stored map."""
    if on_conflict == "merge":
        return cumulate_datelist(state, batch, keys)
    if on_conflict == "ignore":
        return insert_ignore(state.select(*batch.columns), batch, keys)
    raise ValueError(f"on_conflict must be 'merge' or 'ignore', not {on_conflict!r}")


def datelist_int(df: DataFrame, column: str) -> DataFrame:
    """Set ``datelist_int`` to the column's distinct dates as ascending YYYYMMDD integers.

    The column is a date array, a date map or the JSON text of either. The result is never null.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, StringType):
        dates = parse_datelist(col(column))
    elif isinstance(data_type, MapType):
        dates = datemap_dates(col(column))
    else:
        dates = sort_array(array_distinct(array_compact(column)))
    return df.withColumn("datelist_int", coalesce(dates_to_ints(dates), array()))


def active_days(
    df: DataFrame, keys: Sequence[str], dates_col: str = "dates"
) -> DataFrame:
    """Explode date lists to a row per ``activity_date``, adding ``previous_date, next_date``."""
    exploded = df.select(
        *keys, dates_col, posexplode(dates_col).alias("_index", "activity_date")
    )
    return exploded.select(
        *keys,
        "activity_date",
        get(dates_col, col("_index") - 1).alias("previous_date"),
        get(dates_col, col("_index") + 1).alias("next_date"),
    )
