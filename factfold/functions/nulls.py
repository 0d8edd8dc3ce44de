"""Null filters that, unlike ``DataFrame.dropna``, are pushed down to the scan."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit


def all_not_null(*columns: Column | str) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(and_, map(isnotnull, columns), lit(True))
