"""Results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc

from factfold.operators.ranking import add_row_number
from factfold.operators.skew import HotKeys
from factfold.sources.tables import Table, TableSpec
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_large_data")


@pytest.fixture(scope="module")
def steady(spark):
    return spark.range(3_000, numPartitions=3).withColumn("key", col("id") % 2)


@pytest.fixture(scope="module")
def flaky(steady):
    """Return the rows of `steady`, failing each task's first attempt after partial output."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 100)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")
            yield batch.slice(100)

    return steady.mapInArrow(fail_first_attempt, steady.schema)


def test_load_writes_each_row_exactly_once(spark, location, steady, flaky):
    spec = TableSpec("ids", "id bigint, key bigint", key=("id",), partition_by="key")
    table = Table(spark, location, spec).create()
    table.replace(flaky)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(steady)


def test_row_numbers_have_no_gaps(flaky):
    sums_df = add_row_number(flaky, [desc("id")]).select(col("id") + col("position"))
    assert collect_sorted_rows(sums_df) == [(3_000,)] * 3_000


def test_salting_is_deterministic_across_retries(steady, flaky):
    hot_keys = HotKeys("key", {0: 8})
    assert collect_sorted_rows(hot_keys.split(flaky, "salt")) == collect_sorted_rows(
        hot_keys.split(steady, "salt")
    )
