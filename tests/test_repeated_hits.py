"""Hit deduplication counts duplicates exactly, keeps the shuffle small and handles user skew."""

from collections import Counter
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from factfold.plans.web.sql import DISTINCT_HITS
from factfold.plans.web.users import web_events_drop_repeats
from factfold.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    count_shuffle_bytes,
    count_shuffle_rows,
    write_inputs,
)

pytestmark = pytest.mark.usefixtures("as_on_large_data")

# All hits in this module are synthetic.
EARLY = datetime(2023, 1, 1)
LATE = datetime(2023, 1, 2)


def test_dedup_shuffles_fewer_bytes_than_grouping_by_all_columns(spark, typical):
    hits_df = read_input(spark, typical, "web_events")
    baseline_df = hits_df.groupBy(hits_df.drop("received_at").columns).agg(
        F.min("received_at"), count("*")
    )
    assert count_shuffle_bytes(
        web_events_drop_repeats(spark, typical)
    ) < 0.8 * count_shuffle_bytes(baseline_df)


def test_dedup_is_null_safe_and_keeps_earliest_non_null_received_at(spark, tmp_path):
    ids, strings = (None, 1), (None, "", "a", "A")
    hits = list(product(ids, ids, strings, strings, strings, (None, EARLY)))
    rows = [
        (*hit, received_at)
        for hit in hits[1:]
        for received_at in (LATE, None, EARLY, EARLY)
    ]
    rows += [(*hits[0], None)] * 2
    result = collect_sorted_rows(
        web_events_drop_repeats(spark, write_inputs(tmp_path, web_events=rows))
    )
    assert Counter(result) == Counter(
        [(*hits[0], None, 2), *((*h, EARLY, 4) for h in hits[1:])]
    )


@pytest.mark.parametrize("sender", [(1, 2), (None, None)])
def test_duplicate_hits_are_aggregated_before_shuffle(spark, tmp_path, sender):
    rows = [
        (*sender, "b", "h", "/", EARLY, received_at)
        for received_at in (None, LATE, EARLY)
    ] * 10_000
    rows += [(3, 4, "b", "h", "/", EARLY, LATE)] * 2
    data_dir = write_inputs(tmp_path, web_events=rows)
    assert count_shuffle_rows(web_events_drop_repeats(spark, data_dir)) < 10
    assert_matches_sql(
        web_events_drop_repeats(spark, data_dir), DISTINCT_HITS, data_dir
    )


def test_crawler_hits_are_distributed_across_partitions(spark, tmp_path):
    rows = [(1, 2, "b", "h", f"/{page}", EARLY, LATE) for page in range(30_000)]
    result_df = web_events_drop_repeats(spark, write_inputs(tmp_path, web_events=rows))
    rows_per_partition = Counter(
        collect_sorted_rows(result_df.select(spark_partition_id()))
    )
    assert rows_per_partition.total() == len(rows)
    assert max(rows_per_partition.values()) < len(rows) / 4
