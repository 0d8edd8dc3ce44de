"""Results are unchanged when tasks fail mid-partition and retry with a different row order."""

from collections import Counter

import pyarrow as pa
from pyspark import TaskContext

from factfold.llm.jaccard_join import find_near_duplicates
from factfold.llm.substring_dedup import remove_repeated_substrings
from tests.llm import test_jaccard_join, test_substring_dedup
from tests.llm.corpora import create_documents_df
from tests.support import plain


def test_deduplication_is_correct_after_task_retries(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, 10)
                raise OSError("the executor is gone")
            yield batch.take(pa.array(reversed(range(len(batch)))))

    rows = test_substring_dedup.corpus()
    documents_df = create_documents_df(spark, rows, partitions=2)
    flaky_df = documents_df.mapInArrow(fail_first_attempt, documents_df.schema)

    cleaned_rows = remove_repeated_substrings(flaky_df).drop("row_hash").collect()
    assert Counter(
        map(plain, cleaned_rows)
    ) == test_substring_dedup.brute_force_substring_dedup(rows)
    groups = find_near_duplicates(flaky_df).drop("kept", "row_hash").collect()
    assert Counter(map(plain, groups)) == test_jaccard_join.brute_force_jaccard_dedup(
        rows
    )
