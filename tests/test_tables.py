"""Tests for table constraints, failed loads, partitions, merges and scratch storage."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, raise_error, rand, when

from factfold.operators import joins
from factfold.operators.merge import delete_matching, insert_ignore, upsert
from factfold.operators.quality import ConstraintError
from factfold.runtime import files
from factfold.runtime.workspace import materialize, get_scratch_root
from factfold.sources.bucketed import BucketedTable
from factfold.sources.tables import Table, TableSpec
from tests.support import physical_plan, collect_sorted_rows, count_shuffle_rows

COLUMNS = "id int, year int NOT NULL, colour string"
UNPARTITIONED_SPEC = TableSpec(
    "plain", COLUMNS, key=("id",), labels={"colour": ("red", "blue")}
)
YEAR_PARTITIONED_SPEC = TableSpec("by_year", COLUMNS, partition_by="year")


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS given(id, year, colour)"
    )


def inject_failure(df):
    return df.withColumn(
        "colour", when(rand() >= 0, raise_error("lost")).otherwise("red")
    )


@pytest.mark.parametrize(
    ("values", "rule"),
    [
        ("(NULL, 2020, 'red')", "null_key"),
        ("(2, 2020, 'red'), (2, 2021, NULL)", "duplicate_key"),
        ("(2, NULL, 'red')", "null_value"),
        ("(2, 2020, 'Red')", "bad_label"),
    ],
)
def test_load_violating_constraint_is_not_published(
    spark, location, rows, values, rule
):
    table = Table(spark, location, UNPARTITIONED_SPEC).create()
    table.replace(rows("(1, 2020, NULL)"))
    with pytest.raises(ConstraintError, match=rule):
        table.replace(rows(values))
    assert collect_sorted_rows(table.read()) == [(1, 2020, None)]


def test_failed_write_leaves_rows_and_progress_unchanged(spark, location, rows):
    table = Table(spark, location, UNPARTITIONED_SPEC).create()
    table.replace(rows("(1, 2020, 'red')"), progress={"load": 1})
    with pytest.raises(PySparkException, match="lost"):
        table.replace(inject_failure(table.read()), progress={"load": 2})

    reopened_table = Table(spark, location, UNPARTITIONED_SPEC)
    assert collect_sorted_rows(reopened_table.read()) == [(1, 2020, "red")]
    assert reopened_table.progress() == {"load": 1}


def test_read_returns_snapshot_and_superseded_folders_are_listed(spark, location, rows):
    table = Table(spark, location, UNPARTITIONED_SPEC).create()
    table.replace(rows("(1, 2020, 'red')"))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("colour", lit("blue")))

    assert collect_sorted_rows(snapshot_df) == [(1, 2020, "red")]
    assert collect_sorted_rows(table.read()) == [(1, 2020, "blue")]
    [unused_dir] = table.unused_folders()
    assert all(unused_dir in file for file in snapshot_df.inputFiles())


def test_run_deletes_only_its_own_superseded_loads(
    spark, location, rows, start_new_run
):
    Table(spark, location, UNPARTITIONED_SPEC).create().replace(
        rows("(0, 2020, 'red')")
    )
    start_new_run()
    table = Table(spark, location, UNPARTITIONED_SPEC)
    [previous_run_dir] = Path(table.path).glob("load=*")
    for key in range(1, 5):
        table.replace(rows(f"({key}, 2020, 'red')"))
    assert str(previous_run_dir) in table.unused_folders()
    assert len(table.unused_folders()) == 2


def test_create_preserves_rows_unless_replace_is_set(spark, location, rows):
    table = Table(spark, location, UNPARTITIONED_SPEC)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create().append(rows("(1, 2020, 'red')"))
    assert table.create().read().count() == 1
    assert table.create(replace=True).read().count() == 0


def test_partitions_are_overwritten_and_read_independently(spark, location, rows):
    table = Table(spark, location, YEAR_PARTITIONED_SPEC).create()
    table.replace(rows("(1, 2019, 'red'), (2, 2020, 'red'), (3, 2021, 'red')"))
    table.replace(rows("(4, 2021, 'blue')"), [2020, 2021])

    assert collect_sorted_rows(table.read()) == [(1, 2019, "red"), (4, 2021, "blue")]
    assert collect_sorted_rows(table.read([2019])) == [(1, 2019, "red")]
    assert "PartitionFilters: [isnotnull(year" in physical_plan(
        table.read().filter("year = 2019")
    )
    with pytest.raises(ValueError, match="2019"):
        table.replace(rows("(5, 2019, 'red')"), [2021])


@pytest.mark.parametrize(("most_keys", "is_spared"), [(2, True), (1, False)])
def test_merge_shuffles_unmatched_rows_only_if_batch_exceeds_broadcast_limit(
    spark, location, rows, as_on_large_data, monkeypatch, most_keys, is_spared
):
    table = Table(spark, location, UNPARTITIONED_SPEC).create()
    table.replace(
        spark.range(5_000).selectExpr("id", "2020 AS year", "'red' AS colour")
    )
    original_write = table._write
    shuffle_row_counts = []

    def write_spy(df, *args, **kwargs):
        shuffle_row_counts.append(count_shuffle_rows(df))
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(table, "_write", write_spy)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", most_keys)
    batch_df = rows("(7L, 2021, 'blue'), (-1L, 2021, 'blue')")
    table.merge(
        batch_df,
        lambda target_df, source_df: upsert(target_df, source_df, ["id"], "year"),
    )

    assert (max(shuffle_row_counts) <= 3) == is_spared
    assert table.read().count() == 5_001
    assert collect_sorted_rows(
        table.read().filter("year = 2021")
    ) == collect_sorted_rows(batch_df)


@pytest.mark.parametrize("partitions", [None, [2021, 2022]])
def test_merge_does_not_rewrite_unaffected_partitions(
    spark, location, rows, either_merge, partitions
):
    table = Table(spark, location, YEAR_PARTITIONED_SPEC).create()
    table.replace(rows("(1, 2020, 'red'), (2, 2021, 'red'), (3, 2021, 'red')"))
    original_files = table.read([2020]).inputFiles()
    batch_df = rows("(3, 2021, 'blue'), (4, 2022, 'blue')")
    table.merge(
        batch_df, partial(upsert, keys=["id"]), on=["id"], partitions=partitions
    )

    assert collect_sorted_rows(table.read()) == [
        (1, 2020, "red"),
        (2, 2021, "red"),
        *collect_sorted_rows(batch_df),
    ]
    assert table.read([2020]).inputFiles() == original_files


def test_merge_duplicating_existing_key_is_not_published(
    spark, location, rows, either_merge
):
    table = Table(spark, location, UNPARTITIONED_SPEC).create()
    table.replace(rows("(1, 2020, 'red'), (2, 2020, 'red')"))
    with pytest.raises(ConstraintError, match="duplicate_key"):
        table.merge(
            rows("(2, 2021, 'red')"),
            lambda target_df, source_df: target_df.union(source_df),
        )
    assert table.read().count() == 2


def test_added_column_uses_default_for_existing_rows(spark, location, rows):
    Table(spark, location, UNPARTITIONED_SPEC).create().replace(
        rows("(1, 2020, 'red')")
    )
    evolved_spec = TableSpec(
        "plain", f"{COLUMNS}, tags array<int> NOT NULL", defaults={"tags": "array()"}
    )
    assert collect_sorted_rows(Table(spark, location, evolved_spec).read()) == [
        (1, 2020, "red", ())
    ]


def test_insert_ignore_upsert_and_delete(rows):
    target_df = rows("(1, 2020, 'red'), (2, 2021, 'red')")
    source_df = rows("(2, 2019, 'blue'), (3, 2019, 'blue')")

    def collect_colours(df) -> dict:
        return {key: colour for key, _, colour in collect_sorted_rows(df)}

    assert collect_colours(insert_ignore(target_df, source_df, ["id"])) == {
        1: "red",
        2: "red",
        3: "blue",
    }
    assert insert_ignore(target_df, source_df.union(source_df), ["id"]).count() == 3
    assert collect_colours(upsert(target_df, source_df, ["id"])) == {
        1: "red",
        2: "blue",
        3: "blue",
    }
    assert collect_colours(upsert(target_df, source_df, ["id"], "year")) == {
        1: "red",
        2: "red",
        3: "blue",
    }
    assert collect_colours(delete_matching(target_df, source_df, ["id"])) == {1: "red"}


def test_bucketed_table_is_replaced_only_by_successful_write(spark, location, rows):
    table = BucketedTable(spark, location, "colours", "id", 4)
    table.replace(rows("(1, 2020, 'red')"))
    table.replace(rows("(2, 2020, 'red')"))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(inject_failure(rows("(3, 2020, 'red')")))
    assert collect_sorted_rows(table.read()) == [(2, 2020, "red")]


def test_compaction_preserves_rows_and_removes_small_files(
    spark, location, rows, monkeypatch
):
    table = BucketedTable(spark, location, "colours", "id", 4)
    for year in (2019, 2020, 2020):
        table.append(
            rows(f"(1, {year}, 'red'), (NULL, {year}, 'red'), (2, {year}, NULL)")
        )
    expected = collect_sorted_rows(table.read())
    original_write = table._write
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="changed its rows"
    ):
        patch.setattr(
            table, "_write", lambda df, buckets: original_write(df.distinct(), buckets)
        )
        table.compact()
    assert collect_sorted_rows(table.read()) == expected

    table.compact()
    n_buckets = table.read().select(pmod(F.hash("id"), lit(4))).distinct().count()
    assert len(list(Path(location).rglob("*.parquet"))) == n_buckets
    assert collect_sorted_rows(table.read()) == expected and not table.unused_folders()
    table.append(rows("(3, 2021, 'red')"))
    assert table.read().count() == len(expected) + 1


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_temp_dir_cleanup_preserves_sibling_files(spark, tmp_path):
    files.write_text(spark, str(tmp_path), "kept.txt", "ünï")
    with files.OwnFolder(spark, str(tmp_path)) as temp_dir:
        files.write_text(spark, temp_dir, "gone.txt", "")
    assert not Path(temp_dir).exists()
    assert files.read_text(spark, f"{tmp_path}/kept.txt") == "ünï"
    with pytest.raises(FileExistsError):
        files.write_text(spark, str(tmp_path), "kept.txt", "other")
