"""Test that CSV round trips preserve values and ingestion accounts for every input line."""

from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from factfold.plans.matches import analysis, intake, sql
from factfold.plans.matches.facts import PERFORMANCE_METRICS
from factfold.runtime.workspace import new_scratch_path
from factfold.sources.bucketed import BucketedTable
from factfold.sources.csv import read_csv, read_lines, write_csv, write_files
from factfold.sources.tables import Table
from tests.awkward_tables import CSV_FILES, TEXTS
from tests.support import assert_matches_sql, collect_sorted_rows

TRICKY_CHARACTERS = ' \t\r\n",\\#N\x00\N{BYTE ORDER MARK}é🎯'
SHORT_TEXTS = [
    "".join(text) for n in range(4) for text in product(TRICKY_CHARACTERS, repeat=n)
]

tricky_texts = st.none() | st.text(TRICKY_CHARACTERS, max_size=5)


@pytest.mark.parametrize("line_breaks", ["quoted", "escaped"])
@settings(max_examples=4, deadline=None, derandomize=True)
@example(
    [(text, float("-inf"), datetime(2023, 3, 12, 2, 30, 0, 1), text) for text in TEXTS]
)
@example([(text, None, None, text) for text in SHORT_TEXTS])
@example([(None, None, datetime(year, 10, 10), None) for year in (1, 999, 1582, 9999)])
@given(
    st.lists(
        st.tuples(
            tricky_texts,
            st.none() | st.floats(),
            st.none() | st.datetimes(),
            tricky_texts,
        ),
        min_size=40,
    )
)
def test_round_trip_preserves_values(spark, line_breaks, rows):
    original_df = spark.createDataFrame(
        rows, "a string, b double, c timestamp_ntz, d string"
    )
    csv_dir = new_scratch_path(spark)
    write_csv(original_df, csv_dir, line_breaks)
    restored_rows = read_csv(
        spark, csv_dir, original_df.schema.toDDL(), line_breaks
    ).collect()
    assert sorted(map(repr, restored_rows)) == sorted(map(repr, original_df.collect()))


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"name,kills,damage\r\nx,1,2.5\r\n")
    inferred_df = read_csv(spark, str(tmp_path))
    assert inferred_df.dtypes == [
        ("name", "string"),
        ("kills", "int"),
        ("damage", "double"),
    ]


def test_schema_inference_narrows_bigints_and_makes_timestamps_timezone_aware(
    spark, typical
):
    columns = analysis.csv_inferred_types(spark, typical).collect()
    type_changes = {
        row[1:] for row in columns if row.declared_type != row.inferred_type
    }
    count_columns = [
        f"player_total_{name}" for name in ("kills", "headshots", "assists", "deaths")
    ]
    assert len(columns) == 21
    narrowed_types = {
        (name, "bigint", "int") for name in [*count_columns, "medal_count"]
    }
    assert type_changes == narrowed_types | {
        ("completion_date", "timestamp_ntz", "timestamp")
    }


def test_empty_columns_are_inferred_as_strings(spark, empty):
    inferred_df = analysis.csv_inferred_types(spark, empty).select("inferred_type")
    assert set(collect_sorted_rows(inferred_df)) == {("string",)}


def test_schema_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'kills,rank,name\r\n7,high,"x, y"\r\n')
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), "name string, kills int")
    ) == [("x, y", 7)]
    with pytest.raises(AnalysisException, match="deaths"):
        read_csv(spark, str(tmp_path), "name string, deaths int")


@pytest.mark.parametrize("content", ["name,kills\nx,many\n", "kills,name\n1,2\n"])
def test_malformed_value_or_mismatched_header_raises(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text("name,kills\n3,4\n")
    (tmp_path / "b.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "name string, kills int").collect()


def test_single_line_mode_splits_files_and_rejects_multiline_records(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    (tmp_path / "a.csv").write_text("name,kills\n" + "x,1\n" * 300)
    df = read_csv(spark, str(tmp_path), "name string, kills int", "none")
    assert df.rdd.getNumPartitions() > 5 and collect_sorted_rows(df) == [("x", 1)] * 300
    (tmp_path / "a.csv").write_text('kills,name\n1,"x\ny"\n')
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "name string, kills int", "none").collect()


def test_lines_are_numbered_per_file_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 16)
    records = ["head", "head", "", *(f"line {i}" for i in range(8))]
    line_endings = {"a.csv": "\n", "b +é.csv": "\r\n", "100%.csv": "\r"}
    for name, line_ending in line_endings.items():
        (tmp_path / name).write_bytes(line_ending.join(records).encode("utf-8-sig"))
    expected = [
        (name, *numbered_line)
        for name in line_endings
        for numbered_line in enumerate(records, 1)
    ]
    assert sorted(collect_sorted_rows(read_lines(spark, str(tmp_path)))) == sorted(
        expected
    )


def test_files_with_special_names_round_trip(spark, location):
    names = ["a.csv", "", "_hidden", ".csv", "..", "x/y:z", "a.gz", "* +%41", "é[1]"]
    lines = [(name, line_no, f"text {line_no}") for name in names for line_no in (2, 1)]
    write_files(
        spark.createDataFrame(lines, ["file_name", "line_no", "line_text"]), location
    )
    assert sorted(collect_sorted_rows(read_lines(spark, location))) == sorted(lines)


def test_folder_ingestion_processes_each_line_exactly_once(
    spark, tmp_path, location, start_new_run
):
    def ingest_files(batch_name: str, **contents: list[str]) -> list[tuple]:
        (tmp_path / batch_name).mkdir(exist_ok=True)
        for name, lines in contents.items():
            (tmp_path / batch_name / name).write_text("\n".join(lines))
        return collect_sorted_rows(
            intake.take_in_csv_folder(spark, str(tmp_path / batch_name), location)
        )

    matches_header = "match_id,playlist_id,mapid,completion_date"
    details_header = ",".join(["match_id", "player_gamertag", *PERFORMANCE_METRICS])
    assert ingest_files(
        "first",
        a=[
            matches_header,
            "m1,,,",
            "m1,later,,",
            "m2,,,never",
            ",,,never",
            'm3,",,',
            "m3",
        ],
        b=[details_header, "m1,x,1,1,1,1,1", "m1,x,1,1,1,1,1"],
        c=[matches_header.upper(), "m4,,,"],
    ) == [
        ("a", 2, "played_matches", "loaded", "m1"),
        ("a", 3, "played_matches", "known", "m1"),
        ("a", 4, "played_matches", "bad_value", None),
        ("a", 5, "played_matches", "no_key", None),
        ("a", 6, "played_matches", "bad_shape", None),
        ("a", 7, "played_matches", "bad_shape", None),
        ("b", 2, "match_details", "loaded", "m1"),
        ("b", 3, "match_details", "loaded", "m1"),
        ("c", 2, None, "bad_header", None),
    ]
    start_new_run()
    ingest_files(
        "first",
        b=[details_header, "m1,x,1,1,1,1,1", "m5,y,2,2,2,2,2"],
        d=[matches_header, "m5,,,"],
    )

    matches_df = BucketedTable(spark, location, "played_matches", "match_id", 16).read()
    assert collect_sorted_rows(matches_df) == [
        ("m1", None, None, None),
        ("m5", None, None, None),
    ]
    assert Table(spark, location, intake.INGESTED_DETAILS).read().count() == 3
    assert Table(spark, location, intake.MATCH_LINES_QUARANTINE).read().count() == 5


def test_folder_ingestion_matches_separate_feed_loads(spark, typical, location):
    outcomes_df = intake.match_csv_folder_intake(spark, typical, location)
    lines_sql = "SELECT file_name, line_no FROM match_csv_lines WHERE line_no > 1"
    assert_matches_sql(outcomes_df.select("file_name", "line_no"), lines_sql, typical)
    matches_df = BucketedTable(spark, location, "played_matches", "match_id", 16).read()
    assert_matches_sql(matches_df, sql.MATCHES_AFTER_INGESTION, typical)
    details_df = Table(spark, location, intake.INGESTED_DETAILS).read()
    details_df = details_df.drop(*intake.INGESTED_DETAILS.key)
    assert_matches_sql(details_df, sql.VALID_PERFORMANCE_RECORDS, typical)
    assert not list(Path(location).glob("landed*"))


def test_every_detail_line_is_loaded_or_quarantined_once(spark, awkward, location):
    for _ in range(2):
        loaded_df = intake.player_performance_csv_load(spark, awkward, location)
    quarantine_df = Table(spark, location, intake.PERFORMANCE_QUARANTINE).read()
    records = CSV_FILES["details-1.csv", "match_details"][1:]
    assert loaded_df.count() + quarantine_df.count() == len(records)

    quarantined_lines = collect_sorted_rows(
        quarantine_df.select("file_name", "line_no", "line_text")
    )
    assert all(
        (name, text) == ("details-1.csv", records[n - 2])
        for name, n, text in quarantined_lines
    )
    reasons = dict(collect_sorted_rows(quarantine_df.select("line_text", "reason")))
    assert reasons[""] == reasons["m6,few,1"] == "wrong number of fields"
    assert reasons['m7,"open,1,1,1,1,1'] == "unsound quoting"
    assert reasons['"",nobody,1,1,1,1,1'] == "missing match_id"
    assert reasons["m9,x,1,1,1e3,1,1"] == "malformed player_total_weapon_damage"


def test_csv_append_is_idempotent(spark, awkward, location):
    for _ in range(2):
        matches_df = intake.matches_csv_append(spark, awkward, location)
    assert_matches_sql(matches_df, sql.MATCHES_AFTER_INGESTION, awkward)
    quarantine_df = Table(spark, location, intake.MATCH_LINES_QUARANTINE).read()
    expected = [
        ("matches-B.csv", line_no, "malformed completion_date")
        for line_no in (3, 4, 5, 6)
    ]
    assert collect_sorted_rows(quarantine_df.drop("line_text", "line_hash")) == expected
