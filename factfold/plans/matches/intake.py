"""CSV file ingestion. Every record is either loaded or quarantined with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, xxhash64
from pyspark.sql.types import StructType

from factfold.operators.dedup import dedup_keep_first
from factfold.operators.joins import broadcast_enrich
from factfold.operators.merge import delete_matching
from factfold.operators.records import (
    UNSOUND_QUOTING,
    WRONG_WIDTH,
    infer_schemas,
    parse_records,
)
from factfold.plans.matches.facts import BUCKETS
from factfold.runtime.files import OwnFolder
from factfold.runtime.workspace import (
    cached,
    intermediate_steps,
    materialize,
    new_scratch_path,
)
from factfold.sources.bucketed import BucketedTable
from factfold.sources.csv import read_csv, read_lines, write_csv, write_files
from factfold.sources.inputs import INPUT_SCHEMAS, read_input
from factfold.sources.tables import Table, TableSpec

_LINE_SCHEMA = "file_name string, line_no int, line_text string"
_LINE_KEY = ["file_name", "line_no"]
_DETAILS = "match_details"
_MATCHES = "played_matches"

PERFORMANCE = TableSpec("player_performance", INPUT_SCHEMAS[_DETAILS])
PERFORMANCE_QUARANTINE = TableSpec(
    "player_performance_quarantine", f"{_LINE_SCHEMA}, reason string"
)
# These tables are appended to on every load. Their keys include a hash of the line text, so
# re-ingesting a file is idempotent and a new file that reuses a name is not treated as a duplicate.
MATCH_LINES_QUARANTINE = TableSpec(
    "match_lines_quarantine",
    f"{_LINE_SCHEMA}, reason string, line_hash bigint",
    (*_LINE_KEY, "line_hash"),
)
INGESTED_DETAILS = TableSpec(
    "delivered_match_details",
    f"{INPUT_SCHEMAS[_DETAILS]}, file_name string, line_no int, line_hash bigint",
    key=MATCH_LINES_QUARANTINE.key,
)


def load_performance(lines: DataFrame, location: str) -> Table:
    """Parse numbered CSV lines and overwrite the performance table and its quarantine table."""
    spark = lines.sparkSession
    performance = Table(spark, location, PERFORMANCE).create()
    quarantine = Table(spark, location, PERFORMANCE_QUARANTINE).create()
    with cached(
        parse_records(lines, PERFORMANCE.columns, required="match_id")
    ) as records:
        quarantine.replace(records.filter(col("reason").isNotNull()).hint("rebalance"))
        performance.replace(records.filter(col("reason").isNull()))
    return performance


def append_matches(
    lines: DataFrame, matches_table: BucketedTable, location: str
) -> None:
    """Parse ``file_name, line_no, line_text`` rows and append the first valid record per new match.

    Idempotent: reloading the same lines adds no rows to the table or the quarantine.
    """
    with cached(
        parse_records(lines, INPUT_SCHEMAS[_MATCHES], required="match_id")
    ) as records:
        _append_lines(
            records.filter(col("reason").isNotNull()), location, MATCH_LINES_QUARANTINE
        )
        matches_table.append(_get_new_matches(records, matches_table))


def take_in_csv_folder(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Ingest a folder of CSV files into the match tables and return the outcome of each data line.

    A file's header must exactly match the columns of match details or played matches, which
    determines its ``target`` table. Lines with an ``outcome`` of 'bad_header', 'bad_shape',
    'no_key' or 'bad_value' are quarantined. A match that already exists or appeared on an earlier
    line is 'known'. All other lines are 'loaded'. Re-ingesting the same files adds no rows.
    """
    matches_table = BucketedTable(spark, location, _MATCHES, "match_id", BUCKETS)
    reason = col("reason")
    with intermediate_steps(spark) as materialize_step:
        lines = _add_target_column(materialize_step(read_lines(spark, folder)))
        detail_records, match_records = (
            materialize_step(
                parse_records(
                    lines.filter(lines.target == name), INPUT_SCHEMAS[name], "match_id"
                )
            )
            for name in (_DETAILS, _MATCHES)
        )
        new_matches = materialize_step(_get_new_matches(match_records, matches_table))
        new_match_flags = new_matches.select(*_LINE_KEY, lit(True).alias("is_new"))
        bad_header_lines = lines.filter(isnull("target")).withColumn(
            "reason", lit("unknown header")
        )
        records = (
            detail_records.withColumn("is_new", lit(True))
            .unionByName(
                match_records.join(new_match_flags, _LINE_KEY, "left"),
                allowMissingColumns=True,
            )
            .unionByName(bad_header_lines, allowMissingColumns=True)
        )
        _append_lines(
            records.filter(reason.isNotNull()), location, MATCH_LINES_QUARANTINE
        )
        _append_lines(
            detail_records.filter(reason.isNull()), location, INGESTED_DETAILS
        )
        matches_table.append(new_matches.drop(*_LINE_KEY))

        outcome = (
            when(isnull("target"), "bad_header")
            .when(reason.isin(UNSOUND_QUOTING, WRONG_WIDTH), "bad_shape")
            .when(isnull("match_id"), "no_key")
            .when(reason.isNotNull(), "bad_value")
            .when(col("is_new"), "loaded")
            .otherwise("known")
        )
        match_id = when(reason.isNull(), col("match_id")).alias("match_id")
        return materialize(
            records.select(*_LINE_KEY, "target", outcome.alias("outcome"), match_id)
        )


def _add_target_column(lines: DataFrame) -> DataFrame:
    """Drop header lines and add the ``target`` table inferred from each file's header."""
    target = lit(None)
    for name in (_DETAILS, _MATCHES):
        expected_header = ",".join(StructType.fromDDL(INPUT_SCHEMAS[name]).names)
        target = when(col("line_text") == expected_header, name).otherwise(target)
    headers = lines.filter(col("line_no") == 1).groupBy("file_name")
    targets = headers.agg(F.max(target).alias("target"), count("*").alias("files"))
    if duplicate := targets.filter(col("files") > 1).first():
        raise ValueError(f"several delivered files are named {duplicate.file_name!r}")
    data_lines = lines.filter(col("line_no") > 1)
    return broadcast_enrich(data_lines, targets.drop("files"), "file_name", "left")


def _get_new_matches(records: DataFrame, matches_table: BucketedTable) -> DataFrame:
    """Return the first valid record, with file and line, for each match not yet in the table."""
    columns = StructType.fromDDL(INPUT_SCHEMAS[_MATCHES]).names
    valid_df = records.filter(col("reason").isNull()).select(*columns, *_LINE_KEY)
    deduped_df = dedup_keep_first(valid_df, ["match_id"], _LINE_KEY)
    return (
        delete_matching(deduped_df, matches_table.read(), ["match_id"])
        if matches_table.exists()
        else deduped_df
    )


def _append_lines(records: DataFrame, location: str, spec: TableSpec) -> None:
    table = Table(records.sparkSession, location, spec).create()
    table.append(records.withColumn("line_hash", xxhash64("line_text")))


def _get_or_create_matches_table(
    spark: SparkSession, data_dir: str, location: str, buckets: int
) -> BucketedTable:
    matches_table = BucketedTable(spark, location, _MATCHES, "match_id", buckets)
    if not matches_table.exists():
        matches_table.replace(read_input(spark, data_dir, _MATCHES))
    return matches_table


def _read_feed_lines(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    lines = read_input(spark, data_dir, "match_csv_lines")
    return lines.filter((col("feed") == feed) & (col("line_no") > 1)).drop("feed")


def player_performance_csv_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Land the raw match details as CSV files and load the typed performance table.

    Each raw record is written unchanged to one field, alongside its file name and line number.
    """
    location = location or new_scratch_path(spark)
    with OwnFolder(spark, location, "landed") as landing_dir:
        write_csv(
            _read_feed_lines(spark, data_dir, "match_details"), landing_dir, "escaped"
        )
        return load_performance(
            read_csv(spark, landing_dir, _LINE_SCHEMA, "escaped"), location
        ).read()


def matches_csv_append(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Append new matches to the bucketed match table, seeding it from the input if missing."""
    location = location or new_scratch_path(spark)
    matches_table = _get_or_create_matches_table(spark, data_dir, location, buckets)
    append_matches(
        _read_feed_lines(spark, data_dir, "matches"), matches_table, location
    )
    return matches_table.read()


def match_csv_folder_intake(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Write the source files to a landing folder, ingest them and return each line's outcome."""
    location = location or new_scratch_path(spark)
    _get_or_create_matches_table(spark, data_dir, location, buckets)
    with OwnFolder(spark, location, "landed") as landing_dir:
        write_files(read_input(spark, data_dir, "match_csv_lines"), landing_dir)
        return take_in_csv_folder(spark, landing_dir, location)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's column types from all of its lines to reveal schema drift."""
    return infer_schemas(read_input(spark, data_dir, "match_csv_lines"))
