"""CSV I/O: lossless round trips for typed tables, and raw lines for strict validation."""

from functools import reduce
from typing import Literal
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    try_url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from factfold.operators.joins import broadcast_enrich
from factfold.runtime import files
from factfold.runtime.workspace import run_in_parallel, materialize

# How line breaks within values are encoded. Files are splittable in every mode except 'quoted'.
LineBreaks = Literal["quoted", "escaped", "none"]

_ESCAPES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D")]
# Characters left after form URL encoding that Spark would misinterpret in a file name.
_NAME_ESCAPES = [
    (r"\+", "%20"),
    (r"\*", "%2A"),
    ("^_", "%5F"),
    (r"^\.|\.(?!csv$)", "%2E"),
]
_DIALECT = {
    "header": True,
    "escape": '"',
    # Defaults to NUL, which would drop NUL characters from values that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str, line_breaks: LineBreaks = "quoted") -> None:
    """Write CSV files with headers to a new directory. Rows round-trip through ``read_csv``."""
    if line_breaks == "escaped":
        rows = _replace_in_string_columns(rows, _ESCAPES)
    writer = rows.write.options(
        **_DIALECT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(folder, lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    line_breaks: LineBreaks = "quoted",
) -> DataFrame:
    """Read CSV files with headers, failing on malformed records.

    Columns in the DDL ``schema`` are matched by name, so files may have extra columns and any
    column order. Without a schema, an extra pass infers all column types. An unquoted empty field
    is read as null and a quoted empty field as the empty string.
    """
    # Spark reads "" as null unless nullValue is overridden, so use a sentinel that never occurs.
    reader = spark.read.options(
        **_DIALECT, nullValue=uuid4().hex, mode="FAILFAST", enforceSchema=False
    ).option("multiLine", line_breaks == "quoted")
    if schema is None:
        df = reader.csv(path, inferSchema=True)
    else:
        declared_fields = {field.name: field for field in StructType.fromDDL(schema)}
        file_fields = [
            declared_fields.get(field.name, field) for field in reader.csv(path).schema
        ]
        df = reader.csv(path, StructType(file_fields)).select(*declared_fields)
    if line_breaks == "escaped":
        return _replace_in_string_columns(
            df, [(escaped, raw) for raw, escaped in reversed(_ESCAPES)]
        )
    return df


def _replace_in_string_columns(
    rows: DataFrame, replacements: list[tuple[str, str]]
) -> DataFrame:
    def replace(column: Column, pair: tuple[str, str]) -> Column:
        return F.replace(column, *map(lit, pair))

    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    return rows.withColumns(
        {name: reduce(replace, replacements, col(name)) for name in string_cols}
    )


def write_files(lines_df: DataFrame, folder: str) -> None:
    """Write ``file_name, line_no, line_text`` rows as text files in a new directory.

    Characters that could make a file look hidden or compressed are percent-encoded in its name.
    """
    spark = lines_df.sparkSession
    name = concat(
        url_encode("file_name"), when(col("file_name") == "", "%").otherwise("")
    )
    for pattern, replacement in _NAME_ESCAPES:
        name = regexp_replace(name, pattern, replacement)
    partitioned_df = lines_df.withColumn("file", name).repartition("file")
    sorted_df = partitioned_df.sortWithinPartitions("file", "line_no").select(
        "file", "line_text"
    )
    with files.OwnFolder(spark, folder, "_parts") as staging_dir:
        sorted_df.write.partitionBy("file").option("maxRecordsPerFile", 0).text(
            staging_dir, lineSep="\n"
        )

        def move_part_file(partition_dir: str) -> None:
            [part_file] = files.list_names(spark, f"{staging_dir}/{partition_dir}")
            file_name = unquote(partition_dir.removeprefix("file="))
            files.move(
                spark,
                f"{staging_dir}/{partition_dir}/{part_file}",
                f"{folder}/{file_name}",
            )

        run_in_parallel(spark, move_part_file, files.list_names(spark, staging_dir))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ``file_name, line_no, line_text`` rows, numbered from 1 in each file.

    Lines end at LF, CRLF or CR, a leading BOM (U+FEFF) is dropped, and percent-encoded names are
    decoded. Large files are read as parallel blocks; a first pass counts the lines in each block.
    """
    block = struct(
        "_metadata.file_path", "_metadata.file_name", "_metadata.file_block_start"
    )
    # IDs are consecutive within a task, and file splits are assigned to tasks deterministically.
    lines_df = spark.read.text(path).select(
        block.alias("block"), monotonically_increasing_id().alias("id"), "value"
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("block.file_path").orderBy("block.file_block_start")
    )
    # Spark reports file names URL-encoded, which adds a second layer of encoding.
    file_name = _percent_decode(col("block.file_name"))
    block_offsets_df = (
        lines_df.groupBy("block")
        .agg(count("*").alias("lines"), F.max("id").alias("last_id"))
        .select(
            "block",
            when(file_name == "%", "")
            .otherwise(_percent_decode(file_name))
            .alias("file_name"),
            (cumulative_lines - col("last_id")).alias("shift"),
        )
    )
    return broadcast_enrich(lines_df, materialize(block_offsets_df), "block").select(
        "file_name",
        (col("id") + col("shift")).cast("int").alias("line_no"),
        col("value").alias("line_text"),
    )


def _percent_decode(name: Column) -> Column:
    return coalesce(try_url_decode(F.replace(name, lit("+"), lit("%2B"))), name)
