"""Parsing and schema inference for raw CSV records, one per row in a ``line_text`` column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    posexplode_outer,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from factfold.functions.csv_fields import PARSERS, field_text, split_record

UNSOUND_QUOTING = "unsound quoting"
WRONG_WIDTH = "wrong number of fields"

# Candidate types for schema inference, narrowest first, mapped to their parsers.
_INFERRED_TYPES = {
    "bigint": PARSERS["bigint"],
    "double": PARSERS["double"],
    "timestamp": PARSERS["timestamp_ntz"],
}


def parse_records(lines: DataFrame, schema_ddl: str, required: str) -> DataFrame:
    """Add the typed columns in ``schema_ddl`` and a rejection ``reason``, null for valid lines.

    A line is invalid if it has malformed quoting, the wrong number of fields, an empty
    ``required`` field or a value that cannot be parsed.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = col("_fields")
    raw_df = lines.withColumn("_fields", split_record(col("line_text"))).withColumns(
        {column.name: field_text(get(fields, i)) for i, column in enumerate(schema)}
    )
    typed_cols = {
        c.name: PARSERS[c.dataType.simpleString()](col(c.name)) for c in schema
    }
    reason = (
        when(fields.isNull(), UNSOUND_QUOTING)
        .when(size(fields) != len(schema), WRONG_WIDTH)
        .when(col(required).isNull(), f"missing {required}")
    )
    for name in typed_cols:
        is_malformed = col(name).isNotNull() & col("_typed")[name].isNull()
        reason = reason.when(is_malformed, f"malformed {name}")
    typed_struct = struct(*(value.alias(name) for name, value in typed_cols.items()))
    return raw_df.withColumn("_typed", typed_struct).select(
        *lines.columns, "_typed.*", reason.alias("reason")
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per ``file_name`` and header position.

    The header is the line with ``line_no`` 1. Other lines are included only if they have valid
    quoting and the same field count as the header. Values are aggregated by field count first to
    avoid joining each line to its header.
    """
    group_cols = ["file_name", "_width", "_index"]

    def explode_fields(records: DataFrame) -> DataFrame:
        # A non-nullable array stops the optimizer from adding a filter that repeats the split.
        fields = coalesce(split_record(col("line_text")), array())
        split_df = records.withColumn("_fields", fields)
        return split_df.select(
            "file_name",
            size("_fields").alias("_width"),
            posexplode_outer("_fields").alias("_index", "_field"),
        ).select(*group_cols, field_text(col("_field")).alias("_text"))

    text = col("_text")
    inferred_type = when(count(text) == 0, "string")
    for type_name, parse in _INFERRED_TYPES.items():
        inferred_type = inferred_type.when(count(parse(text)) == count(text), type_name)
    profile = (
        explode_fields(lines.filter(col("line_no") > 1))
        .groupBy(*group_cols)
        .agg(
            inferred_type.alias("inferred_type"),
            count(text).alias("filled"),
            count_if(text.isNull()).alias("nulls"),
        )
    )
    header = explode_fields(lines.filter(col("line_no") == 1)).filter(
        col("_index").isNotNull()
    )
    return (
        header.join(profile, group_cols, "left")
        .fillna({"inferred_type": "string", "filled": 0, "nulls": 0})
        .select(
            "file_name",
            (col("_index") + 1).alias("position"),
            text.alias("column_name"),
            "inferred_type",
            "filled",
            "nulls",
        )
    )
