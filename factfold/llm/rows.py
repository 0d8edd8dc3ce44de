"""Row keys for a corpus, and helpers that filter documents by an operator's result.

Ids may be null or duplicated, so the row key combines the id with a hash of the id and text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from factfold.operators.joins import broadcast_enrich
from factfold.runtime.workspace import materialize

ROW_KEY_SCHEMA = "doc_id bigint, row_hash bigint"
# Sentinel that replaces null ids when ordering by id.
MAX_DOC_ID = 2**63 - 1


def sanitize_text(column: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(column, lit("")))


def _row_key_columns() -> list[Column]:
    doc_id = col("doc_id").cast("bigint")
    row_hash = xxhash64(doc_id, coalesce("text", lit("")))
    return [doc_id.alias("doc_id"), row_hash.alias("row_hash")]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``row_hash`` and the sanitized, non-null ``text``."""
    return documents.select(*_row_key_columns(), sanitize_text("text").alias("text"))


def row_key() -> Column:
    """Combine ``doc_id`` and ``row_hash`` into the null-safe join key ``row_key``."""
    return struct("doc_id", "row_hash").alias("row_key")


def _join_on_row_key(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    # Nest the document columns in a struct so their names cannot collide with the join key.
    nested_df = documents.select(
        struct(*_row_key_columns()).alias("row_key"), struct("*").alias("row")
    )
    return broadcast_enrich(nested_df, keys_df.select(row_key()), "row_key", how)


def drop_rows(documents: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose row key appears in ``rejected_df``, preserving all columns."""
    rejected_df = materialize(rejected_df.select("doc_id", "row_hash").distinct())
    return _join_on_row_key(documents, rejected_df, "left_anti").select("row.*")


def select_kept_documents(documents: DataFrame, result_df: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept`` in ``result_df``, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    rejected_or_duplicate_df = materialize(
        result_df.groupBy("doc_id", "row_hash")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
    )
    retained_df = _join_on_row_key(documents, rejected_or_duplicate_df, "left_anti")
    duplicates_df = rejected_or_duplicate_df.filter("kept")
    if not duplicates_df.isEmpty():
        retained_df = retained_df.union(
            _join_on_row_key(documents, duplicates_df, "left_semi").dropDuplicates(
                ["row_key"]
            )
        )
    return retained_df.select("row.*")
