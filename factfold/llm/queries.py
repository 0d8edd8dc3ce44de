"""Run each operator on its full input table, reducing large outputs to counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from factfold.llm.decontamination import find_contamination
from factfold.llm.exact_dedup import find_exact_duplicates
from factfold.llm.html_extraction import extract_main_text
from factfold.llm.inputs import read_corpus
from factfold.llm.jaccard_join import find_near_duplicates
from factfold.llm.language_id import LanguageModel, identify_languages
from factfold.llm.license_scan import scan_licenses
from factfold.llm.packing import pack_documents
from factfold.llm.secret_scan import BASE_RULES, find_secrets
from factfold.llm.substring_dedup import remove_repeated_substrings
from factfold.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from factfold.runtime.workspace import create_small_dataframe

CRAWL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl rules to each page. URLs that match no rule are allowed."""
    rules = create_small_dataframe(spark, CRAWL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_corpus(spark, data_dir, "pages"), rules)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, with the highest confidence as ``score``.

    Base detections match the generic phrases for the MIT, Apache and GPL families. They are counted
    and labelled even when a more specific detection suppresses them.
    """

    def is_base(detection: Column) -> Column:
        return detection["evidence"] == "phrase"

    def format_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections["label"])), ",")

    base_detections = F.filter("detections", is_base)
    retained = F.filter("detections", lambda d: is_base(d) | ~d["suppressed"])
    return scan_licenses(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["start"]).alias("first_word"),
        array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(retained).alias("labels"),
        coalesce(array_max(retained["confidence"]), lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def is_held_out() -> Column:
    """Flag the quarter of document ids held out for evaluating language identification."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the ``held_out`` rows."""
    documents = read_corpus(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, LanguageModel.fit(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash for base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document and report the item with the highest overlap."""
    tables = (read_corpus(spark, data_dir, name) for name in ("documents", "benchmark"))
    leaks = find_contamination(*tables).withColumn(
        "n_items", size("item_ids").cast("bigint")
    )
    return leaks.select(
        "doc_id", "contaminated", "n_items", "item_id", "overlap", "cosine"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus(spark, data_dir, "documents")).drop(
        "row_hash"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    groups = find_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in earlier documents."""
    cleaned = remove_repeated_substrings(read_corpus(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    documents = read_corpus(spark, data_dir, "documents")
    pieces = pack_documents(
        documents, payload=lambda ids: crc32(ids).alias("ids_crc32")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
