"""Build training sequences from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last are filters: they return a subset of the rows of ``docs`` with values and
schema unchanged. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factfold.llm.decontamination import find_contamination
from factfold.llm.exact_dedup import find_exact_duplicates
from factfold.llm.inputs import read_corpus
from factfold.llm.jaccard_join import find_near_duplicates
from factfold.llm.language_id import LanguageModel, identify_languages
from factfold.llm.packing import assemble_sequences, pack_documents
from factfold.llm.rows import drop_rows, select_kept_documents
from factfold.runtime.files import OwnFolder
from factfold.runtime.workspace import materialize, get_scratch_root
from factfold.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a low language ID score.

    If no document has a ``lang`` label to train on, all documents containing letters are kept.
    """
    model = LanguageModel.fit(docs)
    min_score = MIN_LANGUAGE_SCORE if model.languages else 0
    is_accepted = col("has_letters") & (col("score") >= min_score)
    return drop_rows(docs, identify_languages(docs, model).filter(~is_accepted))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping one row with the smallest id."""
    return select_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster."""
    return select_kept_documents(docs, find_near_duplicates(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``data_dir``."""
    contamination_df = find_contamination(
        docs, read_corpus(spark, data_dir, "benchmark")
    )
    return drop_rows(docs, contamination_df.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk of token ``ids`` a position in a sequence."""
    return pack_documents(docs).drop("row_hash")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized, then deleted once the next stage's output is written.
    """
    docs = read_corpus(spark, data_dir, "documents")
    previous_dir = None
    for name, stage in PIPELINE_STAGES:
        stage_dir = OwnFolder(spark, get_scratch_root(spark), name)
        docs = materialize(stage(spark, docs, data_dir), stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main() -> None:
    """Run the pipeline and write its padded sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
