"""Each filter stage drops the expected rows and passes the rest through unchanged."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from factfold.llm.inputs import CORPUS_SCHEMAS, read_corpus
from factfold.runtime.workspace import materialize
from tests.llm.corpora import apply_random_edits, generate_text, add_conflicting_columns


def write_corpus(spark, data_dir, document_rows, benchmark_rows):
    for name, rows in (("documents", document_rows), ("benchmark", benchmark_rows)):
        df = spark.createDataFrame(rows, CORPUS_SCHEMAS[name])
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 200) for _ in range(20)]
    benchmark_text = generate_text(rng, 30)
    texts = [
        *enumerate(clean_texts),
        (20, generate_text(rng, 30_000)),
        (None, generate_text(rng, 50)),
    ]
    texts += [(30, None), (31, ""), (32, "1 2 3"), (33, "语言 文字"), (None, None)]
    texts += [
        (40, clean_texts[0].replace(" ", "\n ")),
        (1, clean_texts[1]),
        (50, apply_random_edits(rng, clean_texts[2], 2)),
    ]
    texts += [
        (60, f"{generate_text(rng, 99)} {benchmark_text} {generate_text(rng, 99)}")
    ]
    rows = [(i, text, None if i in (3, 33) else "aa", None, None) for i, text in texts]
    data_dir = write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])

    documents_df = add_conflicting_columns(read_corpus(spark, data_dir, "documents"))
    *filter_stages, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [[30, 31, 32, 33, None], [40, 1], [50], [60]]
    ):
        filtered_df = materialize(stage(spark, documents_df, data_dir))
        before, after = Counter(documents_df.collect()), Counter(filtered_df.collect())
        assert filtered_df.dtypes == documents_df.dtypes and after <= before
        assert Counter(row.doc_id for row in (before - after).elements()) == Counter(
            dropped_ids
        )
        documents_df = filtered_df
    assert {row.doc_id for row in pack(spark, documents_df, data_dir).collect()} == {
        *range(21),
        None,
    }


@pytest.mark.parametrize(
    ("rows", "packed"),
    [([], []), ([(1, "no label", None, None, None), (2, None, None, None, None)], [1])],
    ids=["empty", "unlabelled"],
)
def test_runs_end_to_end_on_minimal_input(spark, tmp_path, rows, packed):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    assert [row.doc_id for row in pieces_df.collect()] == packed
