"""Language identification on three synthetic languages."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from factfold.llm.language_id import LanguageModel, identify_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ka lo ßü öch ung ei",
    "cc": "да не то ми ка ло",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    rows += [(generate_text(rng, 50, SYLLABLES["aa"]), "aa"), ("minesutami " * 9, "bb")]
    rows += [(None, "aa"), ("", "dd"), ("xyz " * 99, None)]
    labelled_df = spark.createDataFrame(rows, "text string, lang string")
    return LanguageModel.fit(add_conflicting_columns(labelled_df))


def get_predictions(model, *texts):
    result = model.predict(pa.array(texts))
    return list(zip(result["lang_pred"], result["score"].round(2)))


def test_classifies_held_out_texts(model):
    rng = random.Random(2)
    for lang, syllables in SYLLABLES.items():
        texts = [generate_text(rng, 6, syllables).title() for _ in range(100)] + [
            generate_text(rng, 200_000, syllables)
        ]
        assert {
            predicted_lang for predicted_lang, _ in get_predictions(model, *texts)
        } == {lang}


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(model):
    texts = "minesutami", "minesutamine", "ungeiungeiöchöch", "qqßqq", "«ДАДАДАДАДА»"
    assert [lang for lang, _ in get_predictions(model, *texts)] == [
        "bb",
        "aa",
        "bb",
        "bb",
        "cc",
    ]


def test_non_alphabetic_and_unknown_script_texts_score_zero(model):
    non_alphabetic_texts = "", " 12 + 3 ", "😀 — ²", "\N{COMBINING ACUTE ACCENT}"
    assert get_predictions(model, *non_alphabetic_texts) == [("und", 0)] * 4
    assert get_predictions(model, "语言", "xyz") == [("aa", 0)] * 2
    assert model.languages == ["aa", "bb", "cc"]


def test_returns_one_prediction_per_edge_case_row(spark, model):
    result = identify_languages(
        create_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {row.doc_id for row in result if row.lang_pred == "und"} == {900, 901, 902}
    assert all(0 <= row.score <= 1 for row in result)


def test_handles_empty_inputs(spark, model):
    empty_df = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert get_predictions(LanguageModel.fit(empty_df), "kalo") == [("und", 0)]
    assert identify_languages(empty_df, model).collect() == []
