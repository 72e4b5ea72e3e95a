"""Tests for language identification. Except for the sample corpus, each language is a synthetic alphabet with a real code."""

import numpy as np
import pytest

from cartlake.llm.languages import (
    OneVsOneClassifier,
    fit_languages,
    identify_languages,
    filter_recognized_languages,
)
from cartlake.llm.queries import language_id
from tests.llm.support import documents, make_edge_case_df, generate_text, write_table
from tests.support import assert_rows_equal, read_snapshot_rows

ALPHABETS = {
    "da": "abcdeæ",
    "sv": "abcdeä",
    "nl": "abcdej",
    "pt": "opqrsã",
    "it": "opqrsì",
    "xx": "абвгде",
}
LABELLED_DOCS = [
    {
        "doc_id": 100 * lang_index + doc_index,
        "text": generate_text((lang, doc_index), 30, letters),
        "lang": lang,
    }
    for lang_index, (lang, letters) in enumerate(ALPHABETS.items())
    for doc_index in range(60 if lang == "da" else 12)
]
UNLABELLED_DOCS = [
    {"doc_id": -i, "text": text}
    for i, text in enumerate([None, "", "12 + 3 😀", "aæ " * 200_000], 1)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        make_edge_case_df(spark, LABELLED_DOCS + UNLABELLED_DOCS), examples_per_class=20
    )


def test_distinguishes_languages_in_same_family(model):
    assert model.languages["germanic"].classes == ["da", "nl", "sv"]
    for lang, letters in ALPHABETS.items():
        predicted, score, _ = model.predict(
            generate_text("unseen", 40, letters).upper()
        )
        assert predicted == lang and 0.8 < score <= 1
    assert model.predict(generate_text(1, 40, ALPHABETS["xx"]))[2] == "other"


def test_prediction_uses_full_text(model):
    assert (
        model.predict(
            f"{generate_text(1, 2000, ALPHABETS['sv'])} {generate_text(2, 30_000, ALPHABETS['it'])}"
        )[0]
        == "it"
    )


def test_classifies_every_row_and_marks_text_without_letters_undetermined(spark, model):
    docs = make_edge_case_df(spark, UNLABELLED_DOCS)
    undetermined = [
        (doc_id, "und") for doc_id in (-1, -2, -3, -1, -2, -3, None, None, None)
    ]
    assert_rows_equal(
        identify_languages(docs, model).select("doc_id", "lang_pred"),
        [*undetermined, (-4, "da")],
    )
    assert_rows_equal(
        filter_recognized_languages(docs, model), docs.filter("doc_id = -4").collect()
    )


def test_tie_resolves_to_first_class():
    assert OneVsOneClassifier(["a", "b"], [np.zeros(4)]).decide(
        np.array([1]), np.array([1.0])
    ) == ("a", 0.5)


def test_fits_with_single_language_or_no_labels(spark):
    assert fit_languages(make_edge_case_df(spark, LABELLED_DOCS[:5])).predict(
        "anything"
    )[:2] == ("da", 1.0)
    docs = make_edge_case_df(spark, UNLABELLED_DOCS)
    empty_model = fit_languages(docs)
    assert empty_model.predict("anything")[:2] == ("und", 0.0)
    assert_rows_equal(
        filter_recognized_languages(docs, empty_model).select("doc_id"), [(-4,)]
    )


def test_held_out_documents_are_predicted_accurately_and_excluded_from_training(
    spark, sample, tmp_path
):
    rows = {row["doc_id"]: row for row in read_snapshot_rows(sample, "documents")}
    result = language_id(spark, sample).collect()
    held_out = [row for row in result if row.held_out]
    is_correct = [
        row.lang_pred == rows[row.doc_id]["lang"]
        for row in held_out
        if row.lang_pred != "und"
    ]
    assert len(result) == len(rows) and np.mean(is_correct) >= 0.97

    for row in held_out:
        rows[row.doc_id] |= {"lang": "zz", "source": None}
    assert_rows_equal(
        language_id(spark, write_table(tmp_path, documents(reversed(rows.values())))),
        result,
    )
