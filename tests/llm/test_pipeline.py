"""The stages together, on made-up documents in two made-up languages."""

from collections import Counter

import pytest

import corpus_pipeline
from cartlake.session import stage
from tests.llm.support import documents, make_edge_case_df, generate_text, write_table

ALPHABETS = {"en": "abcdefgh", "fr": "opqrstué"}


def make_document(doc_id, text, lang="en"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": "rare" if doc_id < 4 else None,
    }


def test_each_stage_takes_effect_on_what_the_last_one_kept(spark):
    clean = [
        make_document(n, generate_text(n, 100, ALPHABETS[lang]), lang)
        for n, lang in enumerate(["en", "fr"] * 20)
    ]
    copy = make_document(40, clean[10]["text"].upper(), None)
    near_copy = make_document(41, f"{clean[12]['text']} bad")
    docs = make_edge_case_df(
        spark,
        [*clean, copy, near_copy, make_document(42, None), make_document(43, "1 2 3")],
    )
    columns, ids = docs.dtypes, {}
    for name, apply in corpus_pipeline.STAGES:
        assert docs.dtypes == columns
        docs = stage(apply(spark, docs, ""))
        ids[name] = Counter(row.doc_id for row in docs.collect())

    assert ids["language_id"] == Counter(range(42))
    assert ids["language_id"] - ids["exact_dedup"] == {10: 1}
    assert ids["exact_dedup"] - ids["near_dedup"] == {41: 1}
    assert (
        ids["mix_sources"].keys() < ids["near_dedup"].keys()
        and ids["mix_sources"].total() == 40
    )
    assert [ids["mix_sources"][doc_id] for doc_id in range(4)] == [3] * 4
    assert ids["tokenize"] == ids["mix_sources"]
    assert all(row.n_tokens == len(row.token_ids) >= 100 for row in docs.collect())


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3]),
        ("exact_dedup", [2, 3]),
        ("near_dedup", [1, 2, 3]),
        ("mix_sources", [3]),
    ],
)
def test_a_stage_on_nulls_and_one_long_text(spark, name, kept):
    docs = make_edge_case_df(spark, {1: None, 2: "", 3: generate_text(3, 50_000)})
    assert (
        sorted(
            row.doc_id
            for row in dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect()
        )
        == kept
    )


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_table(tmp_path, documents([]))).collect() == []
    )
